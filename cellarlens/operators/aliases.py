"""Vendor numbers that belong to one company, found by names that are nearly equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.expressions import clean_vendor_name
from cellarlens.functions.groups import linked_groups
from cellarlens.session import cut_lineage

#: Names are nearly equal if fewer than one letter in so many of the longer one has to change.
LETTERS_PER_EDIT = 6


def _most_edits(length: Column) -> Column:
    return F.floor((length - 1) / LETTERS_PER_EDIT)


def _numbers(first: Column, last: Column) -> Column:
    return F.sequence(first.cast("int"), last.cast("int"))


def similar_names(names: DataFrame) -> DataFrame:
    """``a`` and ``b``: different values of ``name`` that are nearly equal, each pair once.

    Cut into one part more than edits are allowed, a name must share one part unchanged with any
    name that near, at most as many letters further left or right. So only names that share such a
    part are compared, and a common word makes no pair unless it stands in the same place of names as long.
    """
    length = F.length("name")

    def part(total: Column, edits: Column, number: Column) -> tuple[Column, Column]:
        start = F.floor(number * total / (edits + 1))
        return start, F.floor((number + 1) * total / (edits + 1)) - start

    def own_parts(number: Column) -> Column:
        start, size = part(length, _most_edits(length), number)
        return F.struct(length.alias("total"), number.alias("part"), F.substring("name", (start + 1).cast("int"), size.cast("int")).alias("text"))

    def parts_of_longer(total: Column) -> Column:
        edits = _most_edits(total)

        def shifted(number: Column) -> Column:
            start, size = part(total, edits, number)
            places = _numbers(F.greatest(start - edits, F.lit(0)), start + edits)
            return F.transform(
                places,
                lambda at: F.struct(total.alias("total"), number.alias("part"), F.substring("name", (at + 1).cast("int"), size.cast("int")).alias("text")),
            )

        return F.flatten(F.transform(_numbers(F.lit(0), edits), shifted))

    longest = F.ceil(length * LETTERS_PER_EDIT / (LETTERS_PER_EDIT - 1))
    totals = F.filter(_numbers(length, longest), lambda total: total - length <= _most_edits(total))
    longer = names.select(F.col("name").alias("a"), F.explode(F.transform(_numbers(F.lit(0), _most_edits(length)), own_parts)).alias("key"))
    shorter = names.select(F.col("name").alias("b"), F.explode(F.array_distinct(F.flatten(F.transform(totals, parts_of_longer)))).alias("key"))
    pairs = longer.join(shorter, "key").where((F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))).select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") * LETTERS_PER_EDIT < F.length("a"))


def vendor_aliases(*vendors: DataFrame) -> DataFrame:
    """Vendor numbers with a name nearly equal to another number's, and the company that they form.

    Each of ``vendors`` has ``VendorNumber`` and ``VendorName``. Names are cleaned and upper-cased
    first; those without a letter or digit don't count. Matches chain, and the lowest number stands for the
    company.
    """
    raw = reduce(DataFrame.unionByName, [v.select("VendorNumber", "VendorName").distinct() for v in vendors]).distinct()
    cleaned = clean_vendor_name(F.col("VendorName"))
    known = cut_lineage(raw.where(cleaned != "Unknown").select("VendorNumber", F.upper(cleaned).alias("name")).distinct())

    # One number stands for a name, so that a name that many numbers share needs few links.
    holders = cut_lineage(known.groupBy("name").agg(F.min("VendorNumber").alias("holder")))
    shared = known.join(holders, "name").select(F.col("VendorNumber").alias("a"), F.col("holder").alias("b"))
    first, second = (holders.select(F.col("name").alias(x), F.col("holder").alias(f"{x}_number")) for x in "ab")
    near = similar_names(holders.select("name")).join(first, "a").join(second, "b").select("a_number", "b_number")
    companies = linked_groups(shared.union(near))
    own_name = known.groupBy("VendorNumber").agg(F.min("name").alias("VendorName"))
    return companies.join(own_name, companies["node"] == own_name["VendorNumber"]).select(
        "VendorNumber", "VendorName", F.col("group").alias("company")
    )
