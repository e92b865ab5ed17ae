"""Merkle manifest of a table: one hash that changes with any row, and a proof for each row.

Rows are leaves of one tree per group, and the roots of these trees are leaves of a last one.
A tree is cut into aligned blocks. A block keeps each of its levels as one string of hex
digests, so parents are hashes of fixed-width substrings, and what flanks a node in its run is
the part of the proof that its level gives. The roots of the blocks make a tree again, which is
treated in the same way until one root is left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.positions import numbered
from cellarlens.llm.storage import stored

#: Nodes that share a parent.
FAN_OUT = 2
#: Levels that a block covers: it has up to 1,024 nodes, whatever the size of its tree.
BLOCK_LEVELS = 10
_DIGEST = 64

_PATH = "array<struct<left: string, right: string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """Hash of a row: each field's UTF-8 bytes behind their number and a colon, or a dash for null."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def siblings_digest(path: Column) -> Column:
    """Hash of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf has, given the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _digests(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level from number ``first`` on, or as many as it has."""
    return F.substring(level, (first * _DIGEST + 1).cast("int"), (count * _DIGEST).cast("int"))


def _levels(lowest: Column, height: Column) -> Column:
    """All levels of a block from its lowest one up, each as bytes."""

    def above(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        runs = F.ceil(F.octet_length(level) / (_DIGEST * FAN_OUT))
        hashes = F.transform(
            F.sequence(F.lit(0).cast("long"), runs - 1),
            lambda run: F.sha2(_digests(level, run * FAN_OUT, F.lit(FAN_OUT)), 256),
        )
        return F.concat(levels, F.array(F.array_join(hashes, "").cast("binary")))

    steps = F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), height)
    return F.aggregate(steps, F.array(lowest.cast("binary")), above)


def _flanks(levels: Column, place: Column) -> Column:
    """What lies left and right of a node, or of the node above it, in its run at each level."""

    def flank(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(FAN_OUT)), height))
        run = F.floor(node / FAN_OUT) * FAN_OUT
        left = _digests(level, run, node - run)
        right = _digests(level, node + 1, run + FAN_OUT - 1 - node)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flank)


def _blocks(nodes: DataFrame) -> DataFrame:
    """The blocks of all trees: ``members``, ``levels``, the tree's ``root`` and the path ``above``.

    ``nodes`` has ``tree``, ``place`` (in its tree, from 0), ``digest`` and ``row``, which is only
    passed on.
    """
    block_size = FAN_OUT**BLOCK_LEVELS
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    whole = F.col("nodes") <= block_size
    height = F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1)),
            lambda level: F.pow(F.lit(float(FAN_OUT)), level) < F.col("nodes"),
        )
    )
    blocks = (
        nodes.groupBy("tree", F.expr(f"place div {block_size}").alias("block"))
        .agg(members.alias("members"))
        .join(sizes, "tree")
        .select("tree", "block", "members", whole.alias("whole"), height.alias("height"))
        .withColumn("levels", _levels(F.array_join(F.col("members.digest"), ""), F.col("height")))
        .withColumn("top", F.element_at("levels", -1).cast("string"))
    )
    blocks = stored(blocks, "merkle")
    done = blocks.filter("whole").withColumns({"root": F.col("top"), "above": F.lit(None).cast(_PATH)})
    rest = blocks.filter("not whole")
    if not rest.isEmpty():
        tops = rest.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"), F.col("block").alias("row"))
        higher = _paths(_blocks(tops)).select("tree", F.col("row").alias("block"), "root", F.col("path").alias("above"))
        done = done.unionByName(rest.join(higher, ["tree", "block"]))
    return done


def _paths(blocks: DataFrame) -> DataFrame:
    """``tree``, ``row``, ``digest``, ``root`` and ``path`` of every node in ``blocks``."""

    def node(member: Column, place: Column) -> Column:
        return F.struct(member["row"].alias("row"), member["digest"].alias("digest"), _flanks(F.col("levels"), place).alias("path"))

    return blocks.select("tree", "root", "above", F.explode(F.transform("members", node)).alias("node")).select(
        "tree",
        "node.row",
        "node.digest",
        "root",
        F.concat("node.path", F.coalesce("above", F.array().cast(_PATH))).alias("path"),
    )


def manifest(
    rows: DataFrame, fields: Sequence[str], tree: str, order: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Hash every row of a table into one root.

    A leaf is the :func:`row_digest` of ``fields``. Leaves with the same value in ``tree`` (text or
    null) are in one tree, in ascending ``order`` with nulls first, and the trees' roots, in byte
    order of that value with null first, are the leaves of the last tree. Every :data:`FAN_OUT`
    neighbours have their joined digests' hash as parent; the last run can be shorter.

    Returns one row per input row: the columns in ``carry``, ``leaf``, ``subroot`` (of its tree),
    ``root`` (of all) and ``path``, the digests left and right of it and of each node above it.
    :func:`root_from` gives the root again from a leaf and its path. Rows that are equal in
    ``order`` follow by their leaves; repeated rows are leaves of their own; an empty table has no
    rows and so no root.
    """
    leaves = rows.select(
        F.struct(*[F.col(c) for c in carry]).alias("row") if carry else F.lit(0).alias("row"),
        F.col(tree).cast("string").alias("tree"),
        F.col(order).alias("_order"),
        row_digest([F.col(c) for c in fields]).alias("digest"),
    )
    # The tree is a hash key from here on, where null would not equal null.
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    placed = numbered(
        leaves,
        [F.col("_order").asc_nulls_first(), F.col("digest").asc()],
        ["tree"],
        position_col="place",
        keep=lambda df: stored(df, "leaves"),
    )
    blocks = _blocks(placed.select("tree", (F.col("place") - 1).alias("place"), "digest", "row"))

    subroots = blocks.select("tree", F.col("root").alias("digest")).distinct()
    ordered = numbered(subroots, [F.col("tree").asc()], position_col="place", keep=lambda df: stored(df, "subroots"))
    tops = ordered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.col("tree").alias("row"))
    last = _paths(_blocks(tops))
    last = last.select(F.col("row").alias("tree"), F.col("root").alias("all"), F.col("path").alias("last"))
    return _paths(blocks).join(last, "tree").select(
        *[F.col(f"row.{c}").alias(c) for c in carry],
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("all").alias("root"),
        F.concat("path", "last").alias("path"),
    )


def audited(
    rows: DataFrame, fields: Sequence[str], tree: str, order: str, now: Mapping[str, str], carry: Sequence[str] = ()
) -> DataFrame:
    """The :func:`manifest` of a table, and whether each row as it is now still belongs to it.

    ``now`` names, for fields that can have changed since, the columns that hold their present
    values. ``folded_root`` is the root that follows from these and the row's proof; ``verified``
    says whether it is the manifest's. ``proof_sha256`` is the hash of the proof's digests.
    """
    present = row_digest([F.col(now.get(field, field)) for field in fields])
    proofs = manifest(rows.withColumn("_present", present), fields, tree, order, [*carry, "_present"])
    proofs = proofs.withColumn("folded_root", root_from(F.col("_present"), F.col("path")))
    return proofs.select(
        *carry,
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
