"""Chat transcripts from conversation logs, without the snapshots that longer logs contain.

Chat services often log a conversation again after every turn. Each log is then a prefix of the
next. A rolling hash over the turns names every prefix of every conversation; a conversation
whose own hash is a proper prefix of another is left out, and one of several equal ones stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored


def _prefix_hashes(turns: Column) -> Column:
    """One hash per turn, of all turns up to it; the place of a hash tells the number of turns."""
    text = lambda x: F.coalesce(x, F.lit("\0"))
    return F.aggregate(
        turns,
        F.array().cast("array<bigint>"),
        lambda seen, turn: F.concat(
            seen, F.array(F.xxhash64(F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(0)), text(turn["role"]), text(turn["text"])))
        ),
    )


def render(turns: Column) -> Column:
    """Turns as marked-up text: role, text and end of turn. Null text is an empty turn.

    No text or role can pass for a mark: a bar is added to every ``<|`` in a text, and characters
    of a role other than letters, digits and ``.-*_`` are written as in web addresses. A turn
    without a role has a question mark for it.
    """

    def marked(turn: Column) -> Column:
        text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("<||"))
        return F.concat(F.lit("<|"), F.coalesce(F.url_encode(turn["role"]), F.lit("?")), F.lit("|>\n"), text, F.lit("<|end|>\n"))

    return F.array_join(F.transform(turns, marked), "")


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """Rendered conversations, maximal ones only.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are ordered by ``turn``, then role and text; a turn that was logged twice in a
    conversation counts once. Nothing tells which turns without a conversation id belong together,
    so each such row is a conversation of one turn, kept even where others equal or contain it.
    Returns ``conv_id``, ``n_turns``, ``copies`` (equal conversations it stands for) and ``text``.
    """
    turn = F.struct("turn", "role", "text")
    single = turns.filter("conv_id is null").select(
        "conv_id", F.lit(1).alias("n_turns"), F.lit(1).cast("long").alias("copies"), render(F.array(turn)).alias("text")
    )
    whole = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    whole = stored(whole.withColumn("hashes", _prefix_hashes(F.col("turns"))), "chat")

    last = F.struct(F.size("hashes").alias("n"), F.element_at("hashes", -1).alias("hash"))
    ends = whole.select("conv_id", last.alias("end"))
    unique = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    shorter = F.slice("hashes", 1, F.size("hashes") - 1)
    prefixes = whole.select(F.posexplode(shorter).alias("at", "hash")).select(F.struct((F.col("at") + 1).alias("n"), "hash").alias("end"))
    kept = stored(unique.join(prefixes.distinct(), "end", "left_anti").select("conv_id", "copies"), "chat")
    named = whole.join(kept, "conv_id").select(
        "conv_id", F.size("turns").alias("n_turns"), "copies", render(F.col("turns")).alias("text")
    )
    return named.union(single)
