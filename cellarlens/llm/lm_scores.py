"""Language-model scores of documents: prediction by partial matching, beside a word-count base.

Counts of byte strings and of words are gathered over all training documents in Spark, and all
of them count. What predicts a byte depends only on strings whose contexts end in the same bytes,
so the context trie is built and asked in parts, one group of such strings after another. Tasks
hold the results for frequent strings and words; the others meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.context_trie import ContextTrie, Lookup, strings_ending, tagged, word_stream
from cellarlens.llm.storage import stored
from cellarlens.llm.text_arrays import LOWER, TextSlice, find_words, hash_words, text_slices

#: Bytes that predict the next one, at most.
DEPTH = 6
#: Bytes at the end of a context that decide which part of the trie it is in.
TAIL = 3
#: Strings and words whose values every task holds, at most; all others are joined.
MOST_STRINGS, MOST_WORDS = 1 << 21, 1 << 18
#: Strings from which on a part of the trie is closed at the end of a group.
_PART = 1 << 18
#: Distinct keys that a task gathers before it passes their counts on.
_HELD_KEYS = 1 << 20
#: Bytes of text scored at once: strings that recur in them are scored once.
_SLICE = 1 << 20
#: Stands for the end of a text among word hashes.
END_WORD = np.uint64(1)


def _text_words(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a slice, and where each row's begin."""
    words = find_words(piece)
    return hash_words(LOWER[piece.data], words), words.first


def _stream(piece: TextSlice, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return word_stream([piece.text(row) for row in range(len(piece))], depth)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(count, first) if len(first) else count


def _counted(docs: DataFrame, keys_of: Callable[[TextSlice], np.ndarray]) -> DataFrame:
    """``key`` and ``n``: how often each key occurs in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                key, n = np.unique(keys_of(piece), return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > _HELD_KEYS:
                    key, n = _merged(keys, counts)
                    keys, counts, held = [key], [n], len(key)
                    if held > _HELD_KEYS // 2:
                        yield from _count_batches(key, n)
                        keys, counts, held = [], [], 0
        if keys:
            yield from _count_batches(*_merged(keys, counts))

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_batches(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(keys), 1 << 17):
        part = slice(at, at + (1 << 17))
        yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["key", "n"])


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, down to a bound that keeps them within ``most`` rows."""
    step = F.floor(F.log("n") * 16)
    by_step = sorted(map(tuple, counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    total, least = 0, None
    for at, rows in by_step:
        total += rows
        if total > most:
            break
        least = at
    return counts.filter(step >= least) if least is not None else counts.limit(0)


@lru_cache(maxsize=2)
def _word_table(shared: Broadcast) -> tuple[Lookup, np.ndarray]:
    keys, counts = shared.value
    return Lookup(keys), np.log10(counts + 1.0)


@lru_cache(maxsize=2)
def _string_table(shared: Broadcast) -> tuple[Lookup, np.ndarray]:
    keys, values = shared.value
    return Lookup(keys), values


def _shared(table: DataFrame, value: str) -> Broadcast:
    rows = table.toArrow()
    keys, values = rows.column("key").to_numpy().view(np.uint64), rows.column(value).to_numpy()
    return table.sparkSession.sparkContext.broadcast((keys, values))


def _strings(piece: TextSlice) -> np.ndarray:
    data, positions, _ = _stream(piece, DEPTH)
    return strings_ending(data, positions, DEPTH + 1)


def _suffixes(strings: np.ndarray, counts: np.ndarray, sizes: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Tagged strings of each size that end ``strings``, and their counts."""
    found = [_merged([tagged(strings, size)], [counts]) for size in sizes]
    return [key for key, _ in found], [n for _, n in found]


def string_values(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``key`` and ``value``: natural logarithm of the probability of each asked string's last byte.

    ``counts`` has ``key`` and ``n`` of all training strings of :data:`DEPTH` + 1 bytes, ``asked``
    has such strings as ``key``. Strings of up to :data:`TAIL` bytes are in every part of the trie.
    """
    end = counts.groupBy(F.col("key").bitwiseAND((1 << (8 * TAIL)) - 1).alias("key")).agg(F.sum("n").alias("n"))
    short = _shared(end, "n")

    def part(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known = n > 0
        ends, their = _suffixes(*short.value, range(1, TAIL + 1))
        longer, own = _suffixes(keys[known], n[known], range(TAIL + 1, DEPTH + 2))
        trie = ContextTrie.build(np.concatenate(ends + longer), np.concatenate(their + own), DEPTH)
        values = trie.of_strings(keys[~known])
        return pa.RecordBatch.from_arrays([pa.array(keys[~known].view(np.int64)), pa.array(values)], ["key", "value"])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            keys.append(batch.column("key").to_numpy().view(np.uint64))
            counts.append(batch.column("n").to_numpy())
            held += len(batch)
            if held > _PART:
                key, n = np.concatenate(keys), np.concatenate(counts)
                tail = tagged(key >> np.uint64(8), TAIL)
                last = np.flatnonzero(tail != tail[-1])
                whole = last[-1] + 1 if len(last) else 0
                if whole:
                    yield part(key[:whole], n[:whole])
                keys, counts, held = [key[whole:]], [n[whole:]], 0
        if keys:
            yield part(np.concatenate(keys), np.concatenate(counts))

    tail = F.shiftright("key", 8).bitwiseAND((1 << (8 * TAIL)) - 1)
    rows = counts.select("key", "n").union(asked.select("key", F.lit(0).cast("long"))).withColumn("tail", tail)
    return rows.repartition("tail").sortWithinPartitions("tail").select("key", "n").mapInArrow(evaluate, "key long, value double")


def language_scores(docs: DataFrame, training: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every text of ``docs`` by what ``training`` teaches; both need ``text``.

    A text is its lower-cased words between white space and one end; null is an empty text.
    Returns one row per document: ``doc_id``, the columns in ``carry``, ``n_tokens`` (words and
    end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one word counts) and ``score`` (log10 probability by the trie of all
    training strings, which spells words out byte by byte). Without training text all bytes are equally likely.
    """

    def tokens(piece: TextSlice) -> np.ndarray:
        return np.append(_text_words(piece)[0], np.full(len(piece), END_WORD))

    vocabulary = stored(_counted(training, tokens), "words")
    distinct, total = vocabulary.agg(F.count("*"), F.sum("n")).first()
    total = total or 0
    frequent = _shared(most_frequent(vocabulary, MOST_WORDS), "n")
    strings = stored(_counted(training, _strings), "strings")
    common = _shared(string_values(strings, most_frequent(strings, MOST_STRINGS)), "value")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        (lookup, logs), (spelt, spelt_logs) = _word_table(frequent), _string_table(common)
        for batch in batches:
            for piece in text_slices(batch.column("text"), _SLICE):
                hashes, first = _text_words(piece)
                # The end of each text goes after its words.
                hashes, first = np.insert(hashes, first[1:], END_WORD), first + np.arange(len(first))
                place = lookup.find(hashes)
                known = place >= 0
                value = np.where(known, logs[place] if len(logs) else 0.0, 0.0)
                rare = np.append(0, np.cumsum(~known))[first]
                data, positions, begin = _stream(piece, DEPTH)
                ending = strings_ending(data, positions, DEPTH + 1)
                at = spelt.find(ending)
                held = at >= 0
                spelling = np.where(held, spelt_logs[at] if len(spelt_logs) else 0.0, 0.0)
                joined = np.append(0, np.cumsum(~held))[np.append(begin, len(ending))]
                own = [batch.column(c).slice(piece.first_row, len(piece)) for c in ("doc_id", *carry)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *own,
                        pa.array(np.arange(row, row + len(piece))),
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                        pa.array(np.add.reduceat(value, first[:-1])),
                        pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~known].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(joined.astype(np.int32)), pa.array(ending[~held].view(np.int64))),
                        pa.array(np.add.reduceat(spelling, begin)),
                    ],
                    ["doc_id", *carry, "row", "n_tokens", "n_frequent", "frequent_sum", "rare", "strings", "spelling"],
                )
                row += len(piece)

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in carry)
    scored = docs.select("doc_id", "text", *carry).mapInArrow(
        score,
        f"doc_id long, {kinds}row long, n_tokens long, n_frequent long, frequent_sum double, "
        "rare array<long>, strings array<long>, spelling double",
    )
    scored = stored(scored, "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    other = scored.select("row", F.explode("strings").alias("key"))
    values = stored(string_values(strings, other.select("key").distinct()), "strings")
    other = other.join(values, "key").groupBy("row").agg(F.sum("value").alias("other_sum"))
    divisor = float(np.log10(total + (distinct + 1)))
    return scored.join(rare, "row", "left").join(other, "row", "left").select(
        "doc_id",
        *carry,
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * divisor).alias("base_score"),
        ((F.col("spelling") + F.coalesce("other_sum", F.lit(0.0))) / float(np.log(10))).alias("score"),
    )
