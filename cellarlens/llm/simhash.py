"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves. So each half is an index: a fingerprint is filed under its own value, and asks
under every value one bit away. Only values with a bit added are asked, as the other
fingerprint asks for the rest. Entries that meet under a value are compared in full.

All of this works on distinct fingerprints, so groups of exact copies count once. Entries that
meet are joined into groups where they meet and leave as links to the group's smallest member,
never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.components import connected_components
from cellarlens.llm.storage import stored
from cellarlens.llm.text_arrays import TextSlice, find_words, single_spaced, text_slices, xxh64

#: Bits that linked fingerprints may differ in; the two halves prove links up to this many.
MOST_BITS = 3

#: Entries under one value up to which all are compared with all at once.
_SMALL_GROUP = 2048
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(piece: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each run of ``width`` lower-cased words, joined by single spaces.

    A text of fewer words has one hash, of all its words; a text without words has none. Returns
    all hashes and where each row's begin.
    """
    data, words = single_spaced(piece, find_words(piece))
    runs = np.where(words.per_row > 0, np.maximum(words.per_row - width + 1, 1), 0)
    offsets = np.append(0, np.cumsum(runs))
    begin = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], runs)
    end = np.minimum(begin + width, np.repeat(words.first[1:], runs)) - 1
    return xxh64(data, words.starts[begin], words.ends[end]), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each run of hashes, a 64-bit value with the bits set that over half of them have."""
    rows, counts = len(offsets) - 1, np.diff(offsets)
    # Eight counters of one byte fit a word, for blocks of at most 255 hashes.
    inner = [np.arange(a, b, 255) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    blocks = np.concatenate(inner) if inner else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(rows), [len(x) for x in inner])
    out = np.zeros(rows, np.uint64)
    if not len(blocks):
        return out
    starts = np.searchsorted(owner, np.arange(rows))
    filled = counts > 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, blocks)
        for byte in range(8):
            part = ((sums >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.int64)
            ones = np.add.reduceat(part, starts[filled])
            out[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, width: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``carry`` and ``bits``, the SimHash of each document's shingles as a signed long."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                bits = _majority_bits(*shingle_hashes(piece, width))
                own = [batch.column(c).slice(piece.first_row, len(piece)) for c in ("doc_id", *carry)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(bits.view(np.int64))], ["doc_id", *carry, "bits"])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in carry)
    return docs.select("doc_id", "text", *carry).mapInArrow(mark, f"doc_id bigint, {kinds}bits bigint")


def group_close(bits: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """For each fingerprint, the place of the first member of its group, linked at ``most`` bits.

    Large groups are first joined where they agree but for three neighbouring bits, which
    proves a link; only members outside the largest group so found are compared with all.
    """
    group = np.arange(len(bits))

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low = np.minimum(group[a], group[b])
            if (low == group[a]).all() and (low == group[b]).all():
                return
            np.minimum.at(group, group[a], low)
            np.minimum.at(group, group[b], low)
            while (group != group[group]).any():
                group[:] = group[group]

    rest = np.arange(len(bits))
    if len(bits) > _SMALL_GROUP:
        for at in range(0, 64, most):
            masked = bits & ~np.uint64((((1 << most) - 1) << at) & ((1 << 64) - 1))
            _, first, same = np.unique(masked, return_index=True, return_inverse=True)
            join(np.arange(len(bits)), first[same])
        rest = np.flatnonzero(group != np.bincount(group).argmax())
    step = max(1, (_SMALL_GROUP**2) // max(1, len(bits)))
    for at in range(0, len(rest), step):
        some = rest[at : at + step]
        a, b = np.nonzero(np.bitwise_count(bits[some, None] ^ bits[None, :]) <= most)
        join(some[a], b)
    return group


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; rows come sorted by key, runs may cross batches."""
    nothing = np.zeros(0, np.int64)
    open_run = [(nothing, nothing)]

    def links(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if len(key) else np.zeros(1, np.int64)
        several = np.flatnonzero(np.diff(edges) > 1)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(edges[several], edges[several + 1], strict=True):
            own = np.unique(bits[start:end])
            group = group_close(own.view(np.uint64))
            linked = group != np.arange(len(own))
            left.append(own[linked])
            right.append(own[group[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    def joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        return [np.concatenate(x) for x in zip(*parts, strict=True)]

    for batch in batches:
        key, bits = batch.column("key").to_numpy(), batch.column("bits").to_numpy()
        if not len(key):
            continue
        last = np.searchsorted(key, key[-1])
        if last or (len(open_run) > 1 and open_run[-1][0][-1] != key[0]):
            yield links(*joined([*open_run, (key[:last], bits[:last])]))
            open_run = [(nothing, nothing)]
        open_run.append((key[last:], bits[last:]))
    yield links(*joined(open_run))


def close_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``bits`` within :data:`MOST_BITS`."""
    half = (1 << 32) - 1
    asked = lambda own: F.concat(
        F.array(own),
        F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.expr("1L").bitwiseAND(F.call_function("shiftrightunsigned", own, i)) == 0),
            lambda i: own.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
        ),
    )
    low = F.col("bits").bitwiseAND(F.lit(half))
    high = F.shiftrightunsigned("bits", 32)
    keys = F.concat(asked(low), F.transform(asked(high), lambda k: k + F.lit(half + 1)))
    filed = distinct.select(F.explode(keys).alias("key"), "bits")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_batches, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, save those in ``carry``.
    Returns ``doc_id``, ``carry``, ``bits``, ``component``, a fingerprint that is the group's own
    key, and ``component_id``, the smallest id reachable over fingerprints that differ in at most
    three bits. Groups can have the same ``component_id`` where ids are shared or null. Documents without words share the fingerprint 0. Null ids belong to groups
    but never name one, unless no member has an id.
    """
    marked = stored(fingerprints(docs, width, carry), "simhash")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = stored(connected_components(close_links(distinct.select("bits"))), "simhash")
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = stored(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash")
    named = stored(joined.join(smallest, "component").select("bits", "component", "component_id"), "simhash")
    return marked.join(named, "bits").select("doc_id", *carry, "bits", "component", "component_id")
