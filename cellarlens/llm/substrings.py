"""Removal of passages that an earlier document already has.

A rolling (Rabin-Karp) hash names every window of a fixed number of words. Windows are counted
in Spark, dealt out by hash; every document but the one with the smallest id loses the windows
it shares with it. Overlapping windows merge into maximal intervals before words are removed.

Hashes travel packed: all windows of a slice of text that belong to one bucket make one row,
with the documents and places they come from. Of several documents in a slice that share a
window, only the first one needs to ask; the others are settled where they are. What a bucket
finds travels back packed too, one row per range of documents, where losses are merged.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored
from cellarlens.llm.text_arrays import find_words, hash_windows, hash_words, mixed, text_slices

#: Bytes of text whose windows one bucket counts.
BUCKET_BYTES = 5 << 20
#: Text hashed at once; larger slices settle more windows where they are.
_SLICE = 1 << 20
#: Bits of the filters that tell keys that are not in a table, 8 MB each.
_FILTER_BITS = 1 << 26

_PACKET = ["bucket", "hashes", "keys", "ids", "counts", "starts", "settled"]
_PACKET_SQL = "bucket int, hashes binary, keys binary, ids binary, counts binary, starts binary, settled binary"
_LOSS = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
_LOSS_SQL = "range int, keys binary, counts binary, starts binary"


def _planes(values: np.ndarray) -> bytes:
    """Small numbers compressed byte by byte, all low bytes first."""
    return zlib.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _numbers(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _steps(starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rising numbers as differences, beginning anew at each place in ``first``."""
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    return steps.astype(np.uint32)


def _from_steps(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers that :func:`_steps` took apart, in runs of ``counts``."""
    total, first = np.cumsum(steps, dtype=np.int64), np.cumsum(counts) - counts
    return total - np.repeat(total[first] - steps[first], counts)


def _share(hashes: np.ndarray, shares: int) -> np.ndarray:
    """Which of ``shares`` equal ranges of 64-bit hashes each one lies in."""
    return (((hashes >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)).astype(np.int32)


def _first_holders(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window, whether a document with a smaller id has it too."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    least = np.minimum.reduceat(ids[order], first)
    out = np.empty(len(hashes), bool)
    out[order] = ids[order] > np.repeat(least, np.diff(np.append(first, len(ranked))))
    return out


def _packets(buckets: int, length: int, key_of: Callable[..., np.ndarray]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column("id").to_numpy()
            all_keys = key_of(all_ids, batch.column("id_hash").to_numpy(), batch.column("row_hash").to_numpy())
            for piece in text_slices(batch.column("text"), _SLICE):
                words = find_words(piece)
                start, hashes = hash_windows(hash_words(piece.data, words), words, length)
                row = np.searchsorted(words.first, start, "right") - 1
                ids = all_ids[piece.first_row : piece.first_row + len(piece)]
                keys = all_keys[piece.first_row : piece.first_row + len(piece)]
                settled = _first_holders(hashes, ids[row])
                bucket = _share(hashes, buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                start = start - words.first[row]
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    own = order[edges[b] : edges[b + 1]]
                    rows, first = np.unique(row[own], return_index=True)
                    values = [
                        hashes[own][~settled[own]].tobytes(),
                        _planes(np.diff(keys[rows], prepend=0)),
                        _planes(np.diff(ids[rows], prepend=0)),
                        _planes(np.diff(np.append(first, len(own))).astype(np.uint32)),
                        _planes(_steps(start[own], first)),
                        np.packbits(settled[own]).tobytes(),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b], pa.int32()), *(pa.array([v], pa.binary()) for v in values)], _PACKET
                    )

    return pack


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """The parts end to end; they are let go, so that no more than one copy stays in memory."""
    whole = np.concatenate(parts)
    parts.clear()
    return whole


def _shared_windows(ranges: int):
    """Find the windows of one bucket that documents lose, packed per range of documents."""

    def shared(packets: pa.Table) -> pa.Table:
        hashes, keys, ids, starts, open_ = [], [], [], [], []
        for packet in packets.select(_PACKET[1:]).to_pylist():
            counts = _numbers(packet["counts"], np.uint32).astype(np.int64)
            starts.append(_from_steps(_numbers(packet["starts"], np.uint32), counts))
            keys.append(np.repeat(np.cumsum(_numbers(packet["keys"], np.int64)), counts))
            ids.append(np.repeat(np.cumsum(_numbers(packet["ids"], np.int64)), counts))
            open_.append(np.unpackbits(np.frombuffer(packet["settled"], np.uint8), count=len(starts[-1])) == 0)
            hashes.append(np.frombuffer(packet["hashes"], np.uint64))
        asked = _joined(open_)
        lost = ~asked
        lost[asked] = _first_holders(_joined(hashes), _joined(ids)[asked])
        key, start = _joined(keys)[lost], _joined(starts)[lost]
        part = _share(mixed(key.view(np.uint64)), ranges)
        order = np.lexsort((start, key, part))
        key, start, part = key[order], start[order], part[order]
        new = np.append(True, (key[1:] != key[:-1]) | (start[1:] != start[:-1]))[: len(key)]
        key, start = key[new], start[new]  # repeated rows lose the same windows
        edges = np.searchsorted(part[new], np.arange(ranges + 1))
        rows = []
        for r in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[r], edges[r + 1])
            docs, first, counts = np.unique(key[own], return_index=True, return_counts=True)
            rows.append((r, _planes(np.diff(docs, prepend=0)), _planes(counts.astype(np.uint32)), _planes(_steps(start[own], first))))
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(_LOSS.types)], schema=_LOSS)

    return shared


def _intervals(length: int):
    """Merge the lost windows of each document of one range into maximal intervals of words."""

    def merge(losses: pa.Table) -> pa.Table:
        keys, starts = [], []
        for loss in losses.to_pylist():
            counts = _numbers(loss["counts"], np.uint32).astype(np.int64)
            keys.append(np.repeat(np.cumsum(_numbers(loss["keys"], np.int64)), counts))
            starts.append(_from_steps(_numbers(loss["starts"], np.uint32), counts))
        key, start = np.concatenate(keys), np.concatenate(starts)
        order = np.lexsort((start, key))
        key, start = key[order], start[order]
        begins = np.append(True, (key[1:] != key[:-1]) | (start[1:] > start[:-1] + length))
        ends = np.append(begins[1:], True)
        spans = np.stack([start[begins], start[ends] + length], axis=1).astype(np.int32)
        docs, first = np.unique(key[begins], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array((2 * np.append(first, len(spans))).astype(np.int32)), pa.array(spans.ravel()))
        return pa.table([pa.array(docs), lists], ["key", "spans"])

    return merge


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and losses of whole texts, and give what is left."""
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        for piece in text_slices(batch.column("text")):
            n_words, n_removed, digests, texts = [], [], [], []
            for row in range(len(piece)):
                words = piece.text(row).split()
                kept, at = [], 0
                lost = iter(spans[piece.first_row + row] or ())
                for begin, end in zip(lost, lost, strict=True):
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
                digests.append(hashlib.sha256(texts[-1]).hexdigest())
            ids = batch.column("doc_id").slice(piece.first_row, len(piece))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests), pa.array(texts).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )


def _filter_words(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each key, built in Spark."""
    slot = F.pmod("key", F.lit(_FILTER_BITS))
    bits = keys.select(F.floor(slot / 32).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(key, 32) as int))").alias("bit"))
    out = np.zeros(_FILTER_BITS // 32, np.int64)
    table = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return out.astype(np.uint32)


def _possibly_in(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that is true for every key in ``keys`` and for few others."""
    known = keys.sparkSession.sparkContext.broadcast(_filter_words(keys))

    def test(some: np.ndarray) -> np.ndarray:
        slot = some % _FILTER_BITS
        return (known.value[slot // 32] >> (slot % 32).astype(np.uint32)) & 1 == 1

    return test


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word inside a run of ``length`` words that a document with a smaller id has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Words lie between white
    space. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the other words, joined by
    single spaces) and its ``kept_sha256``. Null texts have no words. Null ids count as larger
    than all others, and rows that share an id don't affect each other. Two different windows
    are taken for equal only if their 64-bit hashes are.
    """
    keyed = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("id_hash"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    )
    repeated = _possibly_in(keyed.groupBy(F.col("id_hash").alias("key")).count().filter("count > 1"))

    def key_of(ids: np.ndarray, id_hashes: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """An id names its document, and packs well, unless other rows have it too."""
        return np.where(repeated(id_hashes), row_hashes, ids)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    packets = keyed.select("id", "id_hash", "row_hash", "text").mapInArrow(_packets(buckets, length, key_of), _PACKET_SQL)
    shared = packets.groupBy("bucket").applyInArrow(_shared_windows(buckets), _LOSS_SQL)
    lost = stored(shared.groupBy("range").applyInArrow(_intervals(length), "key long, spans array<int>"), "substrings")

    losing = _possibly_in(lost)

    @F.arrow_udf("key long, may_lose boolean")
    def mark(ids: pa.Array, id_hashes: pa.Array, row_hashes: pa.Array) -> pa.Array:
        keys = key_of(ids.to_numpy(), id_hashes.to_numpy(), row_hashes.to_numpy())
        return pa.StructArray.from_arrays([pa.array(keys), pa.array(losing(keys))], ["key", "may_lose"])

    # Only documents that may lose words have to meet the list of losses.
    marked = keyed.select("doc_id", "text", mark("id", "id_hash", "row_hash").alias("mark")).select("doc_id", "text", "mark.*")
    none = F.lit(None).cast("array<int>").alias("spans")
    whole = marked.filter("not may_lose").select("doc_id", "text", none)
    cut = marked.filter("may_lose").join(lost, "key", "left").select("doc_id", "text", "spans")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return whole.mapInArrow(_finish, schema).unionByName(cut.mapInArrow(_finish, schema))
