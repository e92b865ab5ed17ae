"""Exact top-k search by inner product over an impact-ordered index.

The index keeps a posting segment for every component and impact, the size of the component's
value to six significant bits: the vectors that have it there. Queries add up segments from the
largest impact down. What the segments so far left of a vector bounds how much its score can still
change. Once that proves that few vectors can still be among a query's k best, the scan stops, and
those few are scored exactly.

Vectors are dealt into blocks from the longest down. The first block gives every query a score to
beat, and blocks whose vectors are too short for it are never searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored

#: Vectors and queries that meet in one task.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096
#: Scores held at once while a block is scanned, and pairs scored exactly at once.
_TILE, _PAIRS = 1 << 22, 1 << 16
#: The scan of a block stops when at most this many vectors per wanted one are possible.
_SPARE = 64
_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


@dataclass
class ImpactIndex:
    """Posting segments of one block of vectors, by falling impact.

    Segment ``i`` adds ``impacts[i]`` times a query's component ``components[i]`` to the vectors
    ``rows[starts[i]:starts[i + 1]]``. ``proofs`` holds places in this order and, for each, the length
    of what the segments before it leave of every vector.
    """

    ids: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    components: np.ndarray
    impacts: np.ndarray
    proofs: list[tuple[int, np.ndarray]]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
        size = np.abs(vectors)
        dropped = np.maximum(np.frexp(size.astype(np.float64))[1] - 6, 0)
        impact = (size >> dropped) << dropped
        rows, components = np.nonzero(impact)
        sizes, falls = impact[rows, components], vectors[rows, components] < 0
        order = np.lexsort((components * 2 + falls, -sizes))
        rows, components, sizes, falls = rows[order], components[order], sizes[order], falls[order]
        new = (np.diff(sizes) != 0) | (np.diff(components) != 0) | (np.diff(falls) != 0)
        starts = np.flatnonzero(np.r_[True, new]) if len(rows) else np.zeros(0, np.int64)
        signed = np.where(falls, -sizes, sizes)[starts]

        # Proofs are tried when a sixteenth of the squared length is left, at each half of that, and at the end.
        used = np.cumsum(sizes.astype(np.float64) ** 2)
        halves = np.searchsorted(used, used[-1] * (1 - 0.5 ** np.arange(4, 10))) if len(used) else []
        least = sorted({int(sizes[at]) for at in halves if at < len(sizes)} | {1}, reverse=True)
        proofs = []
        for level in least:
            left = vectors - np.where(impact >= level, np.sign(vectors) * impact, 0).astype(np.float64)
            end = int(np.searchsorted(-np.abs(signed), -level, side="right"))
            proofs.append((end, np.sqrt((left**2).sum(axis=1))))
        return cls(ids, vectors, rows, np.append(starts, len(rows)), components[starts], signed, proofs)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, to_beat: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query its ``k`` best vectors of the block, its own id excepted; ties go to smaller ids.

        Vectors that score less than the query's ``to_beat`` may be left out.
        """
        to_beat = np.full(len(queries), -np.inf) if to_beat is None else to_beat
        step = max(1, _TILE // max(1, len(self.ids)))
        tiles = [slice(at, at + step) for at in range(0, len(queries), step)]
        found = [self._search(query_ids[t], queries[t], k, to_beat[t]) for t in tiles]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, to_beat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = np.ascontiguousarray(queries.T, np.float32)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        # Sums in single precision are off by at most this share of both lengths.
        rounding = (queries.shape[1] + 8) * 2.0**-23 * np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1))
        score = np.zeros((len(self.ids), len(queries)), np.float32)
        score[self.ids[:, None] == query_ids[None, :]] = -np.inf
        at = 0
        for end, rest in self.proofs:
            for i in range(at, end):
                score[self.rows[self.starts[i] : self.starts[i + 1]]] += weights[self.components[i]] * np.float32(self.impacts[i])
            at = end
            if len(self.ids) > k:
                leading = np.argpartition(score, len(self.ids) - k, axis=0)[len(self.ids) - k :]
                exact = self._exact(leading.ravel(), np.tile(np.arange(len(queries)), k), queries)
                to_beat = np.maximum(to_beat, exact.reshape(k, -1).min(axis=0))
            slack = (rest + rounding)[:, None] * lengths
            possible = (score + slack >= to_beat) & (score > -np.inf)
            if np.count_nonzero(possible) <= _SPARE * k * len(queries):
                break
        row, query = np.nonzero(possible)
        exact = self._exact(row, query, queries)
        order = np.lexsort((self.ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query_ids[query[best]], self.ids[row[best]], exact[best]

    def _exact(self, row: np.ndarray, query: np.ndarray, queries: np.ndarray) -> np.ndarray:
        exact = np.zeros(len(row), np.int64)
        for at in range(0, len(row), _PAIRS):
            pairs = slice(at, at + _PAIRS)
            exact[pairs] = np.einsum("ij,ij->i", queries[query[pairs]], self.vectors[row[pairs]])
        return exact


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and integer ``parts``, floor(``scale`` * component), of usable vectors.

    Left out are null ids, null vectors and vectors with a null or non-finite component. Of
    rows that share an id, the smallest vector counts.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", wide.alias("parts")).filter(
        F.col("vec_id").isNotNull() & F.col("parts").isNotNull() & F.forall("parts", finite)
    )
    whole = F.transform("parts", lambda x: F.floor(x * scale).cast("long"))
    return usable.select("vec_id", whole.alias("parts")).groupBy("vec_id").agg(F.min("parts").alias("parts"))


def _length_band(length: Column) -> Column:
    """Number of the quarter octave that a length lies in, 0 for all below 1."""
    return F.floor(F.log2(F.greatest(length, F.lit(1.0))) * 4).cast("int")


def _deal_blocks(rows_per_band: dict[int, int]) -> tuple[list[int], list[int]]:
    """For each length band its first block and the first block behind it, longest vectors first.

    Neighbouring bands share blocks until these are full.
    """
    first, behind = ([0] * (max(rows_per_band) + 1) for _ in range(2))
    bands, rows, blocks = [], 0, 0
    for band in range(max(rows_per_band), -1, -1):
        bands.append(band)
        rows += rows_per_band.get(band, 0)
        if rows >= ROWS_PER_BLOCK or band == 0:
            end = blocks + max(1, -(-rows // ROWS_PER_BLOCK))
            for b in bands:
                first[b], behind[b] = blocks, end
            bands, rows, blocks = [], 0, end
    return first, behind


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` largest inner products among ``vectors``, other ids only.

    Both sides are frames of :func:`quantised`; shorter vectors end in zeros. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to smaller ids.
    Blocks of queries meet blocks of vectors, each pair in a task of its own, so neither side
    has to fit one machine.
    """
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    banded = vectors.select("vec_id", "parts", _length_band(length).alias("band"))
    first, behind = _deal_blocks({0: 0} | {r["band"]: r["count"] for r in banded.groupBy("band").count().collect()})
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    start, end = F.get(F.lit(first), "band"), F.get(F.lit(behind), "band")
    held = banded.select("vec_id", "parts", (start + dealt(end - start)).alias("r"))
    asked = queries.select("vec_id", "parts", dealt(F.lit(query_blocks)).alias("q"), length.alias("length"))

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        column = table.column("parts").combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(table), width), np.int64)
        out[np.arange(width)[None, :] < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return _RESULT.empty_table()
        width = max(int(np.diff(t.column("parts").combine_chunks().offsets.to_numpy()).max()) for t in (asked, held))
        index = ImpactIndex.build(held.column("vec_id").to_numpy(), matrix(held, width))
        to_beat = asked.column("to_beat").to_numpy()
        return pa.table(index.search(asked.column("vec_id").to_numpy(), matrix(asked, width), k, to_beat), schema=_RESULT)

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        # Both sides can stem from one frame, so this one's columns are named anew.
        own = [F.col(c).alias(c) for c in ("vec_id", "parts", "r")]
        spread = right.select(*own, F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
        pairs = left.select("vec_id", "parts", "to_beat", "q", "r").groupBy("q", "r").cogroup(spread.groupBy("q", "r"))
        return pairs.applyInArrow(search, "query_id long, vec_id long, score long")

    near = meet(asked.select("*", F.lit(float("-inf")).alias("to_beat"), F.lit(0).alias("r")), held.filter("r = 0"))
    if behind[0] > 1:
        near = stored(near, "topk")
        kth = F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double"))
        reached = near.groupBy(F.col("query_id").alias("vec_id")).agg(kth.alias("kth"))
        # A score is at most the product of both lengths.
        needed = _length_band(F.col("to_beat") / F.col("length") * (1 - 1e-9))
        last = F.when(F.col("to_beat") > 0, F.get(F.lit(behind), needed)).otherwise(behind[0])
        others = asked.join(reached, "vec_id", "left").withColumn("to_beat", F.coalesce("kth", F.lit(float("-inf"))))
        others = others.withColumn("r", F.explode(F.when(last > 1, F.sequence(F.lit(1), last - 1))))
        near = near.unionByName(meet(others, held.filter("r > 0")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
