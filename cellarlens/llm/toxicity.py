"""Toxic passages by maximum-scoring segments over token log-odds.

Labelled documents give each word the log-odds of standing in a toxic text. Rare words borrow
from their stems: the counts of a word's first letters are the Dirichlet prior of the counts
of its longer beginnings, up to the whole word. Less a constant price per word, log-odds are
negative on ordinary text, so a passage has a positive sum only where toxic words gather.

One scan in linear time finds all maximal passages. How high the best passages of clean text
rise by chance follows an extreme-value law; it turns a passage's sum into the number of such
passages expected by chance, and these add up to a document's evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored
from cellarlens.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, TextSlice, Words, _ranges, find_words, mixed, text_slices

#: Labelled documents that the word log-odds are learnt from, at most.
SAMPLE_DOCUMENTS = 30_000
#: Bytes of a word's beginnings that lend to longer ones; the last is the whole word.
STEMS = (4, 5, 6, 8, 1 << 30)
#: Documents that a stem's rate weighs as a prior for its longer forms.
PRIOR_DOCUMENTS = 4.0
#: Price per word, in units of log-odds.
PRICE = 1.0
#: Chance of being toxic from which a document is rejected.
REJECT = 0.3


def _stems(piece: TextSlice) -> tuple[Words, list[np.ndarray]]:
    """Words of a slice and, per entry of :data:`STEMS`, a hash of each word's beginning."""
    data = LOWER[piece.data]
    words = find_words(TextSlice(0, data, piece.offsets), NOT_ALPHANUMERIC)
    wide = data.astype(np.uint64) + np.uint64(1)
    ends = [np.minimum(words.starts + size, words.ends) for size in STEMS]
    return words, [mixed(_ranges(wide, words.starts, e, 0x9E3779B97F4A7C15) + np.uint64(k)) for k, e in enumerate(ends)]


@dataclass
class ToxicityModel:
    """Log-odds of toxic words and stems, and how evidence maps to a probability."""

    keys: np.ndarray
    odds: np.ndarray
    rate: float
    decay: float
    edges: np.ndarray
    chances: np.ndarray

    def word_scores(self, piece: TextSlice) -> tuple[Words, np.ndarray]:
        """Log-odds less the price for each word: those of its longest known beginning."""
        words, stems = _stems(piece)
        scores = np.full(len(words.starts), -PRICE)
        if len(self.keys):
            for hashes in stems:
                place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
                known = self.keys[place] == hashes
                scores[known] = self.odds[place[known]] - PRICE
        return words, scores

    def evidence(self, piece: TextSlice) -> tuple[Words, list[list[tuple[int, int, float]]], np.ndarray]:
        """Words, significant passages (first word, word after the last, sum) and evidence per row."""
        words, scores = self.word_scores(piece)
        positive = np.flatnonzero(scores > 0)
        row_of = np.searchsorted(words.first, positive, "right") - 1
        before = np.append(0.0, np.cumsum(scores))
        passages: list[list[tuple[int, int, float]]] = [[] for _ in range(len(piece))]
        total = np.zeros(len(piece))
        for row in np.unique(row_of):
            own, first = positive[row_of == row], words.first[row]
            size = words.per_row[row]
            for start, end, score in maximal_segments(own, before):
                surprise = self.surprise(score, size)
                if surprise > 0:
                    passages[row].append((int(start - first), int(end - first), float(score)))
                    total[row] += surprise
        return words, passages, total

    def surprise(self, score: float, size: int) -> float:
        """Minus the logarithm of how many passages this high ``size`` clean words hold by chance.

        The law's scale is the rate of positive words, its decay that of sums in clean text.
        """
        return self.decay * score - np.log(max(self.rate * size, 1e-9))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return np.interp(evidence, self.edges, self.chances)


def maximal_segments(positive: np.ndarray, before: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal runs with a positive sum, disjoint, in time linear in the positive words.

    ``positive`` has the places of positive scores in order, ``before`` the sum of all scores
    before each place. A run joins an earlier one when together they beat both. Each run knows the
    last earlier one that begins lower, so those in between are never looked at again.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    for place in positive.tolist():
        start, low, high = place, before[place], before[place + 1]
        back = len(runs) - 1
        while True:
            # Runs that begin higher than this one can't be part of a better run.
            while back >= 0 and runs[back][2] >= low:
                back = runs[back][4]
            if back < 0 or runs[back][3] >= high:
                break
            start, _, low, _, lower = runs[back]
            del runs[back:]
            back = lower
        runs.append((start, place + 1, low, high, back))
    return [(start, end, high - low) for start, end, low, high, _ in runs]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents that each beginning of a word occurs in."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for piece in text_slices(batch.column("text")):
            words, stems = _stems(piece)
            mark = toxic[piece.first_row : piece.first_row + len(piece)]
            for level, hashes in enumerate(stems):
                order = np.lexsort((words.row, hashes))
                key, row, root = hashes[order], words.row[order], stems[0][order]
                new = np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))[: len(key)]
                key, row, root = key[new], row[new], root[new]
                parent = (stems[max(level - 1, 0)][order])[new]
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
                if not len(first):
                    continue
                total = np.diff(np.append(first, len(key)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[first].view(np.int64)),
                        pa.array(parent[first].view(np.int64)),
                        pa.array(root[first].view(np.int64)),
                        pa.array(np.full(len(first), level, np.int32)),
                        pa.array(total),
                        pa.array(np.add.reduceat(mark[row], first)),
                    ],
                    ["key", "parent", "root", "level", "n", "toxic"],
                )


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of labelled documents.

    Uses at most about :data:`SAMPLE_DOCUMENTS` of them, chosen by a hash of the id. Without
    toxic examples the model calls nothing toxic.
    """
    labelled = labelled.filter("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    count = labelled.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(count, 1))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Copies of one toxic text would make its ordinary words look toxic.
    sample = stored(drawn.dropDuplicates(["text", "toxic"]), "toxicity")
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    base = ((toxic or 0) + 0.5) / (n + 1)

    schema = "key long, parent long, root long, level int, n long, toxic long"
    counts = sample.mapInArrow(_stem_counts, schema).groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("root").alias("root"), F.min("level").alias("level"), F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    counts = stored(counts, "toxicity")
    # Chernoff's bound on meeting so many toxic documents by chance, over all beginnings tried;
    # those in one or two documents can't pass it and count as untried.
    tried = counts.filter("n > 2").count()
    expected = F.col("n") * base
    chance = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    strong = counts.filter((F.col("toxic") > F.greatest(expected, F.col("n") / 2)) & (chance > float(np.log(tried + 1))))
    # A beginning in one or two documents says no more than the shorter one it starts with.
    related = counts.filter("n > 2").join(strong.select("root").distinct(), "root", "left_semi")
    table = related.select("level", "key", "parent", "n", "toxic").toArrow().sort_by("level")
    rates: dict[int, float] = {}
    for level, key, parent, n, hits in zip(*(c.to_pylist() for c in table.columns), strict=True):
        prior = rates.get(parent, base) if level else base
        rates[key] = (hits + PRIOR_DOCUMENTS * prior) / (n + PRIOR_DOCUMENTS)
    keys = np.array(list(rates), np.int64).view(np.uint64)
    p = np.clip(np.array(list(rates.values())), 1e-6, 1 - 1e-6)
    odds = np.log(p / (1 - p)) - np.log(base / (1 - base))
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], odds[order], 1e-4, 1.0, np.array([0.0]), np.array([0.0]))
    return _calibrated(sample, model, base) if toxic else model


#: Bounds of the decay; clean text without any positive word would allow every one.
_LEAST_DECAY, _MOST_DECAY = 0.25, 2.0


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive factor that gives the scores' exponentials a mean of 1, by bisection."""
    low, high = _LEAST_DECAY, _MOST_DECAY
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(middle * scores) < 1 else (low, middle)
    return low


def _calibrated(sample: DataFrame, model: ToxicityModel, base: float) -> ToxicityModel:
    """Fit the extreme-value law to clean text, then the chance of the label by evidence.

    The law's decay is the factor at which the exponentials of the words' scores have a mean of 1.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                _, scores = model.word_scores(piece)
                score, n = np.unique(scores, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(score), pa.array(n)], ["score", "n"])

    # There are as many different scores as known words at most, and the model holds these already.
    clean = sample.filter("toxic = 0").mapInArrow(words, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toArrow()
    score, n = clean.column("score").to_numpy(), clean.column("n").to_numpy()
    model.rate = (n[score > 0].sum() + 1) / (n.sum() + 1)
    model.decay = _decay(score, n / max(n.sum(), 1))

    steps = F.least(F.floor(F.col("evidence") * 2), F.lit(80))
    bins = _scored(sample, model, "toxic").groupBy(steps.alias("step")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    pools: list[list[float]] = []
    for step, count, toxic in sorted(map(tuple, bins.collect())):
        pools.append([step / 2, step / 2, count + 1, toxic + base])
        while len(pools) > 1 and pools[-2][3] / pools[-2][2] >= pools[-1][3] / pools[-1][2]:
            _, end, more, hits = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + more, pools[-1][3] + hits]
    # Within a pool the chance still rises a little, so that more evidence ranks higher.
    edges, chances = [], []
    for start, end, count, hits in pools:
        edges += [start, end + 0.499]
        chances += [hits / count, hits / count + 1e-6]
    model.edges, model.chances = np.array(edges), np.minimum(np.maximum.accumulate(chances), 1.0)
    return model


def _scored(docs: DataFrame, model: ToxicityModel, *carry: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                _, passages, evidence = shared.value.evidence(piece)
                own = [batch.column(c).slice(piece.first_row, len(piece)) for c in ("doc_id", *carry)]
                found = pa.array([[dict(zip(("start", "end", "score"), p, strict=True)) for p in ps] for ps in passages], _PASSAGES)
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(evidence), pa.array(shared.value.probability(evidence)), found],
                    ["doc_id", *carry, "evidence", "score", "passages"],
                )

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in carry)
    return docs.select("doc_id", "text", *carry).mapInArrow(
        score, f"doc_id long, {kinds}evidence double, score double, passages array<struct<start:int,end:int,score:double>>"
    )


_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``evidence``, ``score`` (probability of being toxic) and ``passages`` by word.

    Null and empty texts have no evidence and get the chance of documents without any.
    """
    return _scored(docs, model)


def without_toxic(docs: DataFrame, model: ToxicityModel, reject: float = REJECT) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``reject``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.probability(shared.value.evidence(p)[2]) for p in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.filter(score("text") < reject)
