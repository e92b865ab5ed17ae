"""Spelling variants: words of a corpus that are one letter apart, each led to its common form.

Words are points whose coordinates count their letters. Replacing a letter moves a word by two
steps in such a space, adding or dropping one by one step, so near words are found by range
searches in k-d trees, one per word length, that skip every box out of reach. What they find
still has to pass a comparison of the letters in order.

The upper parts of the trees are fitted to a sample and cut the vocabulary into cells. Spark deals
out the cells with all words whose search reaches them; each task builds the tree below its cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored

#: Code points and occurrences that a word needs.
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: How many times as frequent as a word its form is, at least.
FORM_RATIO = 2
#: Words that the upper trees are fitted to, at most; they only decide how evenly cells are filled.
SAMPLE = 1 << 16
#: Words of a cell, about.
_CELL = 1 << 13
_LEAF = 48
_HELD_WORDS = 1 << 18
_CHUNK = 1 << 20
#: Bytes of letters compared at once.
_COMPARED = 1 << 24

_RUN = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LENGTH)
_BREAK = re.compile("[^A-Za-zÀ-ÿ]")

#: Coordinate of each Latin-1 letter: a to z have their own, all others share six.
_AXES = 32
_AXIS = np.where(np.arange(256) >= 0xC0, 26 + np.arange(256) % 6, np.arange(256) - ord("a"))
#: Counts end here; that only ever brings points closer.
_MOST = 100


def _words(text: str) -> Iterator[str]:
    """Runs of letters, lower-cased in A to Z only; a long text is cut between them."""
    at = 0
    while at < len(text):
        gap = _BREAK.search(text, at + _CHUNK)
        end = gap.end() if gap else len(text)
        yield from _RUN.findall(text[at:end].encode().lower().decode())
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(_words(text.as_py() or ""))
                if len(found) > _HELD_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * _AXES + _AXIS[letters], minlength=len(words) * _AXES)
    return np.minimum(counts, _MOST).astype(np.int8).reshape(len(words), _AXES)


def _reached(points: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """Which points are at most ``reach`` steps away from a box."""
    outside = np.maximum(low - points, 0) + np.maximum(points - high, 0)
    return outside.sum(axis=1, dtype=np.int32) <= reach


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """Axis of the largest spread and the last count that goes to its lower half, if points differ."""
    axis = int(np.argmax(points.var(axis=0, dtype=np.float32)))
    counts = points[:, axis]
    low, high = int(counts.min()), int(counts.max())
    return (axis, min(int(np.median(counts)), high - 1)) if low < high else None


@dataclass
class Cells:
    """The upper part of a k-d tree: a cell's number, or a split with a part on either side."""

    cell: int = 0
    axis: int = 0
    last_below: int = 0
    below: Cells | None = None
    above: Cells | None = None

    @classmethod
    def fit(cls, points: np.ndarray, cells: int, first: int = 0) -> Cells:
        split = _split(points) if cells > 1 and len(points) > 1 else None
        if split is None:
            return cls(first)
        axis, last = split
        below = points[:, axis] <= last
        half = min(cells - 1, max(1, round(cells * below.mean())))
        return cls(
            first, axis, last, cls.fit(points[below], half, first), cls.fit(points[~below], cells - half, first + half)
        )

    def within(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell and the places of the points that are at most ``reach`` steps away from it."""
        yield from self._within(
            points, np.arange(len(points)), np.zeros(_AXES, np.int8), np.full(_AXES, _MOST, np.int8), reach
        )

    def _within(
        self, points: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        places = places[_reached(points[places], low, high, reach)]
        if not len(places):
            return
        if self.below is None:
            yield self.cell, places
            return
        less, more = high.copy(), low.copy()
        less[self.axis], more[self.axis] = self.last_below, self.last_below + 1
        yield from self.below._within(points, places, low, less, reach)
        yield from self.above._within(points, places, more, high, reach)


def in_range(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all queries and points at most ``reach`` steps apart, by a k-d tree of the points."""
    left = [(np.arange(len(points)), np.arange(len(queries)))]
    while left:
        own, asking = left.pop()
        here = points[own]
        asking = asking[_reached(queries[asking], here.min(axis=0), here.max(axis=0), reach)]
        if not len(asking):
            continue
        split = _split(here)
        if split is None:
            # Words of the same letters: all are as far away as their box.
            step = max(1, (1 << 20) // len(own))
            for at in range(0, len(asking), step):
                some = asking[at : at + step]
                yield np.repeat(some, len(own)), np.tile(own, len(some))
        elif len(own) <= _LEAF:
            step = 1 << 12
            for at in range(0, len(asking), step):
                some = asking[at : at + step]
                apart = np.abs(queries[some][:, None] - here[None]).sum(axis=2, dtype=np.int16)
                query, point = np.nonzero(apart <= reach)
                yield some[query], own[point]
        else:
            below = here[:, split[0]] <= split[1]
            left += [(own[below], asking), (own[~below], asking)]


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit_apart(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by one replaced letter, or by one that only the second has."""
    if first.shape[1] == second.shape[1]:
        return (first != second).sum(axis=1) == 1
    size = first.shape[1]
    front, back = first != second[:, :-1], (first != second[:, 1:])[:, ::-1]
    same_front = np.where(front.any(axis=1), front.argmax(axis=1), size)
    same_back = np.where(back.any(axis=1), back.argmax(axis=1), size)
    return same_front + same_back >= size


def _near_in_cell(
    words: list[str], counts: np.ndarray, queries: list[str], query_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """``word``, ``near`` and ``near_n`` of near words among those of a cell and those that search it."""
    longer = len(words[0]) > len(queries[0])
    letters, asked = _letters(words), _letters(queries)
    step = max(1, _COMPARED // len(words[0]))
    names, query_names = pa.array(words), pa.array(queries)
    for query, point in in_range(letter_counts(words), letter_counts(queries), 1 if longer else 2):
        for at in range(0, len(query), step):
            q, p = query[at : at + step], point[at : at + step]
            near = one_edit_apart(asked[q], letters[p])
            q, p = q[near], p[near]
            if len(q):
                yield _links(query_names.take(pa.array(q)), names.take(pa.array(p)), counts[p])
                if longer:
                    yield _links(names.take(pa.array(p)), query_names.take(pa.array(q)), query_counts[q])


def _links(word: pa.Array, near: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([word, near, pa.array(n)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``, both ways, for all words one edit apart.

    ``words`` has each ``word`` once, with ``n``.
    """
    total = words.count()
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {
        length: Cells.fit(letter_counts(some), -(-total * len(some) // (len(sample) * _CELL)))
        for length, some in by_length.items()
    }

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.array([len(w) for w in words], np.int32)
            points = letter_counts(words)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                # A word lies in one cell, and searches the cells of its own length and the next.
                for tree, reach, role in ((length, 0, 0), (length, 2, 1), (length + 1, 1, 2)):
                    for cell, places in trees.get(int(tree), Cells()).within(points[own], reach):
                        rows = batch.take(pa.array(own[places]))
                        key = [np.full(len(rows), x, np.int32) for x in (tree, cell, role)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, key), *rows.columns], ["length", "cell", "role", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        role = cell.column("role").to_numpy()
        parts = [cell.filter(pa.array(role == r)) for r in range(3)]
        words, n = parts[0].column("word").to_pylist(), parts[0].column("n").to_numpy()
        found = [
            batch
            for part in parts[1:]
            if len(part) and words
            for batch in _near_in_cell(words, n, part.column("word").to_pylist(), part.column("n").to_numpy())
        ]
        return pa.Table.from_batches(found, _links(pa.array([], pa.string()), pa.array([], pa.string()), np.zeros(0, np.int64)).schema)

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, role int, word string, n long")
    return dealt.groupBy("length", "cell").applyInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for the words that have a form.

    Each round doubles how far a word has come. A form is more frequent than its word, so chains
    end, after about as many steps as the largest count has bits.
    """
    roots, moving = forms.select("word", F.col("form").alias("root")), True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(further, "root", "left"), "roots")
        moving = not stepped.filter("next is not null").isEmpty()
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def variants(docs: DataFrame) -> DataFrame:
    """Lead every word of the corpus to its common form.

    Words are runs of Latin-1 letters in ``text``, lower-cased in A to Z only, with at least
    :data:`LEAST_LENGTH` letters and :data:`LEAST_COUNT` occurrences. Near words differ by one
    letter that is added, dropped or replaced.

    Returns ``word``, ``form`` (the most frequent near word, or the first of several, if it occurs
    :data:`FORM_RATIO` times as often; else null), ``root`` (the last of the forms' forms, or the
    word), ``n``, ``n_near`` (number of near words) and ``form_n``. Null and empty texts have no
    words, repeated rows count each time, and other columns play no part.
    """
    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    formed = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(formed, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
