"""Benchmark decontamination with a suffix automaton of the test items.

The automaton recognises every run of words that occurs in some item. Reading a document word
by word, it knows at each word how long a run of item words ends there. A run as long as the
window, or one that covers a whole shorter item, marks the document's words as leaked.

Most words of a document can't belong to a leak, as they stand next to words that no item has
beside them. Those are ruled out in bulk; only stretches long enough for a leak are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, TextSlice, Words, find_words, hash_words, text_slices

WINDOW = 10

#: Item text that one automaton holds; more items are searched for in further passes.
AUTOMATON_BYTES = 32 << 20



def _words(piece: TextSlice) -> tuple[Words, np.ndarray]:
    words = find_words(TextSlice(0, LOWER[piece.data], piece.offsets), NOT_ALPHANUMERIC)
    return words, hash_words(LOWER[piece.data], words)


@dataclass
class SuffixAutomaton:
    """All runs of words of many items; each state stands for runs that occur at the same places."""

    window: int
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    after: list[dict[int, int]] = field(default_factory=lambda: [{}])
    #: Items that have the state's window, and whole short items as (words, item).
    windows: dict[int, list[str]] = field(default_factory=dict)
    wholes: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    shortest: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @classmethod
    def build(cls, items: list[tuple[str, np.ndarray]], window: int) -> SuffixAutomaton:
        made = cls(window)
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        for _, hashes in items:
            last = 0
            for word in hashes.tolist():
                last = made._extend(last, word)
        for name, hashes in items:
            made._mark(name, hashes.tolist())
        if items:
            made.shortest = min(window, *(len(h) for _, h in items))
            made.vocabulary = np.unique(np.concatenate([h for _, h in items]))
            made.pairs = np.unique(np.concatenate([_pair(h) for _, h in items]))
        return made

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.after.append(after)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs that ``state`` reaches by ``word`` a state of their own."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.after[target]))
        self.link[target] = copy
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.after[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.after[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _mark(self, name: str, words: list[int]) -> None:
        size, state = min(self.window, len(words)), 0
        for at, word in enumerate(words, 1):
            state = self.after[state][word]
            if at >= size:
                holder = self._holder(state, size)
                if size < self.window:
                    self.wholes.setdefault(holder, []).append((size, name))
                elif (names := self.windows.setdefault(holder, [])) is not None and name not in names[-1:]:
                    names.append(name)

    def read(self, words: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """Leaked runs as first word, word after the last, and the items that have them."""
        state, matched = 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.after[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.after[state]:
                continue
            state, matched = self.after[state][word], matched + 1
            if matched >= self.window:
                yield at - self.window, at, self.windows.get(self._holder(state, self.window), [])
            if self.wholes:
                shorter = state
                while shorter > 0:
                    for size, name in self.wholes.get(shorter, ()):
                        if size <= matched:
                            yield at - size, at, [name]
                    shorter = self.link[shorter]


def _pair(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _stretches(hashes: np.ndarray, words: Words, automaton: SuffixAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words, each next to a word that some item has there, long enough for a leak."""
    known = _among(hashes, automaton.vocabulary)
    joined = np.zeros(len(hashes) + 1, bool)
    inner = np.flatnonzero(known[:-1] & known[1:])
    joined[inner + 1] = _among(hashes[inner] * np.uint64(0x9E3779B97F4A7C15) + hashes[inner + 1], automaton.pairs)
    joined[words.first] = False
    starts = np.flatnonzero(known & ~joined[:-1])
    ends = np.flatnonzero(known & ~joined[1:]) + 1
    long = ends - starts >= automaton.shortest
    return starts[long], ends[long]


def find_leaks(piece: TextSlice, automaton: SuffixAutomaton) -> tuple[Words, list[dict[tuple[int, int], list[str]]]]:
    """The words of all rows and, per row, leaked runs (by place in the row) with their items."""
    words, hashes = _words(piece)
    found: list[dict[tuple[int, int], list[str]]] = [{} for _ in range(len(piece))]
    if not automaton.shortest or not len(hashes):
        return words, found
    starts, ends = _stretches(hashes, words, automaton)
    rows = np.searchsorted(words.first, starts, "right") - 1
    for start, end, row in zip(starts.tolist(), ends.tolist(), rows.tolist(), strict=True):
        base = start - int(words.first[row])
        for a, b, names in automaton.read(hashes[start:end].tolist()):
            found[row].setdefault((base + a, base + b), []).extend(names)
    return words, found


def _merged(spans: Iterator[tuple[int, int]] | list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def automata(benchmark: DataFrame, window: int = WINDOW) -> list:
    """Broadcast automata that together hold all items (``item_id``, ``text``) of a benchmark.

    Items are streamed to the driver and go into automata of bounded size, so a larger
    benchmark makes more of them, not larger ones. Items without words leave no trace.
    """
    context, out, batch, held = benchmark.sparkSession.sparkContext, [], [], 0

    def close() -> None:
        out.append(context.broadcast(SuffixAutomaton.build(batch, window)))

    for item in benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        _, hashes = next(((w, h) for w, h in map(_words, text_slices(pa.array([item[1]])))))
        if batch and held + len(item[1]) > AUTOMATON_BYTES:
            close()
            batch, held = [], 0
        batch.append((item[0] or "", hashes))
        held += len(item[1])
    close()
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of which documents come from benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are left out. Words are runs of digits, letters and non-ASCII characters, with A-Z
    in lower case. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a leaked run) and
    ``items`` (sorted ids of the items found), one row per document. Null texts have no words.
    """
    parts = automata(benchmark, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for piece in text_slices(batch.column("text")):
                spans: list[list[tuple[int, int]]] = [[] for _ in range(len(piece))]
                items: list[set[str]] = [set() for _ in range(len(piece))]
                for part in parts:
                    words, found = find_leaks(piece, part.value)
                    for row, leaks in enumerate(found):
                        spans[row] += leaks
                        items[row].update(*leaks.values())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(piece.first_row, len(piece)),
                        pa.array(words.per_row),
                        pa.array([sum(b - a for a, b in _merged(s)) for s in spans], pa.int64()),
                        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>"
    )


def without_leaks(text: bytes, parts: list[SuffixAutomaton]) -> bytes:
    """``text`` with every leaked run cut out, also those that a cut brings together."""
    while text:
        spans, words = [], None
        for part in parts:
            words, (found,) = find_leaks(TextSlice(0, np.frombuffer(text, np.uint8), np.array([0, len(text)])), part)
            spans += found
        if not spans:
            break
        kept, at = [], 0
        for start, end in _merged(spans):
            kept.append(text[at : words.starts[start]])
            at = int(words.ends[end - 1])
        text = b"".join([*kept, text[at:]])
    return text


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; all else stays as it is.

    ``n_chars`` follows the text where the column exists. A document of which no word is left
    is dropped; documents that had no words to begin with stay.
    """
    parts = automata(benchmark, window)

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for piece in text_slices(texts):
            leaky = [row for row in range(len(piece)) if out[piece.first_row + row]]
            hit = set()
            for part in parts:
                hit.update(row for row, leaks in enumerate(find_leaks(piece, part.value)[1]) if leaks)
            for row in leaky:
                if row in hit:
                    left = without_leaks(piece.text(row), [p.value for p in parts])
                    words, _ = _words(TextSlice(0, np.frombuffer(left, np.uint8), np.array([0, len(left)])))
                    out[piece.first_row + row] = left.decode() if len(words.starts) else "\0"
        return pa.array(out, pa.string())

    # A lone zero character stands for "nothing left" until the row is dropped, unless the text was one before.
    # Spark repeats a deterministic function in the filter below and would search every text twice.
    once = cleaned.asNondeterministic()
    clean = docs.withColumn("text", F.struct(F.col("text").alias("before"), once("text").alias("after")))
    emptied = (F.col("text.after") == "\0") & (F.col("text.before") != "\0")
    clean = clean.filter(~F.coalesce(emptied, F.lit(False))).withColumn("text", F.col("text.after"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
