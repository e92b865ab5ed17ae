"""Packing examples into training sequences of one length.

Examples are vectors: tokens, one segment, and loss-bearing tokens. A sequence has a limit on each.
It is filled by the dot-product heuristic: of the examples that still fit, the one whose demand
points most in the direction of the room that is left goes in next. Where cutting is allowed, one
more example is cut to fill the rest, and a sequence that can't be filled keeps as many tokens as
need no padding; what it gives back is packed again.

Each task packs the texts that it reads, so tokens are never shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A run of one example's token ids; loss begins at the id numbered ``loss_from``."""

    example: int
    start: int
    end: int
    loss_from: int

    @property
    def tokens(self) -> int:
        return self.end - self.start

    @property
    def loss_tokens(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = self.start + tokens
        return self._replace(end=at), self._replace(start=at)

    def most(self, tokens: int, loss_tokens: int) -> int:
        """Length of its longest beginning within both limits."""
        before_loss = max(0, min(self.end, self.loss_from) - self.start)
        return min(self.tokens, tokens, before_loss + loss_tokens)


#: Tokens and examples that a task chooses from at once.
_POOL_TOKENS, _POOL_EXAMPLES = 1 << 20, 1 << 10
#: Characters encoded at once; a longer text is cut at white space for it.
_CHUNK = 1 << 20
#: Words whose ids a worker remembers: at most twice as many.
_WORDS = 1 << 19
#: Letters and the marks behind them. An apostrophe is left out, since it can belong to what follows.
_PLAIN_WORD = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]*)")
#: Bytes of ids in one batch of results.
_BATCH = 1 << 23


class Pool:
    """Pieces that wait for a sequence, with their demands as rows of an array."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pieces: list[Piece] = []
        self.demand = np.zeros((64, 3))
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        at = len(self.pieces)
        if at == len(self.demand):
            self.demand = np.concatenate([self.demand, np.zeros_like(self.demand)])
        self.pieces.append(piece)
        self.demand[at] = piece.tokens, 1, piece.loss_tokens
        self.tokens += piece.tokens

    def take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.demand[at] = self.demand[len(self.pieces)]
        self.tokens -= piece.tokens
        return piece

    def best(self, room: np.ndarray, weights: np.ndarray) -> int | None:
        """The fitting piece with the largest weighted dot product of demand and room."""
        demand = self.demand[: len(self.pieces)]
        fits = np.flatnonzero((demand <= room).all(axis=1))
        return int(fits[np.argmax(demand[fits] @ (weights * room))]) if len(fits) else None

    def filling(self, room: np.ndarray) -> int | None:
        """A piece to cut: the longest one of which something fits."""
        demand = self.demand[: len(self.pieces)]
        some = np.flatnonzero((demand[:, 2] < demand[:, 0]) | (room[2] > 0)) if room[1] >= 1 else []
        return int(some[np.argmax(demand[some, 0])]) if len(some) else None

    def sequence(self, cut: bool) -> list[Piece]:
        """Fill one sequence and take its pieces out of the pool."""
        size = np.array(self.limits, float)
        # Demands count in parts of the limits, and more where all examples together need more.
        weights = self.demand[: len(self.pieces)].sum(axis=0) / size**3
        room, chosen = size.copy(), []
        while self.pieces and room[0] > 0 and room[1] > 0:
            at = self.best(room, weights)
            if cut and (at is None or (room[1] == 1 and self.pieces[at].tokens < room[0])):
                longest = self.filling(room)
                at = longest if longest is not None else at
            if at is None:
                break
            piece = self.take(at)
            fitting = piece.most(int(room[0]), int(room[2]))
            if fitting < piece.tokens:
                piece, rest = piece.cut(fitting)
                self.add(rest)
            chosen.append(piece)
            room -= piece.tokens, 1, piece.loss_tokens
        return self.trimmed(chosen) if cut and room[0] > 0 else chosen

    def trimmed(self, pieces: list[Piece]) -> list[Piece]:
        """Keep the largest power of two of the tokens, a length that isn't padded, and give back the rest."""
        keep = 1 << (sum(p.tokens for p in pieces).bit_length() - 1)
        kept = []
        for piece in pieces:
            if piece.tokens > keep:
                piece, rest = piece.cut(keep) if keep else (None, piece)
                self.add(rest)
            if piece:
                kept.append(piece)
                keep -= piece.tokens
        return kept


def sequences(examples: Iterator[Piece], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Pack a stream of examples, holding a bounded number of them.

    An example over a limit is cut into parts that fit, even where ``cut`` is false.
    """
    pool = Pool(limits)
    for example in examples:
        while (fitting := example.most(limits.tokens, limits.loss_tokens)) < example.tokens:
            part, example = example.cut(fitting)
            if part.tokens == limits.tokens:
                yield [part]
            else:
                pool.add(part)
        pool.add(example)
        if pool.tokens > _POOL_TOKENS or len(pool.pieces) > _POOL_EXAMPLES:
            while pool.tokens > _POOL_TOKENS // 2 or len(pool.pieces) > _POOL_EXAMPLES // 2:
                yield pool.sequence(cut)
    while pool.pieces:
        yield pool.sequence(cut)


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, for tokenizers that drop white space.

    Such a tokenizer never joins two words, so each word is encoded once and remembered. Where it
    also lower-cases words and sets punctuation apart, the marks behind a word are encoded on their
    own, and plain words go to its model without passing its text rules.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A text that spells out a special token doesn't get one.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        if self._whole(b"word a") != self._whole(b"word") + self._whole(b"a"):
            raise ValueError("the tokenizer must encode words apart from the white space between them")
        self.plain = self._whole(b"Word?!") == self._letters(b"word") + self._whole(b"?!")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null has none."""
        return [b"".join(map(self._ids, _chunks((text or "").encode()))) for text in texts]

    def _ids(self, chunk: bytes) -> bytes:
        words = (chunk.lower() if self.plain else chunk).split()
        found = list(map(self.ids.get, words))
        if None in found:
            found = [self._learn(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]
            if len(self.ids) > _WORDS:  # words not met for long are forgotten
                self.older, self.ids = self.ids, {}
        return b"".join(found)

    def _learn(self, word: bytes) -> bytes:
        ids = self.ids.get(word) or self.older.get(word)
        if ids is None:
            parts = _PLAIN_WORD.fullmatch(word) if self.plain else None
            if parts is None:
                ids = self._whole(word)
            elif parts[2]:
                ids = self._learn(parts[1]) + self._learn(parts[2])
            else:
                ids = self._letters(word)
        self.ids[word] = ids
        return ids

    def _whole(self, word: bytes) -> bytes:
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def _letters(self, word: bytes) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word.decode())]).tobytes()


def _chunks(text: bytes) -> Iterator[bytes]:
    """Cut a long text behind white space; a longer run without any stays whole."""
    at = 0
    while len(text) - at > _CHUNK:
        ends = [e for space in (b" ", b"\n", b"\t") if (e := text.find(space, at + _CHUNK)) >= 0]
        end = min(ends, default=len(text) - 1) + 1
        yield text[at:end]
        at = end
    yield text[at:]


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    return Encoder(shared.value)


def packed(
    examples: DataFrame,
    tokenizer_path: str | Path,
    limits: Limits = Limits(),
    end_id: int = 1,
    prompt: str | None = None,
    cut: bool = True,
) -> DataFrame:
    """Pack tokenized texts into sequences within ``limits``.

    ``examples`` needs ``doc_id`` and ``text``; ``prompt`` can name a column whose text comes
    first and bears no loss. Each example ends with ``end_id``. ``tokenizer_path`` is a file of
    the tokenizers library, read here and sent to the tasks.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its example before it), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``loss_tokens`` (of the piece),
    ``sequence_id`` and ``offset`` (in the sequence). Every id is in exactly one piece. With
    ``cut``, every sequence is full or a power of two long, so that none needs padding. Without it,
    examples that fit into a sequence stay whole, prompts with their answers, and sequences may
    need padding.

    A null or empty text is just its end. Repeated rows and ids are packed like any others, and
    an empty table gives no rows.
    """
    shared = examples.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "text"] + ([prompt] if prompt else [])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        waiting: dict[int, list] = {}  # example: id, token ids, tokens not yet in a sequence

        def read() -> Iterator[Piece]:
            number = 0
            for batch in batches:
                for at in range(0, len(batch), 64):
                    part = batch.slice(at, 64)
                    ids = encoder.encode(part.column(1).to_pylist())
                    prompts = encoder.encode(part.column(2).to_pylist()) if prompt else [b""] * len(ids)
                    for doc, before, own in zip(part.column(0).to_pylist(), prompts, ids, strict=True):
                        data = before + own + end
                        waiting[number] = [doc, data, len(data) // 4]
                        yield Piece(number, 0, len(data) // 4, len(before) // 4)
                        number += 1

        sequence = TaskContext.get().partitionId() << 40
        rows, size = deque(), 0
        for pieces in sequences(read(), limits, cut):
            offset = 0
            for piece in pieces:
                known = waiting[piece.example]
                doc, data, _ = known
                ids = data[4 * piece.start : 4 * piece.end]
                rows.append((doc, piece.start, piece.tokens, ids, len(data) // 4, piece.loss_tokens, sequence, offset))
                offset += piece.tokens
                size += len(ids) + 64
                known[2] -= piece.tokens
                if not known[2]:
                    del waiting[piece.example]
            sequence += 1
            if size > _BATCH:
                yield _pieces(rows)
                rows, size = deque(), 0
        if rows:
            yield _pieces(rows)

    return examples.select(*columns).mapInArrow(pack, ", ".join(f"{n} {k}" for n, k in _COLUMNS.items()))


_COLUMNS = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "ids": "binary",
    "doc_tokens": "long",
    "loss_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
}


def _pieces(rows: deque) -> pa.RecordBatch:
    kinds = [pa.binary() if kind == "binary" else pa.int64() for kind in _COLUMNS.values()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], list(_COLUMNS))
