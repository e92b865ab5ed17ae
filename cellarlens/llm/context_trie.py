"""Prediction by partial matching over bytes, with counts gathered beforehand.

A context is the up to ``depth`` bytes before a byte. The longest known context predicts the
byte; where the byte never followed it, the model pays for an escape and asks the context
without its first byte, from which all bytes that the longer context already knew are
excluded. Since everything that follows a context also follows its shorter forms, what an
exclusion takes away depends on the context alone and is worked out when the trie is built.

Strings of up to seven bytes are held as integers: the length in the top byte, the string below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cellarlens.llm.text_arrays import mixed

#: Longest string (context and the byte it predicts) that fits the integer form.
MOST_BYTES = 7
END = b"\n"
#: Taken from the count of each byte that a context knows, and given to the escape.
DISCOUNT = 0.25


def word_stream(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of each text, each followed by a space, the last one or none by an end.

    Returns all bytes, the positions to predict and where each text's positions begin. ``depth``
    end bytes lie before each text, so that no context reaches into the text before it.
    """
    pad = END * depth
    streams = [pad + b" ".join(text.lower().split()) + END for text in texts]
    sizes = np.array([len(s) for s in streams], np.int64)
    data = np.frombuffer(b"".join(streams), np.uint8)
    own = np.ones(len(data), bool)
    begin = np.cumsum(sizes) - sizes
    own[(begin[:, None] + np.arange(depth)).ravel()] = False
    return data, np.flatnonzero(own), np.cumsum(sizes - depth) - (sizes - depth)


def strings_ending(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes up to and including each position, as plain integers."""
    recent = data.astype(np.uint64)
    for step in (1, 2, 4):
        recent[step:] |= recent[:-step] << np.uint64(8 * step)
    return recent[positions] & np.uint64((1 << (8 * length)) - 1)


def tagged(strings: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each string, in integer form."""
    low = np.uint64((1 << (8 * length)) - 1)
    return (strings & low) | np.uint64(length << 56)


class Lookup:
    """Positions of 64-bit keys in the array that it was built from, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 1.5).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            placed = self.places[slots] == left
            self.keys[slots[placed]] = keys[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        slots = self._slots(keys)
        places = self.places[slots]
        clash = np.flatnonzero((places >= 0) & (self.keys[slots] != keys))
        while len(clash):
            slots[clash] = (slots[clash] + 1) & (len(self.keys) - 1)
            places[clash] = self.places[slots[clash]]
            clash = clash[(places[clash] >= 0) & (self.keys[slots[clash]] != keys[clash])]
        return places


@dataclass
class ContextTrie:
    """Natural logarithms of what each known string and context contributes to a code length."""

    depth: int
    strings: Lookup
    plain: np.ndarray
    count: np.ndarray
    contexts: Lookup
    escape: np.ndarray
    next_total: np.ndarray
    next_escape: np.ndarray
    unseen: float

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, depth: int) -> ContextTrie:
        """``keys``: tagged strings of 1 to ``depth`` + 1 bytes with their counts.

        A string may be left out only together with all longer ones that end in it.
        """
        order = np.argsort(keys)
        keys, n = keys[order].astype(np.uint64), counts[order].astype(np.float64)
        length = keys >> np.uint64(56)
        low = keys & np.uint64((1 << 56) - 1)
        shorter = (length - np.uint64(1)) << np.uint64(56)
        context = (low >> np.uint64(8)) | shorter
        contexts, first = np.unique(context, return_index=True)
        strings = Lookup(keys)

        kept = np.add.reduceat(n, first) if len(first) else np.zeros(0)
        distinct = np.diff(np.append(first, len(keys))).astype(np.float64)
        seen = strings.find(contexts)
        follows = np.maximum(kept, np.where(seen >= 0, n[seen] if len(n) else 0, 0))
        total = follows
        escapes = DISCOUNT * distinct + follows - kept

        # What remains of the next shorter context once this one's followers are excluded.
        tail = (low & ((np.uint64(1) << ((length - np.uint64(1)) * np.uint64(8))) - np.uint64(1))) | shorter
        in_shorter = strings.find(tail)
        known = np.where(in_shorter >= 0, n[in_shorter] if len(n) else 0, 0)
        excluded = np.add.reduceat(known, first) if len(first) else np.zeros(0)
        size = contexts >> np.uint64(56)
        less = np.where(size > 0, size - np.uint64(1), 0).astype(np.uint64)
        parent_key = (contexts & ((np.uint64(1) << (less * np.uint64(8))) - np.uint64(1))) | (less << np.uint64(56))
        lookup = Lookup(contexts)
        parent = lookup.find(parent_key)
        next_total = total[parent] - excluded if len(total) else total
        next_escape = escapes[parent] - DISCOUNT * distinct if len(total) else total
        certain = (next_total < 0.1) | (next_escape < 0.1)
        log = lambda x: np.log(np.where(certain, 1, x)).astype(np.float32)
        of = np.repeat(np.arange(len(contexts)), distinct.astype(np.int64))
        return cls(
            depth,
            strings,
            (np.log(n - DISCOUNT) - np.log(total[of])).astype(np.float32),
            np.log(n - DISCOUNT).astype(np.float32),
            lookup,
            (np.log(escapes) - np.log(total)).astype(np.float32),
            log(next_total),
            log(next_escape),
            -float(np.log(256 - distinct[0])) if len(distinct) and distinct[0] < 256 else -float(np.log(256)),
        )

    def log_probability(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of the byte at each position."""
        recent, same = np.unique(strings_ending(data, positions, self.depth + 1), return_inverse=True)
        return self.of_strings(recent)[same]

    def of_strings(self, recent: np.ndarray) -> np.ndarray:
        """The same for the last byte of each string of ``depth`` + 1 bytes."""
        out = np.zeros(len(recent))
        left = np.arange(len(recent))
        excluding = np.zeros(len(recent), bool)
        total, escape = np.zeros(len(recent), np.float32), np.zeros(len(recent), np.float32)
        for length in range(self.depth + 1, 0, -1):
            place = self.strings.find(tagged(recent, length))
            hit = place >= 0
            found = place[hit]
            out[left[hit]] += np.where(excluding[hit], self.count[found] - total[hit], self.plain[found])
            recent, left, excluding = recent[~hit], left[~hit], excluding[~hit]
            total, escape = total[~hit], escape[~hit]
            context = self.contexts.find(tagged(recent >> np.uint64(8), length - 1))
            known = context >= 0
            at = context[known]
            out[left[known]] += np.where(excluding[known], escape[known] - total[known], self.escape[at])
            total[known], escape[known] = self.next_total[at], self.next_escape[at]
            excluding |= known
        out[left] += self.unseen
        return out
