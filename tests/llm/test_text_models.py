"""Text helpers and models without Spark, against plain versions."""

import math
import random
import re

import numpy as np
import pytest
import pyarrow as pa
from xxhash import xxh64_intdigest

from cellarlens.llm import context_trie, decontamination, simhash, text_arrays, topk, toxicity, warc

TEXTS = ["", None, " a  b\tc\n", "É é ÀB x", "one", "x" * 5000 + " y", "A B C d e f g h"] * 3


def slices():
    return list(text_arrays.text_slices(pa.array(TEXTS).slice(1), limit=20))


def test_slices_hold_all_texts_and_words():
    pieces = slices()
    assert [p.text(r).decode() for p in pieces for r in range(len(p))] == [t or "" for t in TEXTS[1:]]
    for piece in pieces:
        words = text_arrays.find_words(piece)
        spans = [piece.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
        assert spans == [w for r in range(len(piece)) for w in piece.text(r).split()]


def test_xxh64_matches_the_reference_for_all_lengths():
    random.seed(1)
    parts = [bytes(random.choices(range(256), k=n)) for n in range(140)]
    ends = np.cumsum([len(p) for p in parts])
    got = text_arrays.xxh64(np.frombuffer(b"".join(parts), np.uint8), ends - np.arange(140), ends)
    assert got.tolist() == [xxh64_intdigest(p, 42) for p in parts]


def test_window_hashes_depend_on_words_alone():
    (piece,) = text_arrays.text_slices(pa.array(["a b c a b c", "c a b"]))
    words = text_arrays.find_words(piece)
    first, hashes = text_arrays.hash_windows(text_arrays.hash_words(piece.data, words), words, 3)
    assert first.tolist() == [0, 1, 2, 3, 6]
    assert hashes[0] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3


def test_fingerprint_groups_match_all_pairs():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 80, 4)).astype(np.uint64)
    near = centre[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)
    for bits in (near[:4].ravel(), np.unique(near.ravel())):
        group = simhash.group_close(bits)
        close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
        want = np.arange(len(bits))
        while (low := np.where(close, want[None, :], len(bits)).min(axis=1)).tolist() != want.tolist():
            want = low
        assert group.tolist() == want.tolist()


def test_automaton_finds_every_window_and_whole_short_items():
    random.seed(5)
    items = {str(i): [random.choice("abcd") for _ in range(random.randint(0, 9))] for i in range(12)}
    automaton = decontamination.SuffixAutomaton.build(
        [(n, np.array([ord(c) for c in w], np.uint64)) for n, w in items.items()], window=4
    )
    for _ in range(200):
        doc = [random.choice("abcde") for _ in range(12)]
        want = set()
        for name, words in items.items():
            size = min(4, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                want |= {(i, i + size, name) for i in range(13 - size) if doc[i : i + size] == words[k : k + size]}
        assert {(a, b, n) for a, b, names in automaton.read([ord(c) for c in doc]) for n in names} == want


def test_maximal_segments_match_their_definition():
    random.seed(7)
    for _ in range(200):
        scores = [random.choice([-2, -1, 1, 3]) for _ in range(12)]

        def best(lo, hi):
            """Highest sum first, then the same on either side of it."""
            runs = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            total, _, _, a, b = max(runs)
            return [*best(lo, a), total, *best(b, hi)]

        before = np.append(0.0, np.cumsum(scores))
        got = toxicity.maximal_segments(np.flatnonzero(np.array(scores) > 0), before)
        assert sorted(s for _, _, s in got) == sorted(best(0, 12))


def test_context_trie_gives_probabilities():
    texts = [b"the cat sat on the mat", b"the dog sat", b"a cat"]
    data, positions, _ = context_trie.word_stream(texts, 3)
    keys, counts = [], []
    for size in range(1, 5):
        key, n = np.unique(context_trie.strings_ending(data, positions, size), return_counts=True)
        keys.append(key | np.uint64(size << 56))
        counts.append(n)
    trie = context_trie.ContextTrie.build(np.concatenate(keys), np.concatenate(counts), 3)
    for before in (b"\n\n\n", b"the", b"cat", b"zzz", b"s\x00t"):
        rows = np.frombuffer(b"".join(before + bytes([b]) for b in range(256)), np.uint8)
        assert math.isclose(np.exp(trie.log_probability(rows, np.arange(3, 1024, 4))).sum(), 1, rel_tol=1e-5)


def test_impact_index_is_exact():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-9, 10, (300, 6))
    index = topk.ImpactIndex.build(np.arange(300), vectors)
    query, found, score = index.search(np.arange(0, 300, 20), vectors[::20], 7)
    for q in range(0, 300, 20):
        exact = vectors @ vectors[q]
        want = [j for j in np.lexsort((np.arange(300), -exact)) if j != q][:7]
        assert found[query == q].tolist() == want and score[query == q].tolist() == exact[want].tolist()


def test_loser_tree_merges_any_number_of_runs():
    random.seed(2)
    for k in range(6):
        runs = [
            sorted(({"url_key": random.choice("ab"), "captured_at": "", "page_id": random.randint(0, 9)} for _ in range(n)), key=warc.capture_order)
            for n in random.choices(range(5), k=k)
        ]
        got = [warc.capture_order(c) for c in warc.merge_runs(runs)]
        assert got == sorted(warc.capture_order(c) for run in runs for c in run)


def test_removed_leaks_leave_none_behind():
    item = "k1 k2 k3 k4 k5"
    words, hashes = decontamination._words(next(text_arrays.text_slices(pa.array([item]))))
    automaton = decontamination.SuffixAutomaton.build([("i", hashes)], window=5)
    text = b"Before, K1 k2 k1 k2 k3 k4 k5 k3 k4 k5! after"
    assert re.findall(rb"\w+", decontamination.without_leaks(text, [automaton])) == [b"Before", b"after"]


def test_long_ordinary_text_is_scanned_in_linear_time():
    """Each positive word begins lower than all before it; looking at those again would take hours."""
    scores = np.tile([0.5, -1.0], 200_000)
    found = toxicity.maximal_segments(np.flatnonzero(scores > 0), np.append(0.0, np.cumsum(scores)))
    assert len(found) == 200_000 and {round(score, 6) for *_, score in found} == {0.5}


def test_decay_of_sums_in_clean_text():
    decay = toxicity._decay(np.array([-1.0, 2.0]), np.array([0.9, 0.1]))
    assert 0.9 * np.exp(-decay) + 0.1 * np.exp(2 * decay) == pytest.approx(1.0)
    assert toxicity._decay(np.array([-1.0]), np.array([1.0])) == pytest.approx(2.0)


def test_links_do_not_depend_on_how_rows_are_batched():
    """A run of equal keys may end within a batch, at its end, or go on over several."""
    rng = np.random.default_rng(4)
    key = np.sort(rng.integers(0, 9, 400))
    bits = rng.integers(0, 1 << 7, 400)

    def links(size):
        cuts = [pa.RecordBatch.from_arrays([pa.array(x[at : at + size]) for x in (key, bits)], ["key", "bits"]) for at in range(0, 400, size)]
        found = [b.to_pydict() for b in simhash._link_batches(iter([cuts[0].slice(0, 0), *cuts]))]
        return [pair for f in found for pair in zip(f["a"], f["b"], strict=True)]

    whole = links(400)
    assert whole and all(links(size) == whole for size in (1, 7, 40, 399))
    ends = np.flatnonzero(np.diff(key)) + 1
    assert len(ends) == 8 and links(int(ends[0])) == whole
