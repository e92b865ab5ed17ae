"""Packed sequences: every id once, limits kept, no padding, and the same ids as encoding whole texts."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellarlens.llm import jobs, packing
from cellarlens.llm.packing import Limits, Piece


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(packed, examples, limits, cut):
    parts = collections.defaultdict(list)
    for pieces in packed:
        assert sum(p.tokens for p in pieces) <= limits.tokens
        assert len(pieces) <= limits.segments
        assert sum(p.loss_tokens for p in pieces) <= limits.loss_tokens
        total = sum(p.tokens for p in pieces)
        assert not cut or total == limits.tokens or total.bit_count() == 1
        for p in pieces:
            parts[p.example].append((p.start, p.end))
    for e in examples:
        spans = sorted(parts.pop(e.example))
        assert spans[0][0] == 0 and spans[-1][1] == e.end
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert cut or len(spans) == 1 or e.tokens > limits.tokens or e.loss_tokens > limits.loss_tokens
    assert not parts


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(), Limits(128, 4, 50), Limits(100, 3, 100)])
def test_all_limits_hold_and_every_token_is_packed_once(monkeypatch, limits, cut):
    monkeypatch.setattr(packing, "_POOL_EXAMPLES", 200)
    pick = random.Random(5)
    sizes = [pick.choice([1, 1, 2, pick.randint(1, 90), pick.randint(1, 3000)]) for _ in range(900)]
    examples = [Piece(i, 0, n, pick.choice([0, pick.randint(0, n)])) for i, n in enumerate(sizes)]
    check(list(packing.sequences(iter(examples), limits, cut)), examples, limits, cut)


def test_whole_examples_fill_sequences_well():
    """Prompts without loss sit beside answers that are all loss, so that both limits are used."""
    examples = [Piece(i, 0, 50, 50 * (i % 2)) for i in range(400)]
    packed = list(packing.sequences(iter(examples), Limits(100, 8, 50), cut=False))
    assert len(packed) == 200


def test_ids_equal_those_of_whole_texts(spark, tokenizer_path):
    """Odd texts: none, empty, spaces only, a spelt-out special token, one of over a million characters."""
    texts = [None, "", " \n\t ", "Don't  STOP now, it's 42!", "été ΣΣ x\x1cy", "a<|endoftext|>b", "né " * 400_000, "x" * 3000]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(3, texts[3], "old"), (None, "no id", "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = packing.packed(df, tokenizer_path).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text, _ in rows}
    held = collections.Counter()
    for r in got:
        part = expected[r.doc_id][r.start : r.start + r.length]
        assert np.frombuffer(r.ids, "<u4").tolist() == part
        held.update((r.doc_id, r.start + k) for k in range(r.length))
    assert held == {(i, k): 2 if i == 3 else 1 for i, ids in expected.items() for k in range(len(ids))}
    assert packing.packed(df.limit(0), tokenizer_path).count() == 0


def test_prompts_bear_no_loss(spark, tokenizer_path):
    """A question and an answer made up for this test."""
    df = spark.createDataFrame([(1, "four", "two and two")], "doc_id long, text string, question string")
    row = packing.packed(df, tokenizer_path, prompt="question").agg({"length": "sum", "loss_tokens": "sum"}).first()
    assert (row["sum(length)"], row["sum(loss_tokens)"]) == (5, 2)


def test_documents_lie_gapless_in_sequences(spark, sf0001, tokenizer_path):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = jobs.packed_documents(spark, sf0001).collect()
    places, held = collections.defaultdict(list), collections.Counter()
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        ids = tokenizer.encode(docs[r.doc_id] or "", add_special_tokens=False).ids + [1]
        held[r.doc_id] += r.length
        part = np.array(ids[r.start : r.start + r.length], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(part.tobytes())
    assert set(held) == set(docs)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 2048 or at.bit_count() == 1
