"""Near words against comparing all pairs, and forms and roots against following them in Python."""

import collections
import random
import re

import numpy as np
import pytest

from cellarlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = collections.Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def result(df):
    rows = spelling.variants(df).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.fixture(scope="module")
def texts():
    """Invented words from few letters, so that many are near each other, with odd texts among them."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcéÿ", k=pick.randint(4, 7))) for _ in range(700)]
    weights = [1 / (1 + k) for k in range(len(words))]
    texts = [" ".join(pick.choices(words, weights, k=60)) for _ in range(120)]
    chain = ["aaaaaaaab"] * 3 + ["aaaaaaabb"] * 6 + ["aaaaaabbb"] * 12 + ["aaaaabbbb"] * 24 + ["aaaabbbbb"] * 48
    return [*texts, texts[0], None, "", "7-?", "Été-ÉTÉS étés's ÉTÉS Étés " * 3, " ".join(chain), "long" * 500 + " x " + ("long" * 500 + " ") * 3]


@pytest.mark.parametrize("cell", [1 << 13, 20])
def test_equals_comparing_all_pairs(spark, texts, monkeypatch, cell):
    monkeypatch.setattr(spelling, "_CELL", cell)
    df = spark.createDataFrame([(t, "old", 1) for t in texts], "text string, word string, n int")
    found = result(df)
    assert found == expected(texts) and any(r[1] for r in found)
    assert {r[2] for r in found if r[0] == "aaaaaaaab"} == {"aaaabbbbb"}


def test_tables_without_words_give_no_rows(spark):
    df = spark.createDataFrame([(None,), ("",), ("once upon",)], "text string")
    assert result(df) == result(df.limit(0)) == set()


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_CHUNK", 10)
    text = "Alpha beta, gammaÉ delta7epsilon " * 20 + "z" * 50
    assert list(spelling._words(text)) == ["alpha", "gammaÉ", "delta", "epsilon"] * 20 + ["z" * 50]


def test_range_search_finds_all_points_in_reach():
    """Also where many points are equal, or too many letters to count."""
    draw = np.random.default_rng(1)
    points = draw.integers(0, 3, (400, 32)).astype(np.int8)
    points[:150], points[150:160] = points[0], 100
    queries = np.clip(points + draw.integers(-1, 2, points.shape) * (draw.random(points.shape) < 0.05), 0, 100).astype(np.int8)
    found = {(int(q), int(p)) for qs, ps in spelling.in_range(points, queries, 2) for q, p in zip(qs, ps, strict=True)}
    apart = np.abs(queries[:, None].astype(int) - points[None]).sum(axis=2)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(apart <= 2)), strict=True))
