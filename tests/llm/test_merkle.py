"""The manifest against trees built in plain Python, on small and odd tables."""

import hashlib

import pytest

from cellarlens.llm import merkle

FIELDS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row[f] for f in FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """Root of a list of digests, and the siblings of each from the leaf up."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, place in enumerate(at):
            other = place ^ 1
            proofs[k].append(digests[other] if other < len(digests) else "")
            at[k] = place // 2
        digests = [sha("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
    return digests[0], proofs


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    found = {}
    for name in names:
        own = sorted(trees[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        found[name] = (own, *tree([leaf(r) for r in own]))
    root, upper = tree([found[n][1] for n in names])
    out = []
    for name, above in zip(names, upper, strict=True):
        own, subroot, proofs = found[name]
        out += [(r["doc_id"], leaf(r), subroot, root, sha("".join(p + above))) for r, p in zip(own, proofs, strict=True)]
    return out


def result(df):
    proofs = merkle.manifest(df, FIELDS, tree="lang", order="doc_id", carry=("doc_id",))
    columns = ["doc_id", "leaf", "subroot", "root", merkle.siblings_digest(proofs.path).alias("proof")]
    rows = proofs.select(*columns, merkle.root_from(proofs.leaf, proofs.path).alias("again")).collect()
    assert all(r.again == r.root for r in rows)
    return [tuple(r)[:5] for r in rows]


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {"en": 13, "é": 1, "": 2, None: 8, "z": 5}
    rows = [{"doc_id": 7 * i + len(str(n)), "lang": n, "text": f"ü{i}"} for n, k in sizes.items() for i in range(k)]
    rows += [{"doc_id": None, "lang": "en", "text": None}, {"doc_id": None, "lang": "en", "text": "x" * 700_000}]
    rows += [rows[0], rows[0], {"doc_id": rows[0]["doc_id"], "lang": "en", "text": "another"}]
    df = spark.createDataFrame([(*r.values(), "clash") for r in rows], "doc_id long, lang string, text string, root string")
    assert by_text(result(df)) == by_text(expected(rows))


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    df = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    digest = leaf({"doc_id": 1, "lang": None, "text": None})
    assert result(df) == [(1, digest, digest, digest, sha(""))]
    assert result(df.limit(0)) == []


def test_changed_rows_fail_their_proof(spark):
    df = spark.createDataFrame([(i, "en", "a", "b" if i % 3 == 0 else "a") for i in range(20)], "doc_id long, lang string, text string, seen string")
    rows = merkle.audited(df, FIELDS, "lang", "doc_id", now={"text": "seen"}, carry=("doc_id",)).collect()
    assert {r.doc_id for r in rows if not r.verified} == set(range(0, 20, 3))
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
