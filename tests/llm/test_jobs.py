"""Each corpus job over a whole small table, against plain Python written from its definition."""

import base64
import collections
import hashlib
import math
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from cellarlens.llm import jobs

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return (text or "").encode().lower().decode()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def test_fingerprints_and_linked_groups(spark, sf0001, docs):
    prints = {}
    for i, r in docs.items():
        words = WORD.findall(lower(r.text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, sf0001).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_word_count_base_score(spark, sf0001, docs):
    tokens = {i: [*WORD.findall(lower(r.text)), None] for i, r in docs.items()}
    counts = collections.Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    total = sum(counts.values())
    rows = jobs.document_scores(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        known = sum(t in counts for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_mix_meets_its_targets(spark, sf0001, docs):
    size = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    sources = collections.Counter()
    for i, r in docs.items():
        sources[r.source] += size[i]
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, open_to = dict.fromkeys(names, 0.0), 1.5 * sum(size.values()), set(names)
    while left > 1e-6 and open_to:
        share = left / sum(weight[s] for s in open_to)
        left = 0.0
        for s in list(open_to):
            target[s] += share * weight[s]
            if target[s] >= 2 * sources[s]:
                left += target[s] - 2 * sources[s]
                target[s] = 2.0 * sources[s]
                open_to.discard(s)
    taken, rows = collections.Counter(), jobs.source_mix(spark, sf0001).collect()
    for r in rows:
        s = docs[r.doc_id].source
        assert (r["size"], r.source_size) == (size[r.doc_id], sources[s]) and r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[s] += r.taken
    assert len(rows) == len(docs)
    for s in names:
        assert abs(taken[s] - target[s]) <= max(size[i] for i, r in docs.items() if r.source == s)


def test_shards_hold_nearly_equal_bytes(spark, sf0001, docs):
    rows = jobs.document_shards(spark, sf0001).collect()
    size = {i: len((r.text or "").encode()) + 8 for i, r in docs.items()}
    held, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert (r["size"], r.text_crc32) == (size[r.doc_id], zlib.crc32((docs[r.doc_id].text or "").encode()))
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    mean = sum(size.values()) / jobs.SHARDS
    assert len(rows) == len(docs) and all(abs(held[k] - mean) <= max(size.values()) for k in range(jobs.SHARDS))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_equal_pages_revisit_the_last_one(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    last = {html: max(i for i, h in pages.items() if h == html) for html in set(pages.values())}
    got = {r.page_id: tuple(r)[1:5] for r in jobs.page_archives(spark, sf0001).collect()}
    assert got == {
        i: (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), *(("response", None) if last[h] == i else ("revisit", last[h])))
        for i, h in pages.items()
    }


def test_benchmark_words_are_counted(spark, sf0001, docs):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = {}
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        own = word.findall(lower(r.text))
        items[r.item_id] = {tuple(own[k : k + 10]) for k in range(max(1, len(own) - 9))} if own else set()
    owners = collections.defaultdict(set)
    for item, windows in items.items():
        for w in windows:
            owners[w].add(str(item))
    lengths = {len(w) for w in owners}
    for r in jobs.benchmark_leaks(spark, sf0001).collect():
        own, hit, found = word.findall(lower(docs[r.doc_id].text)), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in owners:
                    hit.update(range(k, k + n))
                    found |= owners[tuple(own[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), len(hit), len(found), digest, bool(hit))


def test_pipeline_keeps_clean_documents_once(spark, sf0001, docs):
    columns, kept = spark.read.parquet(f"{sf0001}/documents.parquet").columns, None
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "near_duplicates", "decontamination"):
        before = spark.read.parquet(f"{sf0001}/documents.parquet") if kept is None else kept
        kept = stages[name](spark, before, sf0001).cache()
        assert kept.columns == columns and {r.doc_id for r in kept.collect()} <= {r.doc_id for r in before.collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    clean = [i for i, toxic in labels.items() if toxic == 0 and i in docs]
    assert sum(r.doc_id in clean for r in kept.select("doc_id").collect()) > 0.5 * len(clean)
    final = corpus_pipeline.run(spark, sf0001)
    rows = final.collect()
    assert {"doc_id", "shard", "slot"} <= set(final.columns) and {r.doc_id for r in rows} <= {r.doc_id for r in kept.select("doc_id").collect()}
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) > 0
