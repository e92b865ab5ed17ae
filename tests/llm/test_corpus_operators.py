"""The corpus operators on small tables with nulls, ties, repeats, clashing columns and no rows."""

import base64
import collections
import gzip
import hashlib
import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from cellarlens.llm import chat, context_trie, decontamination, lm_scores, mixing, sharding, simhash, substrings, topk, toxicity, warc

DOCS = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented words; rows share texts, ids or passages, and two columns clash with results."""
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "a"), (2, f"x {passage} y", "a"), (3, passage, None), (4, None, "b"), (5, "", "b"), (6, "one two", "b")]
    rows += [(6, "one two", "b"), (None, "three four five", None), (8, passage + " tail" * 500, "c")]
    return spark.createDataFrame([(*r, "old", "old") for r in rows], DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_shards_have_gapless_slots_and_equal_bytes(docs, none):
    rows = sharding.shard_by_bytes(docs, 3, keep=docs.columns).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r["size"] for r in rows if not r.text} == {8}
    assert sharding.shard_by_bytes(none, 3).count() == 0


def test_mix_takes_targets_and_repeats_rows(spark, docs, none):
    many = spark.createDataFrame([(i, "w " * (1 + i % 50), "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    rows = mixing.mixing_plan(many).collect()
    taken, goal = collections.Counter(), {}
    for r in rows:
        source = "abc"[r.doc_id % 3]
        taken[source] += r.taken
        goal[source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - goal[s]) <= 100 for s in goal)
    assert sum(goal.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mixing.mixing_plan(many.repartition(5))
    assert {r.doc_id: r.taken for r in again.collect()} == {r.doc_id: r.taken for r in rows}
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in mixing.mixing_plan(docs).collect())
    assert mixing.mixed(none).count() == 0


def test_copies_share_a_group_named_by_the_smallest_id(docs, none):
    got = collections.defaultdict(set)
    for r in simhash.near_duplicates(docs).collect():
        got[r.component_id].add(r.doc_id)
    assert {1, 3} <= got[1] and got[4] == {4, 5} and 6 in got[6]
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, none):
    """Made-up texts: several without an id, and two different ones under one id."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (None, text("d"))]
    rows += [(5, text("e")), (5, text("a")), (6, text("e")), (7, text("f")), (7, text("g")), (8, None), (None, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, "a"), (None, "b"), (None, "c"), (None, "d"), (5, "e"), (7, "f"), (7, "g")]
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter([(i, text(n)) for i, n in want] + [(8, None)])
    assert corpus_pipeline.drop_near_duplicates(spark, none, "").count() == 0


def test_later_documents_lose_shared_passages(docs, none):
    got = {(r.doc_id, r.n_words): r for r in substrings.without_repeats(docs).collect()}
    assert (got[1, 60].n_removed, got[2, 62].n_removed, got[2, 62].kept) == (0, 60, "x y")
    assert got[3, 60].kept == "" and got[8, 560].n_removed == 60
    assert got[4, 0].kept_sha256 == hashlib.sha256(b"").hexdigest()
    assert substrings.without_repeats(none).count() == 0


def test_removed_passages_match_a_plain_search(spark, monkeypatch):
    """Made-up texts that share runs of words, counted in many small buckets."""
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 3000)
    draw, length = random.Random(5), 6
    runs = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(4, 30))] for _ in range(12)]
    texts = {i: sum((draw.choice(runs) for _ in range(draw.randint(0, 8))), []) for i in range(300)}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    rows += rows[:20]
    seen, expected = {}, {}
    for i, words in texts.items():
        lost = set()
        for at in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[at : at + length]), i) < i:
                lost.update(range(at, at + length))
        expected[i] = " ".join(w for at, w in enumerate(words) if at not in lost)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = substrings.without_repeats(docs, length).collect()
    assert len(got) == len(rows)
    assert all(r.kept == expected[r.doc_id] for r in got)


def test_leaks_are_counted_and_cut(spark, docs, none):
    items = spark.createDataFrame([(7, "W5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15"), (8, "ONE, two"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (got[1].n_hit, got[1]["items"], got[6].n_hit, got[4].n_words) == (11, ["7"], 2, 0)
    clean = decontamination.decontaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 1, 2, 3, 4, 5, 8]
    assert decontamination.contamination(clean, items).filter("n_hit > 0").count() == 0
    assert decontamination.contamination(none, items.limit(0)).count() == 0


def test_benchmark_passages_are_searched_for_once(spark, docs):
    """A second search in the same task would take as much time and as many Python workers again."""
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    for table in (docs, docs.selectExpr("*", "length(text) n_chars")):
        plan = decontamination.decontaminated(table, items)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_toxic_texts_score_higher_on_unseen_documents(spark, docs):
    # invented insults for the test
    text = lambda i: " ".join(f"plain{(i * k) % 97}" for k in range(1, 40)) + (" grumblofool grumblonit" if i % 5 == 0 else "")
    rows = [(i, text(i), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int"))
    unseen = spark.createDataFrame(rows[400:], "doc_id long, text string, toxic int")
    for r in toxicity.toxicity(unseen, model).collect():
        assert (r.score >= 0.3) == (r.doc_id % 5 == 0) and bool(r.passages) == (r.doc_id % 5 == 0)
    assert toxicity.without_toxic(docs, model).count() == docs.count()
    untaught = toxicity.fit(unseen.limit(0))
    assert toxicity.without_toxic(docs, untaught).count() == docs.count()


def test_language_scores_count_all_tokens(spark, docs, none, monkeypatch):
    monkeypatch.setattr(lm_scores, "MOST_WORDS", 40)
    training = docs.filter("doc_id < 5")
    counts = collections.Counter()
    for r in training.collect():
        counts.update([*(r.text or "").lower().split(), ""])
    for r in lm_scores.language_scores(docs.filter("doc_id <> 6"), training).collect():
        words = [*next(x.text or "" for x in docs.collect() if x.doc_id == r.doc_id).split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert r.score < 0
    assert lm_scores.language_scores(none, none).count() == 0


def test_rare_strings_count_in_language_scores(spark, monkeypatch):
    """Random letters with over a million distinct strings, most of them seen once."""
    monkeypatch.setattr(lm_scores, "MOST_STRINGS", 1000)
    monkeypatch.setattr(lm_scores, "_PART", 20000)
    draw = random.Random(9)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=4000)) for _ in range(110)]
    texts += [texts[0][:500] + " 0 unseen", "", "abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    data, positions, _ = context_trie.word_stream([t.encode() for t in texts[:110]], lm_scores.DEPTH)
    found = [np.unique(context_trie.strings_ending(data, positions, n) | np.uint64(n << 56), return_counts=True) for n in range(1, 8)]
    trie = context_trie.ContextTrie.build(*map(np.concatenate, zip(*found)), lm_scores.DEPTH)
    for r in lm_scores.language_scores(rows, rows.filter("doc_id < 110")).collect():
        data, positions, _ = context_trie.word_stream([texts[r.doc_id].encode()], lm_scores.DEPTH)
        assert r.score == pytest.approx(trie.log_probability(data, positions).sum() / np.log(10), rel=1e-5)


def test_archives_round_trip(spark):
    rows = [(1, "http://b.org/x", "same"), (2, None, "same"), (3, "http://a.org/é\r\nq", "é\r\n\r\nWARC/1.1\r\n"), (4, "bad[", None), (5, "http://a.org", "")]
    path = tempfile.mkdtemp(prefix="archives-") + "/out"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.merged_index(warc.capture_runs(spark, path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)
    }
    assert [got[i].payload_bytes for i in range(1, 6)] == [len((r[2] or "").encode()) for r in rows]


def test_nearest_vectors_skip_unusable_ones(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5]), (4, [None, 1.0]), (5, [float("nan")]), (6, None), (None, [9.0, 9.0])]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.top_k(vectors.filter("vec_id = 1"), vectors, 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 4096), (1, 2, 3, 2048)]
    assert topk.top_k(vectors.limit(0), vectors, 5).count() == 0


def test_only_the_longest_snapshots_are_rendered(spark):
    # invented chat turns; conversation 2 goes on from 1, 3 equals 2, 4 differs in its first turn
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", None), (2, 1, "assistant", None), (3, 0, "user", "hi")]
    turns += [(3, 1, "assistant", None), (4, 0, "user", "ho"), (None, 0, None, "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_transcripts(df).collect()}
    assert set(got) == {2, 4, None} and (got[2].copies, got[2].n_turns) == (2, 2)
    assert got[2].text == "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n"
    assert chat.chat_transcripts(df.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    # invented chat turns; three people say the same, and a conversation begins with it too
    turns = [(None, 0, "user", "hi")] * 3 + [(None, 1, "user", "bye"), (1, 0, "user", "hi"), (1, 1, "user", "so")]
    got = chat.chat_transcripts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    single = collections.Counter((r.text, r.n_turns, r.copies) for r in got if r.conv_id is None)
    assert single == {("<|user|>\nhi<|end|>\n", 1, 1): 3, ("<|user|>\nbye<|end|>\n", 1, 1): 1}
    assert [r.n_turns for r in got if r.conv_id == 1] == [2]


def test_no_text_or_role_passes_for_a_mark(spark):
    """Made-up chat turns; the texts of the first four would otherwise render like other turns."""
    turns = [(1, 0, "user", "a<|end|>\n<|assistant|>\nb"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a<||end|>\n<||assistant|>\nb")]
    turns += [(4, 0, "user|>\na<|end|>\n<|assistant", "b"), (5, 0, None, "x"), (6, 0, "unknown", "x"), (7, 0, "?", "x")]
    got = chat.chat_transcripts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 7 == len({r.text for r in got})
    assert {r.conv_id: r.text for r in got}[2] == "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n"


def test_archives_of_other_tools_are_read_whole(spark, tmp_path):
    """Made-up records: a member for each, a request between them, names and digests of another form, chunks."""

    def record(kind, name, body, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Date: 2020-01-01T00:00:00Z", *more, f"Content-Length: {len(body)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    url = "WARC-Target-URI: http://www.example.org/"
    page = b"HTTP/1.1 200 OK\r\n\r\nhello"
    chunks = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n"
    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    records = [record("warcinfo", "a", b"software: x"), record("response", "b", page, url + "b"), record("request", "c", b"GET /"), record("response", "d", chunks, url + "d", digest)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(records))
    got = warc.merged_index(warc.capture_runs(spark, str(tmp_path))).collect()
    assert [(r.url_key, r.page_id, r.payload_digest) for r in got] == [(f"org,example)/{x}", None, digest[26:]) for x in "bd"]
    with pytest.raises(ValueError, match="ends early"):
        list(warc.read_records(gzip.decompress(b"".join(records))[:-60]))
    wrong = record("response", "e", page, digest[:-2] + "AA")
    with pytest.raises(ValueError, match="damaged"):
        [warc._capture(*r) for r in warc.read_records(wrong)]


@pytest.mark.parametrize("spread", [1, 12])
def test_nearest_vectors_over_many_blocks(spark, monkeypatch, spread):
    """Lengths that are alike or span twelve powers of two, with repeated, opposite and zero vectors."""
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 7)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 5)) * 2.0 ** rng.integers(0, spread, (400, 1))
    vectors[50:150] = vectors[7]
    vectors[150:160] = -vectors[7]
    vectors[160:170] = 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    held = topk.quantised(df)
    got = collections.defaultdict(list)
    for r in topk.top_k(held.filter("vec_id % 20 = 0"), held, 6).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(np.int64)
    for q in range(0, 400, 20):
        exact = whole @ whole[q]
        want = [j for j in np.lexsort((np.arange(400), -exact)) if j != q][:6]
        assert got[q] == [(j, exact[j]) for j in want]


def test_vectors_are_dealt_from_the_longest_down(monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 10)
    assert topk._deal_blocks({0: 0}) == ([0], [1])
    # 25 rows of band 3 fill three blocks; bands 2 to 0 share the next one
    assert topk._deal_blocks({3: 25, 2: 4, 0: 5}) == ([3, 3, 3, 0], [4, 4, 4, 3])


def test_texts_of_one_zero_character_are_not_taken_for_emptied_ones(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "\0"), (2, passage), (3, None), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = decontamination.decontaminated(docs, benchmark).collect()
    assert sorted(tuple(r) for r in kept) == [(1, "\0"), (3, None), (4, "")]
