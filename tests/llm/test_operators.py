"""Each operator against a brute-force version or an exact round trip, on rows built here.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gridhouse.llm import (byte_pairs, collisions, exact_dedup, language_id, language_model, line_dedup, mixture, neighbours,
                           perfect_hash, set_join, url_filter)
from gridhouse.session import scratch_root
from tests.helpers import assert_same, sf_dir

DOCS = "doc_id long, text string, lang string, source string, size string, copies string"


def made_up_texts():
    """Words at random, copies, near copies, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    for i in range(20):
        near = texts[i].split()
        near[len(near) // 2] = "changed"
        texts += [texts[i], " ".join(near)]
    return texts + [None, "", " \t\n", "One", "one", "x y \U0001f600 İ", "a" * 3000, "tail\n" * 400, " ".join(words * 20)]


def peak_of(run):
    """What a function returns, and the most bytes that Python and numpy held meanwhile."""
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en"][i % 2], [None, "b", "a", "c"][i % 4], "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).cache()


def words_of(text):
    return (text or "").encode().lower().split()


def rows_of(df):
    return {r[0]: r for r in df.collect()}


def test_perfect_hash_is_minimal_and_settles_every_key():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(perfect_hash.slots(perfect_hash.build(keys), keys)) == list(range(len(keys)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_digests_match_their_sql(spark, scale):
    folder = sf_dir(scale)
    assert_same(exact_dedup.documents_in_two_batches(spark, folder), exact_dedup.EXACT_DUPLICATES_SQL, folder)
    assert_same(line_dedup.document_line_digests(spark, folder), line_dedup.LINE_DIGESTS_SQL, folder)


def test_exact_dedup_of_a_batch_against_history(docs):
    got = rows_of(exact_dedup.deduplicate(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 <> 0")))
    texts = [t or "" for t in made_up_texts()]
    for i, text in enumerate(texts):
        same = [k for k, t in enumerate(texts) if t == text]
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())


def test_lines_keep_their_last_document_and_other_columns(spark):
    line = "  A line that is long enough to count as boilerplate\t"
    rows = [(i, f"{line}\nown {i}" if i < 6 else None, "kept") for i in range(8)]
    out = rows_of(line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string")))
    assert [out[i]["text"] for i in range(6)] == [f"own {i}" for i in range(5)] + [f"{line}\nown 5"]
    assert (out[0]["n_lines"], out[0]["n_dropped"], out[7]["text"], out[7]["n_lines"]) == (2, 1, "", 1)


def test_chunks_of_lines_hold_little_text_however_long_documents_are(spark):
    text = "a line that every one of these documents repeats in full\n"
    few_long = spark.createDataFrame([(i, text * 20_000 + str(i)) for i in range(12)], "doc_id long, text string")
    assert line_dedup.chunk_count(few_long) >= 12 * 20_000 * len(text) / 4_000_000
    dropped = line_dedup.drop_common_lines(few_long).select("doc_id", "n_dropped").collect()
    assert sorted(map(tuple, dropped)) == [(i, 20_000) for i in range(11)] + [(11, 0)]


def test_similar_documents_keep_no_shingles_on_disk(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "other words")], "doc_id long, text string")
    root = scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert {(r.doc_id, r.component_id) for r in set_join.similar_documents(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert not left & {"shingle-sets", "candidate-sets", "shared-keys", "key-heads", "open-keys", "pairs", "links"}


def test_texts_are_filed_by_one_python_process_a_task(docs, monkeypatch):
    filed = []
    monkeypatch.setattr(set_join, "shared_keys", lambda packed: filed.append(packed) or collisions.shared_keys(packed))
    set_join.similar_documents(docs)
    plan = filed[0]._jdf.queryExecution().executedPlan().toString()
    assert len(filed) == 1 and plan.count("MapInArrow") == 1


def test_keys_that_the_same_texts_share_count_once(spark):
    sets = {1: (5, 6), 2: (5, 6), 3: (5, 6, 7), 4: (-5, 6), 9: (5, 6)}
    members = spark.createDataFrame([(key, owner) for key, owners in sets.items() for owner in owners], "key long, owner long")
    assert sorted(map(tuple, collisions._telling_keys(members).select("key", "owner", "weight").collect())) == [
        (1, 5, 6), (1, 6, 6), (3, 5, 3), (3, 6, 3), (3, 7, 3), (4, -5, 2), (4, 6, 2)]


def test_clustering_a_chain_takes_few_jobs(spark):
    members = spark.createDataFrame([(key, key + end) for key in range(60) for end in (0, 1)], "key long, owner long")
    spark.sparkContext.setJobGroup("chain", "chain")
    found = collisions.cluster(members, lambda pairs: pairs).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in found} == {(text, 0) for text in range(61)}
    assert jobs < 100


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_equal_brute_force(docs, words, percent):
    sets = []
    for text in made_up_texts():
        w = words_of(text)
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = rows_of(set_join.similar_documents(docs, words, percent))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_texts_that_only_resemble_each_other_are_linked_past_their_head(spark):
    # 1 is the most central text of both others' keys, but only 2 and 3 are alike.
    members = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 1), (8, 4)], "key long, owner long")
    clusters = collisions.cluster(members, lambda pairs: pairs.where("a = 2 and b = 3"))
    assert sorted(map(tuple, clusters.collect())) == [(2, 2), (3, 2)]


def test_segment_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(7)
    tops = set_join.size_bands(400, 80)
    for size in [*range(1, 40), 100, 300]:
        for _ in range(20):
            one = rng.integers(0, 2**48, size).astype(np.uint64)
            changed = (size * 20 // 100) // 2
            other = np.concatenate([one[changed:], rng.integers(0, 2**48, changed).astype(np.uint64)])
            both = len(np.intersect1d(one, other))
            if 100 * both < 80 * (len(one) + len(other) - both):
                continue
            keys = []
            for tokens in (one, other):
                own = np.searchsorted(tops, [len(tokens)])
                keys.append(np.concatenate([set_join.segment_keys(tokens, np.array([len(tokens)]), b, tops, 80)[0] for b in (own, own + 1)]))
            assert len(np.intersect1d(*keys))


def test_tokens_equal_the_reference_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    got = rows_of(byte_pairs.decode_texts(byte_pairs.encode_texts(docs, path), path))
    assert got == rows_of(byte_pairs.encode_and_decode(docs, path))
    for i, text in enumerate(made_up_texts()):
        assert got[i]["ids"] == plain.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_language_model_counts_and_held_out_texts(spark, docs):
    tokens = {i: [*words_of(t), None] for i, t in enumerate(made_up_texts())}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    seen = collections.Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(seen.values())
    got = rows_of(language_model.score_texts(docs))
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)
        assert tuple(got[i])[1:5] == (held[i], len(ws), sum(seen[w] > 0 for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    tokens_of = {role: [ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 in folds] for role, folds in (("all", (0, 2, 3, 4)), ("main", (2, 3, 4)), ("held", (0,)))}
    words, pairs = ({role: collections.Counter(x for ws in texts for x in take(ws)) for role, texts in tokens_of.items()}
                    for take in (lambda ws: ws, lambda ws: zip([None, *ws], ws)))
    even = len(seen) + 1

    def parts(role, a, b):
        word = words[role][b] / sum(words[role].values()) * even
        return int(math.log2(words[role][a] + 1)), pairs[role][a, b] / words[role][a] * even if words[role][a] else word, word

    step = lambda x: round(4 * math.log2(x)) if x > 0 else -999
    cells = collections.Counter()
    for (a, b), n in pairs["held"].items():
        bucket, pair, word = parts("main", a, b)
        cells[bucket, step(pair), step(word)] += n
    weights = language_model.learn_weights(np.array([(*k, n) for k, n in cells.items()], float), int(math.log2(total + 2)) + 2)
    for i, ws in tokens.items():
        each = [(weights[k] @ [pair, word, 1]) / even for k, pair, word in (parts("all", a, b) for a, b in zip([None, *ws], ws))]
        assert got[i]["score"] == pytest.approx(sum(map(math.log10, each)), rel=1e-6)
    scored = language_model.document_scores(spark, sf_dir("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]


def test_adding_up_a_key_range_takes_little_memory():
    rng = np.random.default_rng(4)
    asked = [(i, i % 3, np.unique(rng.integers(0, 200_000, 40_000)).astype(np.uint64)) for i in range(12)]
    rows = pa.Table.from_pylist(
        [{"range": 0, "chunk": i, "role": role, "keys": language_model.pack_planes(keys, language_model.KEY_BYTES),
          "counts": language_model.pack_planes(keys % np.uint64(5) + np.uint64(i), language_model.PLACE_BYTES)} for i, role, keys in asked],
        pa.schema([("range", pa.int32()), ("chunk", pa.int64()), ("role", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
    got, peak = peak_of(lambda: language_model._add_up(rows))
    assert peak < 50 * sum(len(keys) for _, _, keys in asked)
    main, held = np.zeros(200_000, np.uint64), np.zeros(200_000, np.uint64)
    for i, role, keys in asked:
        if role != language_model.UNSEEN:
            (main if role == language_model.MAIN else held)[keys] += keys % np.uint64(5) + np.uint64(i)
    for (i, role, keys), row in zip(asked, got.to_pylist()):
        assert (row["chunk"], row["role"]) == (i, role)
        assert (language_model.unpack_planes(row["all"], language_model.COUNT_BYTES) == (main + held)[keys]).all()
        expected = main[keys] if role == language_model.HELD else []
        assert language_model.unpack_planes(row["main"], language_model.COUNT_BYTES).tolist() == list(expected)
    assert sum(x or 0 for x in got["distinct"].to_pylist()) == np.count_nonzero((main + held)[::2])


def test_mix_meets_its_targets_and_repeats(spark):
    folder = sf_dir("sf0.01")
    runs = [sorted(map(tuple, mixture.document_shares(spark, folder).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    taken, target = collections.Counter(), {}
    for _, size, source_size, goal, words, copies in runs[0]:
        assert words == copies * size <= 3 * size and goal <= 3 * source_size
        taken[source_size] += words
        target[source_size] = goal
    assert all(abs(taken[s] - goal) <= 0.05 * goal for s, goal in target.items())


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("=a", "a", 90), ("=b", "b", 5), ("=c", "c", 5), ("none", None, 0)], "source_key string, source string, source_size long")
    got = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert got == {"a": 70.0, "b": 15.0, "c": 15.0, None: 0.0}


def test_mix_keeps_clashing_columns_out(docs):
    mixed = mixture.mix_sources(docs)
    assert mixed.count() == len(made_up_texts()) and dict(mixed.dtypes)["copies"] == "bigint"


def test_mix_shares_copies_out_among_equal_rows(spark):
    rows = [(1, "a", "one two")] * 6 + [(2, "b", "one two three four")]
    got = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    of_a = [r for r in got if r["source"] == "a"]
    assert len(got) == 7 and {r["copies"] for r in of_a} == {0, 1}
    assert abs(sum(r["taken"] for r in of_a) - of_a[0]["target"]) <= 2


def test_mix_shuffles_texts_once(spark):
    documents = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixture.mix_sources(documents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange of the texts, one of what was drawn for them.
    assert plan.count("Exchange hashpartitioning(row#") == 2


def test_languages_of_held_out_documents(spark):
    all_docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    model = language_id.fit_trigrams(all_docs.where("doc_id % 2 = 0"))
    blind = language_id.document_evidence(all_docs.where("doc_id % 2 = 1")).withColumn("declared", F.lit(None).cast("string"))
    found = language_id.identify(blind, model).join(all_docs, F.col("row") == F.col("doc_id"))
    right, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("double")), F.count(F.lit(1))).first()
    assert total == all_docs.where("doc_id % 2 = 1").count() and right > 0.95


def test_texts_in_no_known_language_are_rejected(spark):
    """None of the clean documents goes; texts made up of something else do."""
    all_docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    model = language_id.fit_trigrams(all_docs.where("doc_id % 2 = 0"))
    rng = random.Random(8)
    strange = ["Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.", "—", "123 -- 456", None, "",
               " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=7)) for _ in range(40)), "幸せな家族はどれもみな同じようにみえる"]
    held_out = all_docs.where("doc_id % 2 = 1").select("doc_id", "text", "lang", "source")
    more = spark.createDataFrame([(-i - 1, t, "es", "a") for i, t in enumerate(strange * 2)], held_out.schema)
    found = language_id.identify(language_id.document_evidence(held_out.unionByName(more)), model)
    rejected = [r["row"] for r in found.where("not accepted").collect()]
    assert sorted(r for r in rejected if r < 0) == sorted(-i - 1 for i in range(2 * len(strange)))
    assert [r for r in rejected if r >= 0] == []
    assert found.where("accepted = (language IS NULL) OR accepted = (probability IS NULL)").count() == 0


def test_pages_use_markup_and_address(spark):
    pages = spark.createDataFrame([(1, "http://a.example.de/x", "<html lang='de'><p>1 a</p>"), (2, None, None)], "page_id long, url string, html string")
    one = language_id.page_evidence(pages).orderBy("row").collect()
    assert (one[0]["declared"], one[0]["suffix"], one[0]["site"]) == ("de", "de", "example.de")
    assert tuple(one[1])[2:] == (None, None, None, None)


def test_address_rules_and_link_trust(spark):
    link = '<a href="http://{}/">x</a>'
    rows = [(1, "http://WWW.Example.net/en/1?q", ""), (2, "https://x.net/", None), (3, "http://a.example.com/de/1#t", ""), (4, "http://b.org/fr/", link.format("good.info")),
            (5, "http://good.info/", ""), (6, "http://bad.info/", link.format("x.net")), (7, None, None), (8, "nothing", ""), (9, "http://notexample.net", "")]
    got = rows_of(url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert [tuple(got[i])[1:5] for i in range(1, 10)] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "/", "net/", "block"), ("a.example.com", "/de/1", "example.com/de/", "block"),
        ("b.org", "/fr/", "org/fr/", "allow"), ("good.info", "/", None, "allow"), ("bad.info", "/", None, "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("notexample.net", "", None, "allow")]


def test_the_neighbour_graph_takes_little_memory():
    vectors = neighbours.unit_rows(np.random.default_rng(6).normal(size=(3000, 8)))
    graph, peak = peak_of(lambda: neighbours.neighbour_graph(vectors, 5))
    assert peak < 4 * 3000 * 3000
    for i in (0, 1500, 2999):
        near = vectors @ vectors[i]
        near[i] = -2
        assert set(graph[i]) == set(np.argsort(-near)[:5])


def test_neighbours_have_high_recall(spark):
    table = spark.read.parquet(f"{sf_dir('sf0.1')}/embeddings.parquet").collect()
    odd = [(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64), (-5, [1.0])]
    rows = [(r["vec_id"], r["embedding"]) for r in table] + odd
    got = collections.defaultdict(list)
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    for r in sorted(out.collect(), key=lambda r: r["rank"]):
        got[r["query_id"]].append(r["vec_id"])
    good = [(i, v) for i, v in rows if i >= 0 and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    ids, unit = np.array([i for i, _ in good]), neighbours.unit_rows(np.array([v for _, v in good], float))
    hits = 0
    queries = np.flatnonzero(ids % 20 == 0)
    for q in queries:
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(ids[np.lexsort((ids, -score))[:5]]) & set(got[ids[q]]))
    assert set(got) == set(ids[queries].tolist()) and hits >= 0.9 * 5 * len(queries)
