"""Corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlog.llm import (byte_bpe, language, line_runs, mixing, near_duplicates, quality,
                         secret_scan, sharding, top_products, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeiklmnorstu") for _ in range(r.randint(2, 8)))
                    for _ in range(n))


# Odd rows: null ids and texts, repeated rows, ties, empty and blank texts, one very long text.
ODD = [(1, sentence(1), "en", "a", 5), (1, sentence(1), "en", "a", 5), (2, sentence(1), "fr", "b", 5),
       (3, "", "en", None, 0), (4, "", None, "a", None), (5, None, None, None, None),
       (None, sentence(2), "en", "a", 1), (None, None, None, None, None), (6, " \n\t\n ", "de", "b", 4),
       (7, sentence(3, 20_000), "en", "a", 9), (8, "word", "en", "b", 4)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                            "byte_bpe_multi_50k.tiktoken"))


def test_feistel_is_a_permutation():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(sharding.feistel(np.arange(n), n, seed=3)) == list(range(n))
    assert list(sharding.feistel(np.arange(99), 99, 1)) != list(sharding.feistel(np.arange(99), 99, 2))


def test_shards_are_even_and_gapless(spark, docs):
    clash = docs.withColumn("slot", F.lit("x"))
    rows = sharding.shard_rows(clash, [F.col("doc_id"), F.col("text")], 4).collect()
    assert len(rows) == docs.count()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, None: 1.0, "c": 0.01}, {"a": 1.0},
    {s: w ** 0.5 for s, w in zip("abcde", (40, 20, 20, 10, 10))},
    {"rare": 0.0001, "b": 0.3333, "c": 0.6666}, {str(i): 1.0 + i % 7 for i in range(99)}])
def test_every_source_stays_within_a_block_of_its_target_weight(spark, weights):
    # One row fills a slot, which is half a block.
    slots, total = 50_000, sum(weights.values())
    rows = spark.createDataFrame([(s, int(slots * w / total) + 3) for s, w in weights.items()],
                                 "source string, n long")
    rows = rows.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    mixed = mixing.mix_sources(rows, F.col("source"), F.lit(1), F.xxhash64("source", "i"),
                               weights, block_size=2)
    taken = mixed.where(F.col("slot") < slots).select("source", "slot").toPandas()
    assert sorted(taken["slot"]) == list(range(slots))
    for s, w in weights.items():
        own = taken["slot"][taken["source"].isna() if s is None else taken["source"] == s]
        so_far = np.cumsum(np.bincount(own, minlength=slots))
        assert np.abs(so_far - np.arange(1, slots + 1) * w / total).max() < 2


def test_more_sources_than_are_sent_to_all_tasks(spark):
    rows = spark.range(24_000).withColumn("source", F.col("id") % 12_000)
    mixed = mixing.mix_sources(rows, F.col("source"), F.lit(1), F.xxhash64("id"), block_size=2)
    assert mixed.select("slot").distinct().count() == mixed.count() == 24_000


def test_mixing_keeps_all_rows(spark, docs):
    rows = docs.withColumn("slot", F.lit("x"))
    mixed = mixing.in_mixed_order(rows)
    assert mixed.columns == rows.columns
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, rows.collect()))


def test_tokens_keep_the_mixed_order(spark):
    docs = spark.createDataFrame([(i, sentence(i, 3000), "en", "aab"[i % 3], i) for i in range(60)],
                                 SCHEMA)
    stream = [r["doc_id"] for r in mixing.in_mixed_order(docs).collect()]
    tokens = corpus_pipeline.tokenize(spark, docs.orderBy(F.desc("doc_id")), "").collect()
    assert [r["doc_id"] for r in sorted(tokens, key=lambda r: (r["slot"], r["place"]))] == stream


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[1:4]])
def test_stages_keep_columns_of_any_name(spark, stage):
    names = ["doc", "node", "component", "s", "content", "class", "slot", "place", "line", "order"]
    docs = spark.createDataFrame([r for r in ODD if r[0]], SCHEMA).withColumns({c: F.lit(c) for c in names})
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert rows.columns == docs.columns
    assert {tuple(r[c] for c in names) for r in rows.collect()} == {tuple(names)}


def test_length_follows_the_text_that_is_left(spark):
    passage = "\n".join(sentence(s, 30) for s in range(3))
    docs = spark.createDataFrame([(1, passage, "en", "a", 1), (2, passage, "en", "a", 1), (3, None, "en", "a", 7)],
                                 SCHEMA)
    rows = corpus_pipeline.delete_repeats(spark, docs, "").collect()
    assert {r["doc_id"]: r["n_chars"] for r in rows} == {1: len(passage), 2: 0, 3: 7}


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_copies_share_a_class(spark):
    rows = []
    for family in range(12):
        words = sentence(family, 150).split()
        rows.append((100 * family, " ".join(words)))
        for copy in range(1, 5):
            changed = list(words)
            changed[copy * 20] = f"other{copy}"
            rows.append((100 * family + copy, " ".join(changed)))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {}
    for r in found.collect():
        classes.setdefault(r["class"], set()).add(r["doc_id"] // 100)
    assert len(classes) == 12 and all(len(v) == 1 for v in classes.values())


def test_near_copies_are_found_in_a_large_template_family(spark):
    # 600 unlike documents share most of their words; 30 of them have one near copy each.
    template, rows = sentence(500, 300).split(), []
    for i in range(600):
        words = template + sentence(1000 + i, 50).split()
        rows.append((i, " ".join(words)))
        if i < 30:
            rows.append((1000 + i, " ".join(words[:-20] + sentence(3000 + i, 20).split())))
    shingles = {i: plain_shingles(text) for i, text in rows}

    def similarity(a, b):
        return len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])

    assert similarity(0, 1) < 0.78 and similarity(0, 1000) > 0.85
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {}
    for r in found.collect():
        classes.setdefault(r["class"], set()).add(r["doc_id"])
    assert sorted(map(sorted, classes.values())) == [
        [i, 1000 + i] if i < 30 else [i] for i in range(600)]


def test_one_document_of_each_class_stays(spark, docs):
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or 0, r["text"] is None) for r in kept.collect())
    assert ids == ([] if docs.isEmpty() else [
        (0, False), (0, True), (1, False), (3, False), (5, True), (6, False), (7, False), (8, False)])


def test_draws_match_as_often_as_texts_are_similar():
    random_ = np.random.default_rng(1)
    shingles = np.sort(random_.integers(0, 1 << 63, 3000).astype(np.uint64))
    weights = random_.uniform(0.5, 3, 3000)
    a, b = slice(0, 2500), slice(500, 3000)
    truth = weights[500:2500].sum() / weights.sum()
    same = near_duplicates.weighted_draws(shingles[a], weights[a], 2000) \
        == near_duplicates.weighted_draws(shingles[b], weights[b], 2000)
    assert abs(same.mean() - truth) < 0.05


def test_repeated_runs_are_cut_once(spark):
    long = [sentence(s, 30) for s in range(6)]
    rows = [(1, "\n".join(["own one", *long[:4], "own two"])),
            (2, "\n".join(["x", *long[1:3], "y", long[5], "z"])),  # 60 words again, then 30
            (3, "\n".join([long[5], "short"])),
            (4, "\n".join([long[4], long[4], long[4], long[4]]))]  # repeats itself
    out = {r["doc_id"]: r for r in line_runs.delete_repeated_runs(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1]["text"] == rows[0][1] and out[3]["text"] == rows[2][1]
    assert out[2]["text"] == "\n".join(["x", "y", long[5], "z"])
    assert out[4]["text"].split("\n")[:1] == [long[4]] and out[4]["deleted_lines"] >= 2


def test_cutting_runs_keeps_every_row(spark, docs):
    out = {(r["doc_id"], r["text"]) for r in line_runs.delete_repeated_runs(docs).collect()}
    if not docs.isEmpty():
        assert (2, "") in out and (1, sentence(1)) in out and (5, None) in out


def test_tokens_equal_the_reference_tokenizer(spark, ranks):
    import tiktoken
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks,
                                  special_tokens={})
    texts = [sentence(1), "", "It's 1,234 naïve  cafés\n\n  　x​ \x1c\x85  ", "漢字かな🙂🙂 ¿qué?",
             "<|endoftext|> a" + "a" * 300, " \t ", "I'LL we'll" + "!" * 40]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    for r in rows:
        assert r["ids"] == reference.encode_ordinary(r["text"]), r["text"]
        assert bytes(r["decoded"]) == r["text"].encode()


def test_long_words_equal_the_reference_tokenizer(spark, ranks):
    import tiktoken
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks,
                                  special_tokens={})
    run = sentence(9, 40_000).replace(" ", "")
    assert len(run) > 190_000
    texts = [f"one {run[:300]} two é{run[5:400]} three {run[:300]}", run, "ß" * 255 + " end"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    for r in byte_bpe.encode(df, ranks).collect():
        assert r["ids"] == reference.encode_ordinary(r["text"])
    for word in (b"a", b"ab", "naïve".encode(), b"z" * 50, run[:99].encode()):
        assert byte_bpe.merged_long(word, ranks) == reference.encode_ordinary(word.decode())


def test_pieces_are_joined_per_list_whatever_is_taken_at_a_time(monkeypatch):
    pieces = pa.array([b"a", b"", b"ccc"], pa.large_binary())
    ids = pa.array([[], [0, 2], None, [1], [2, 2, 0], []], pa.list_(pa.int32()))
    for size in (1, 2, 100):
        monkeypatch.setattr(byte_bpe, "PIECES", size)
        joined = [x.tobytes() for x in byte_bpe.joined_pieces(ids, pieces)]
        assert joined == [b"", b"accc", b"", b"", b"cccccca", b""]
        assert list(byte_bpe.joined_pieces(ids.slice(0, 1), pieces)) == [b""]


def test_token_digests_of_odd_rows(spark, docs):
    none = hashlib.sha256(b"").hexdigest()
    rows = byte_bpe.token_digests(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["ids_sha256"] == none for r in rows if r["n_tokens"] == 0)


def test_top_products_equal_brute_force(spark):
    r = random.Random(2)
    vectors = [(i, [r.randint(-300, 300) * (1 + i % 7) for _ in range(6)]) for i in range(120)]
    vectors += [(10, vectors[10][1]), (200, None), (None, [1] * 6), (30, [0] * 6)]
    df = spark.createDataFrame(vectors, "id long, v array<int>")
    got = top_products.top_products(df, F.col("id"), F.col("v"), F.col("id") % 10 == 0)
    sound = [(i, v) for i, v in vectors if i is not None and v is not None]
    expected = []
    for n, (i, v) in enumerate(sound):
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j)
                            for m, (j, w) in enumerate(sound) if m != n)
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


# Made-up credentials.
LEAKS = ["password: token: abcdefgh", 'é API_KEY = "abcdef12"; secret=short', "AKIA" + "Q" * 16 + " AKIAQ",
         "🙂 " + "0123456789abcdef" * 2 + " deadbeef", "token=a token='abcdefg' password::x", ""]


def test_secrets_equal_plain_matching(spark, work_dir):
    ledger = f"{work_dir}/ledger-{uuid.uuid4().hex}"
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*LEAKS, *LEAKS, None])], "id long, text string")
    for rules in (secret_scan.RULES[:2], secret_scan.RULES[:3], secret_scan.RULES[:3]):
        for row in secret_scan.find_secrets(df, "text", ledger, rules).collect():
            expected = []
            for rank, rule in enumerate(rules):
                pattern = re.compile(rule.pattern, re.ASCII)
                expected += [(m.start(), rank, rule.kind, m.end()) for m in
                             pattern.finditer(row["text"] or "") if len(m[rule.part]) >= rule.least]
            assert [(s["start"], s["kind"], s["end"]) for s in row["spans"]] == \
                [(a, kind, b) for a, _, kind, b in sorted(expected)]


def test_contents_are_scanned_once(spark, work_dir):
    ledger = f"{work_dir}/ledger-{uuid.uuid4().hex}"
    for texts in (LEAKS, [*LEAKS, "new text"]):
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        secret_scan.find_secrets(df, "text", ledger).collect()
    assert secret_scan._ledger(spark, ledger).count() == len(LEAKS) + 1


def test_statistics_and_scores_of_odd_rows(spark, docs):
    rows = quality.text_statistics(docs).collect()
    assert len(rows) == docs.count()
    assert {r["n_words"] for r in rows if not (r["text"] or "").strip()} <= {0}
    for r in toxicity.toxicity(docs, toxicity.Lexicon({" wordy": 5.0}, frozenset(), 0.1)).collect():
        assert r["score"] == 0 and r["predicted"] == 0
    for r in language.identify_languages(docs, None).collect():
        assert r["lang_pred"] == "und" and r["score"] == 0


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 5.0}, frozenset({"idiot board"}), 0.1)
    matcher = toxicity.Matcher(lexicon)
    assert matcher.score("you 1d10t") > 0.7 and matcher.score("ІDІОТ!") > 0.7
    assert matcher.score("the idiot board") == 0 and matcher.score("idiotic") == 0


@pytest.fixture(scope="module")
def held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    return folder, documents.join(labels, "doc_id", "left").toPandas().set_index("doc_id")


def test_held_out_accuracy(spark, held_out):
    folder, truth = held_out
    found = language.document_languages(spark, folder).where("held_out").toPandas()
    assert (found["lang_pred"].to_numpy() == truth.lang[found["doc_id"]].to_numpy()).mean() > 0.99
    found = toxicity.document_toxicity(spark, folder).where("held_out").toPandas()
    label = truth.toxic[found["doc_id"]].to_numpy()
    known = ~np.isnan(label)
    assert (found["predicted"].to_numpy()[known] == label[known]).mean() > 0.97
    found = quality.document_quality(spark, folder).toPandas()
    found = found[[zlib.crc32(str(i).encode()) % 3 == 1 for i in found["doc_id"]]]
    label = truth.quality[found["doc_id"]].to_numpy()
    known = ~np.isnan(label) & ~found["base_failed"].to_numpy()
    assert (found["kept"].to_numpy()[known] == (label[known] == 1)).mean() > 0.97
