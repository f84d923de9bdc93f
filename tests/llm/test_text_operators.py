"""Text operators against plain restatements on small rows, all made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import boilerplate, byte_bpe, mixing, near_duplicates, quality, repeated_bytes, repeated_passages, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id BIGINT, source STRING, text STRING, code STRING, key STRING"


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, near copies, shared passages, odd texts, nulls and clashing extra columns."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(70)
    texts = [prose(rng.randint(60, 300)) for _ in range(25)]
    texts += [f"{prose(30)} {passage} {prose(20)}" for _ in range(6)]
    for text in texts[:8]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += texts[:3] + ["", " \n\t", "one", "Two words", None, None, "ab " * 200, prose(20_000)]
    found = [(i, f"s{i % 3}" if i % 7 else None, t, "c", "k") for i, t in enumerate(texts)]
    return found + [found[0], found[30], (None, "s0", texts[0], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _words(text):
    return WORD.findall(text or "")


def _by_id(frame, *columns):
    return sorted({tuple(r) for r in frame.where("doc_id IS NOT NULL").select("doc_id", *columns).collect()})


def test_passages_of_smaller_documents_go(docs, rows):
    first = {}
    for i, _, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = _words(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = set()
    for i, _, text, *_ in rows:
        words = _words(text)
        gone = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k : k + 50])] < i for j in range(50)}
        if i is not None:
            expected.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    result = repeated_passages.remove_repeated_passages(docs)
    assert _by_id(result, "n_words", "n_removed", "kept_text") == sorted(expected)
    assert result.where("doc_id IS NULL AND n_removed = 0").count() == 1


def test_strings_that_start_earlier_go(docs, rows):
    seen, expected = set(), []
    for i, text in sorted({(r[0], r[2] or "") for r in rows if r[0] is not None}):
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        expected.append((i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    result = repeated_bytes.remove_repeated_bytes(docs)
    found = [(*r[:4], bytes(r[4])) for r in (tuple(r) for r in result.where("doc_id IS NOT NULL").collect())]
    assert sorted(set(found)) == expected


@pytest.mark.parametrize("size", [2, 5])
def test_groups_are_the_components_of_similar_sets(docs, rows, size):
    def shingles(text):
        words = _words(text.lower() if text else "")
        return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    sets = {r[0]: shingles(r[2]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    expected = sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())
    assert _by_id(near_duplicates.near_duplicates(docs, words=size), "n_shingles", "component_id", "kept") == expected


def test_tokens_equal_the_library_and_decode_back(docs, rows):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(rank_file))}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["it's 'tis we'll''s", " \n\n x\t\ty  ", "中文 ٣٤ 𝔘é!", "'re", "a" * 3000]
    texts = docs.select("text").union(docs.sparkSession.createDataFrame([(t,) for t in odd], "text STRING"))
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(texts, rank_file), rank_file).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_repeated_words_and_verdicts(docs, rows):
    for row in quality.quality_report(docs.join(docs.select("text").distinct(), "text", "left")).collect():
        assert row["kept"] is False or not row["base_failed"]
    measured = docs.select("text", quality.measures(F.col("text")).alias("m"))
    for row in measured.collect():
        words = _words(row["text"])
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert (row["m"]["n_words"], row["m"]["n_repeat_words"]) == (len(words), len(covered))


def test_repeats_far_into_a_long_text_count(spark):
    size = (1 << 24) + 100
    words = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: (i % (size - 50)).cast("string"))
    assert spark.range(1).select(words.alias("words")).select(quality.repeated_words(F.col("words"))).first()[0] == 100


def test_site_lines_go_only_where_they_are_common(spark):
    rows = [(i, "a", f"menu\nstory {i}") for i in range(10)] + [(10, "b", "menu\nother"), (11, None, None)]
    rows += [(20 + i, "b", f"page {i}") for i in range(9)]
    cleaned = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING"))
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts == {i: (f"story {i}" if i < 10 else t) for i, _, t in rows}


def test_copies_of_a_page_are_no_boilerplate(spark):
    story = "first line\nsecond line"
    rows = [(i, "a", story) for i in range(8)] + [(10 + i, "a", f"menu\npage {i}") for i in range(8)]
    cleaned = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING"), ratio=0.2)
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts == {i: story if i < 8 else f"page {i - 10}" for i, _, _ in rows}


def test_different_texts_under_one_id_stay(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, a), (1, b), (1, b), (2, a + " more"), (3, "c"), (None, a), (None, a)]
    left = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (1, b), (3, "c"), (None, a), (None, a)])


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["big"] * 5 + ["b", "c", None]), "w " * rng.randint(0, 60)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    first, again = (sorted(map(tuple, mixing.mix_documents(d).drop("source").collect())) for d in (docs, docs.repartition(5)))
    assert first == again
    by_source = mixing.mix_documents(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for row in by_source.collect():
        assert abs(row["taken"] - row["target"]) <= 60 and row["most"] <= 2


def test_shards_are_even_and_slots_gapless(docs, rows):
    shards = sharding.shard_documents(docs, shards=4)
    assert shards.count() == len(rows)
    per_shard = shards.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in per_shard.collect())


@pytest.mark.parametrize(
    "job",
    [
        near_duplicates.near_duplicates,
        repeated_passages.remove_repeated_passages,
        repeated_bytes.remove_repeated_bytes,
        boilerplate.drop_boilerplate,
        mixing.mix_documents,
        sharding.shard_documents,
        quality.quality_report,
        quality.keep_good,
    ],
)
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0


def test_short_pieces_are_merged_together(monkeypatch):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoder = byte_bpe.Encoder(tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    # Made-up words: invented letters of all lengths, with runs of one letter for ties.
    draw = random.Random(5)
    words = ["".join(draw.choices("abeinorstzé中", k=1 + n % 15)) for n in range(400)] + ["aaaaaaaaaaa", "zzzzzzzz", "x"]
    data = np.frombuffer("".join(f" {w}" for w in words).encode(), dtype=np.uint8)
    wanted = [i for w in words for i in byte_bpe.merge_pairs(f" {w}".encode(), ranks)]
    long = "tron" * 40
    wanted_long = byte_bpe.merge_pairs(long.encode(), ranks)
    both = np.frombuffer(long.encode() + data.tobytes(), dtype=np.uint8)
    assert encoder.encode(both, np.array([0, len(long), len(both)]))[0].tolist() == wanted_long + wanted
    monkeypatch.setattr(byte_bpe, "merge_pairs", None)
    assert byte_bpe.Encoder(tokens).encode(data, np.array([0, len(data)]))[0].tolist() == wanted
