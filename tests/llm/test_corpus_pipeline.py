"""The whole pipeline over small tables, all made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ("number", "row", "code", "id", "copies", "n_lines", "n_dropped", "count", "kept")
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, " + ", ".join(f"{c} STRING" for c in EXTRA)


def _write(spark, folder, rows):
    made = [(i, text, lang, source, len(text or ""), *EXTRA) for i, text, lang, source in rows]
    spark.createDataFrame(made, SCHEMA).write.parquet(str(folder / "documents.parquet"))


def _prose(rng, n):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[k : k + 12]) for k in range(0, n, 12))


@pytest.fixture(scope="module")
def documents():
    """Prose from two sites with a menu line, and copies, junk, nulls, repeated ids and an empty text."""
    rng = random.Random(7)
    rows = [(i, f"site menu line\n{_prose(rng, 120)}", "en", f"s{i % 2}") for i in range(40)]
    rows += [(100 + i, rows[i][1] + " more", "en", rows[i][3]) for i in range(10)]
    rows += [(200, "# # # |", "en", "s0"), (201, None, None, None), (202, "", "en", "s1"), (None, _prose(rng, 100), "en", "s1")]
    return rows + [rows[3], (4, _prose(rng, 90), "en", "s0")]


def test_stages_keep_columns_and_clean_documents(spark, tmp_path, documents):
    _write(spark, tmp_path, documents)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        assert all(tuple(r) == EXTRA for r in result.select(*EXTRA).distinct().collect())
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
        ids = {i for i, _ in texts}
        if name == "quality rules":
            assert set(range(40)) <= ids and 200 not in ids
        if name == "line dedup":
            assert not any("site menu line" in t for _, t in texts)
        if name == "near-duplicates":
            assert ids == {*range(40), None} and docs.count() == len(texts) == 42


def test_run_encodes_what_is_left(spark, tmp_path, documents):
    _write(spark, tmp_path, documents)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(r["exact"] and r["n_tokens"] == len(r["ids"]) > 0 for r in found)


def test_run_without_documents(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
