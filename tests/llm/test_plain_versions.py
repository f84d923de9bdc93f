"""Corpus jobs over whole tables, held against plain Python versions of what they promise."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tidemark.llm import boilerplate, mixing, quality, sharding, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def where(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def documents(spark, where):
    return spark.read.parquet(f"{where}/documents.parquet").collect()


def test_quality_measures(spark, where, documents):
    def plain(text: str) -> tuple:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed

    report = quality.document_quality(spark, where)
    found = sorted(map(tuple, report.drop("kept").collect()))
    assert found == sorted((r["doc_id"], *plain(r["text"] or "")) for r in documents)
    # Whatever the order of the rules, a text stays if none rejects it.
    rejected = F.greatest(F.lit(False), *[F.coalesce(rule.rejects(F.col("text")), F.lit(False)) for rule in quality.EXTRA_RULES])
    verdicts = spark.read.parquet(f"{where}/documents.parquet").select("doc_id", rejected.alias("rejected")).collect()
    kept = [(r["doc_id"], r["kept"]) for r in report.collect()]
    failed = {r[0]: r[-1] for r in found}
    assert sorted(kept) == sorted((r["doc_id"], not failed[r["doc_id"]] and not r["rejected"]) for r in verdicts)


def test_lines_that_a_source_repeats(spark, where, documents):
    pages = defaultdict(set)
    for r in documents:
        if r["text"] is not None:
            pages[r["source"]].add(r["text"])
    total = Counter(r["source"] for r in {(r["source"], r["text"]): r for r in documents}.values())
    common = {}
    for source, texts in pages.items():
        counts = Counter(line for text in texts for line in {x.strip(" ") for x in text.split("\n")} if line)
        common[source] = {line for line, n in counts.items() if n >= boilerplate.MIN_PAGES and n > boilerplate.RATIO * total[source]}
    expected = {}
    for r in documents:
        lines = None if r["text"] is None else r["text"].split("\n")
        left = lines and [x for x in lines if x.strip(" ") not in common[r["source"]]]
        expected[r["doc_id"]] = (None, 0, 0) if lines is None else ("\n".join(left), len(lines), len(lines) - len(left))
    found = boilerplate.documents_without_boilerplate(spark, where).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == expected and len(found) == len(documents)


def test_mix_sizes_and_targets(spark, where, documents):
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in documents}
    sources = Counter()
    for r in documents:
        sources[r["source"]] += size[r["doc_id"]]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:
        rest = 1.5 * sum(sources.values()) - sum(target.values())
        level = rest / sum(weight[s] for s in open_) if open_ else 0
        full = {s for s in open_ if weight[s] * level >= 2 * sources[s]}
        target |= {s: 2.0 * sources[s] for s in full}
        open_ -= full
        if not full:
            break
    target |= {s: weight[s] * level for s in open_}
    found = mixing.mixed_documents(spark, where).collect()
    taken = Counter()
    for r in found:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sources[r["source"]]) and r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["taken"]
    assert len(found) == len(documents)
    for s in order:
        assert abs(taken[s] - target[s]) <= max(size[r["doc_id"]] for r in documents if r["source"] == s)


def test_shards_hold_nearly_equal_bytes(spark, where, documents):
    found = sharding.document_shards(spark, where).collect()
    data = {r["doc_id"]: (r["text"] or "").encode() for r in documents}
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted((i, len(b) + 1, zlib.crc32(b)) for i, b in data.items())
    load, slots = Counter(), defaultdict(list)
    for r in found:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(16))
    assert max(load.values()) <= 1.01 * sum(load.values()) / 16 + max(len(b) + 1 for b in data.values())


def test_archived_pages(spark, where):
    pages = spark.read.parquet(f"{where}/pages.parquet").select("page_id", "html").collect()
    payload = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    holder = {}
    for page_id, data in payload.items():
        holder[data] = max(page_id, holder.get(data, page_id))
    expected = []
    for page_id, data in payload.items():
        first = holder[data] == page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "response" if first else "revisit", None if first else holder[data]))
    found = warc.archived_pages(spark, where).collect()
    assert not any(r["gap"] for r in found)
    assert sorted((tuple(r)[:5] for r in found), key=lambda r: r[0]) == sorted(expected)
