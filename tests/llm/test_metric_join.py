"""The exact similarity join against all pairs, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import metric_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id BIGINT, text STRING, cell STRING, node STRING, size INT"


def _shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _components(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            sets.setdefault(i, []).append(_shingles(text, size))
    similar = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    links = [(a, b) for a in sets for b in sets if a < b and any(similar(x, y) for x in sets[a] for y in sets[b])]
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return sorted((i, max(map(len, s)), group[i]) for i, s in sets.items())


def _edited(rng, words, share):
    return [w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in words]


@pytest.fixture(scope="module")
def rows():
    """Chains of copies at every distance around the limit, a shared passage, short, odd and repeated rows."""
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = prose(60)
    texts = []
    for n in (6, 12, 25, 40, 120, 300):
        base = prose(n)
        texts += [" ".join(_edited(rng, base, share)) for share in (0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.08) for _ in range(3)]
    drift = prose(200)
    for _ in range(25):
        drift = _edited(rng, drift, 0.015)
        texts.append(" ".join(drift))
    texts += [" ".join(prose(20) + passage + prose(10)) for _ in range(15)]
    texts += ["", " \n\t", "one", "ONE", "a b c", "A b\tC", None, None, "ab " * 500, " ".join(prose(20_000))]
    found = [(i, t, "c", "n", 3) for i, t in enumerate(texts)]
    rng.shuffle(found)
    return found + [found[0], (None, texts[0], None, None, None), (5, texts[40], "c", "n", 3)]


@pytest.mark.parametrize(("pivots", "small"), [(8, 64), (3, 2)])
def test_groups_are_those_of_all_pairs(spark, rows, pivots, small):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = metric_join.similar_documents(docs, pivots=pivots, small=small).collect()
    assert len(found) == len(rows)
    assert sorted({tuple(r) for r in found if r["doc_id"] is not None}) == _components(rows, 4, 85)
    assert [tuple(r) for r in found if r["doc_id"] is None] == [(None, 0, None)]


def test_similar_sets_agree_on_a_part():
    random_numbers = np.random.default_rng(1)
    for size in [*range(1, 60), 200, 1000]:
        base = random_numbers.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(20):
            gone = random_numbers.integers(0, size // 5 + 1)
            other = np.concatenate([base[gone:], random_numbers.integers(0, 1 << 63, random_numbers.integers(0, size // 5 + 1), dtype=np.uint64)])
            common = size - gone
            if common and 100 * common >= 85 * (size + len(other) - common):
                keys, counts = metric_join.part_keys([np.sort(base), np.sort(other)], 85)
                assert np.intersect1d(keys[: counts[0]], keys[counts[0] :]).size


def test_no_documents(spark):
    assert metric_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert metric_join.similar_documents(spark.createDataFrame([(1, None, "", "", 1)], DOCS)).collect() == [(1, 0, 1)]


def test_sketches_rule_out_no_similar_pair():
    random_numbers = np.random.default_rng(2)
    for size in (1, 7, 60, 900, 1100, 5000):
        base = random_numbers.integers(0, 1 << 63, size, dtype=np.uint64)
        changed = [np.unique(np.concatenate([base[n:], random_numbers.integers(0, 1 << 63, n, dtype=np.uint64)])) for n in range(0, size // 2 + 1, size // 60 + 1)]
        rows = [{"node": i, "group": i, "n": len(s), "sketch": k} for i, (s, k) in enumerate(zip(changed, metric_join.sketches(changed), strict=True))]
        kind = pa.struct([("node", pa.int64()), ("group", pa.int64()), ("n", pa.int64()), ("sketch", pa.binary())])
        block = metric_join._Members(pa.array([[], rows], pa.list_(kind)))
        found = set(zip(*(x.tolist() for x in metric_join._possible_pairs(block, block, 85)), strict=True))
        common = lambda a, b: len(np.intersect1d(changed[a], changed[b]))
        pairs = [(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows))]
        linked = {(a, b) for a, b in pairs if 100 * common(a, b) >= 85 * (len(changed[a]) + len(changed[b]) - common(a, b))}
        assert linked <= found
        assert len(found) <= len(linked) + len(pairs) // 10


def test_few_pairs_of_large_families_are_measured(spark, monkeypatch):
    """Copies that share a passage but are mostly apart, and a family of near copies: measured pairs grow with the rows."""
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, base = prose(60), prose(150)
    texts = [" ".join(prose(12) + passage + prose(12)) for _ in range(150)] + [" ".join(_edited(rng, base, 0.01)) for _ in range(150)]
    measured = []
    distances = metric_join._distances
    monkeypatch.setattr(metric_join, "_distances", lambda pairs, *rest: measured.append(pairs.distinct().count()) or distances(pairs, *rest))
    docs = spark.createDataFrame([(i, t, "c", "n", 3) for i, t in enumerate(texts)], DOCS)
    found = metric_join.similar_documents(docs).collect()
    assert sorted(tuple(r) for r in found) == _components(docs.collect(), 4, 85)
    assert sum(measured) < 10 * len(texts)
