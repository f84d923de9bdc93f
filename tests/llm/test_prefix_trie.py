"""The conversation trie against a plain restatement; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import prefix_trie

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, row STRING, block INT"


def _plain(rows):
    own = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[n] for n in children[node]]
        size = len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * size)
    found = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if rebuilt[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _random_turns(seed):
    """Few distinct turns, so that beginnings and whole conversations repeat; one conversation is very common."""
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(900), 260):
        n = rng.choice([0, 1, 2, 3, 9, 12])
        common = rng.random() < 0.3
        for t in range(n):
            text = f"same {t}" if common else rng.choice(["a", "é𝔘", "long " * 9, None, ""])
            rows.append((c, t, rng.choice(["user", None]) if not common else "user", text, "x", 1))
    rows += [(800, t, "user", f"turn {t % 7}", "x", 1) for t in range(700)] + [(801, t, "user", f"turn {t % 7}", "x", 1) for t in range(690)]
    return rows + [(5, None, None, None, None, None), (5, None, "b", "z", None, None), (None, 1, "user", "a", "x", 1), rows[0]]


@pytest.mark.parametrize(("seed", "batch"), [(1, 10_000), (2, 7), (3, 1), (4, 40)])
def test_nodes_equal_the_plain_trie(spark, tmp_path, seed, batch):
    rows = _random_turns(seed)
    spark.createDataFrame(rows, TURNS).write.parquet(str(tmp_path / "conversations.parquet"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = [tuple(r) for r in prefix_trie.conversation_trie(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found, key=str) == sorted(_plain(rows), key=str)


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "a", "x", 1)], [(100, 1, "user", "a", "x", 1)], [(199, 1, "user", "a", "x", 1)]])
def test_none_or_one_conversation(spark, tmp_path, rows):
    spark.createDataFrame(rows, TURNS).write.parquet(str(tmp_path / "conversations.parquet"))
    found = [tuple(r) for r in prefix_trie.conversation_trie(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(_plain(rows), key=str)
