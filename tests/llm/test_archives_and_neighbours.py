"""Damaged archives, archive round trips and neighbour recall; all rows are made up for the tests."""

from __future__ import annotations

import gzip

import numpy as np

from tidemark.llm import neighbours, warc


def _record(name: str, body: bytes = b"body") -> bytes:
    digest = warc._digest(body)
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _ids(data: bytes) -> list[str]:
    found = list(warc.salvage(data))
    assert [f[0] for f in found] == [0, *[f[1] for f in found[:-1]]] and found[-1][1] == len(data)
    return [reason or fields["warc-record-id"] for _, _, reason, fields, _ in found]


def test_reader_goes_on_after_damage():
    # Deliberately corrupted copies of good records.
    a, b, c = _record("a"), _record("b"), _record("c")
    assert _ids(a + b + c) == ["<urn:a>", "<urn:b>", "<urn:c>"]
    assert _ids(a + b.replace(b"body", b"bodx") + c) == ["<urn:a>", "block digest differs", "<urn:c>"]
    assert _ids(a + b[:-6] + c) == ["<urn:a>", "block has another length", "<urn:c>"]
    assert _ids(a + b[:-20] + c) == ["<urn:a>", "header is cut off", "<urn:c>"]
    assert _ids(b"junk" + a) == ["no version line", "<urn:a>"]
    packed = [gzip.compress(x) for x in (a, b, c)]
    assert _ids(b"".join(packed)) == ["<urn:a>", "<urn:b>", "<urn:c>"]
    broken = packed[1][:20] + b"\0\0\0\0" + packed[1][24:]
    assert _ids(packed[0] + broken + packed[2])[::2] == ["<urn:a>", "<urn:c>"]


def test_members_of_any_length_are_read():
    bodies = [np.random.default_rng(i).bytes(n) for i, n in enumerate((0, 1, warc.STEP - 300, warc.STEP, 3 * warc.STEP + 7))]
    members = [gzip.compress(_record(str(i), body)) for i, body in enumerate(bodies)]
    found = list(warc.salvage(b"".join(members)))
    assert [f[4] for f in found] == bodies and [f[1] - f[0] for f in found] == [len(m) for m in members]
    assert _ids(members[1] + members[4][:-3]) == ["<urn:1>", "gzip member is cut off"]


def test_pages_come_back_from_their_archive(spark, tmp_path):
    rows = [(1, "u\r\nx", "same"), (3, None, "same"), (2, "v", "WARC/1.1\r\n\r\nfake é"), (4, "w", None), (5, "w", ""), (None, "n", "same"), (3, None, "same")]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"), path)
    found = warc.read_archives(spark, path).collect()
    assert not any(r["gap"] for r in found)
    got = sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["payload_bytes"]) for r in found)
    page = "<urn:page:{}>".format
    assert got == sorted(
        [(page(1), "revisit", page(3), 4), (page(3), "response", "", 4), (page(3), "response", "", 4), (page("none"), "revisit", page(3), 4)]
        + [(page(2), "response", "", 19), (page(4), "revisit", page(5), 0), (page(5), "response", "", 0)]
    )


def test_files_of_large_pages_take_fewer_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", {10: 4, 1000: 2})
    sizes = [0, 3, 7, 9, 10, 11, 500, 999, 1001, 5000]
    rows = [(i, "u", chr(97 + i) * size) for i, size in enumerate(sizes)]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").coalesce(1), path)
    files = {}
    for r in warc.read_archives(spark, path).collect():
        assert r["gap"] is None
        files.setdefault(r["file"], []).append(r["payload_bytes"])
    assert sorted(map(sorted, files.values())) == [[0, 3, 7, 9], [10], [11, 500], [999], [1001], [5000]]


def test_archive_without_pages(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_neighbours_reach_the_exact_ones(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((1500, 16))
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {(r["query_id"], r["vec_id"]) for r in found}
    exact = set()
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        exact |= {(q, int(i)) for i in np.lexsort((np.arange(1500), -scores))[:5]}
    assert len(got) == len(exact) and len(got & exact) >= 0.9 * len(exact)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def _recall(spark, vectors):
    """Share of the exact five nearest that the search finds for every 50th vector."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::50] @ unit.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 50)] = -2
    exact = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    return len(got & exact) / len(exact)


def test_walks_widen_until_they_find_the_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM", 1)
    monkeypatch.setattr(neighbours, "DEGREE", 8)
    assert _recall(spark, np.random.default_rng(5).standard_normal((4000, 64))) >= 0.9


def test_neighbours_within_a_group_of_near_copies(spark):
    random = np.random.default_rng(6)
    group = random.standard_normal(64) + 0.003 * random.standard_normal((1000, 64))
    assert _recall(spark, np.concatenate([group, random.standard_normal((500, 64))])) >= 0.9


def test_graph_and_walks_stay_within_small_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SPREAD", 4)
    vectors = np.random.default_rng(7).standard_normal((1600, 32))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node BIGINT, vector ARRAY<DOUBLE>")
    directions = neighbours.direction_codes(nodes)
    shard = {r["node"]: r["shard"] for r in directions.collect()}
    assert len(set(shard.values())) == 10
    links = neighbours.build_graph(directions).collect()
    assert {r["node"] for r in links} == set(shard) and all(shard[r["node"]] == shard[r["other"]] for r in links)
    assert _recall(spark, vectors) >= 0.9
