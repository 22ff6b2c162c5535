"""Vector links, buckets cut into parts, components and suffix sorting against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reviewrank.llm import embedding_dedup, induced_sort, linking


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.12 * rng.standard_normal(16)).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(150 + i, vectors[0], 0) for i in range(20)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0], None), rows[3]]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    good = [(i, np.array(v, np.float32).astype(float), lab) for i, v, lab in rows[:170]]
    links = {i: {j for j, w, m in good if j != i and m == lab and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93} for i, v, lab in good}
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    assert sum(map(len, links.values())) > 500
    assert {i: (found[i].n_links, found[i].component_id, found[i].kept) for i in links} == {
        i: (len(links[i]), component[i], component[i] == i) for i in links
    }
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(200, 206), 300])
    assert len(found) == 177
    # The same from many small buckets, which take more hyperplanes and tables.
    small = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame, bucket_rows=4).collect()}
    assert small == found
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_blocks_of_a_bucket_count_every_pair_once(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 100)
    rng = np.random.default_rng(1)
    units = rng.standard_normal((5, 8))[np.arange(40) % 5] + 0.1 * rng.standard_normal((40, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & ~np.eye(40, dtype=bool)
    one, part = np.ones(40, np.int64), np.arange(40) // 5 % 2
    links, root = embedding_dedup._links(units, np.zeros((40, 1)), 0, one, None, 0.93)
    assert (links == near.sum(1)).all() and near.any() and (root <= np.arange(40)).all()
    links, _ = embedding_dedup._links(units, np.zeros((40, 1)), 0, one, part, 0.93)
    assert (links == (near & (part[:, None] != part)).sum(1)).all()


def test_large_bucket_is_cut_and_every_pair_met_once(spark):
    rows = spark.createDataFrame([(i % 2 * (i % 10 == 1), i) for i in range(100)], "key int, node bigint")

    def pairs(batches):
        for t, ends in linking.whole_buckets(batches, ["key", "_low", "_high"]):
            node, low, high, part = (t[c].to_numpy() for c in ("node", "_low", "_high", "_part"))
            for i, j in linking.pairs_within(ends, low, high, part):
                a, b = np.minimum(node[i], node[j]), np.maximum(node[i], node[j])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = linking.deal_buckets(rows, ["key"], "node", part_rows=15)
    found = sorted(tuple(r) for r in dealt.mapInArrow(pairs, "a bigint, b bigint").collect())
    key = lambda i: i % 2 * (i % 10 == 1)
    assert found == [(a, b) for a in range(100) for b in range(a + 1, 100) if key(a) == key(b)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = linking.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}


def test_suffixes_are_sorted_in_memory_and_on_disk(monkeypatch):
    rng = np.random.default_rng(0)
    for held in (3, 10**6):
        monkeypatch.setattr(induced_sort, "HELD", held)
        for size in (1, 2, 7, 60, 200):
            text = rng.integers(97, 100, size).astype(np.uint8)
            order = np.concatenate(list(induced_sort.sorted_suffixes(text)))
            raw = text.tobytes()
            assert sorted(order) == list(range(size))
            starts = [raw[i : i + induced_sort.DEPTH] for i in order]
            assert starts == sorted(starts)
