import numpy as np
import pytest

from tripkit.llm import embeddings
from tripkit.llm.components import connected_components
from tripkit.llm.embeddings import linked_embeddings, nearest_lattice_points

SCHEMA = "vec_id bigint, embedding array<float>, label int, `class` string, member int"


def test_nearest_lattice_point_beats_all_neighbours():
    from tripkit.llm.embeddings import NEIGHBOURS

    points = np.random.default_rng(2).normal(size=(500, 8)) * 3
    found = nearest_lattice_points(points)
    assert len(NEIGHBOURS) == 240
    assert (np.mod(2 * found, 2).std(axis=1) == 0).all() and (found.sum(axis=1) % 2 == 0).all()
    distance = ((points - found) ** 2).sum(axis=1)
    others = ((points[:, None] - found[:, None] - NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert (distance <= others + 1e-9).all() and distance.max() <= 1 + 1e-9


def brute_force(rows, least):
    usable = {n: (np.array(v, dtype=float), label) for n, v, label, *_ in rows if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links, group = {n: 0 for n, *_ in rows}, {n: n for n, *_ in rows}
    for a, (x, label) in usable.items():
        for b, (y, other) in usable.items():
            if a != b and label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[a] += 1
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {n: (links[n], group[n], group[n] == n) for n in links}


@pytest.mark.parametrize("block_vectors", [embeddings.BLOCK_VECTORS, 3])
def test_links_match_comparing_all_pairs(spark, monkeypatch, block_vectors):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block_vectors)
    draw = np.random.default_rng(4)
    rows = []
    for center in range(6):
        base = draw.normal(size=32)
        rows += [(len(rows) + k, [float(np.float32(x)) for x in base + draw.normal(size=32) * 0.1], center % 2, "x", 1) for k in range(12)]
    n = len(rows)
    same = rows[0][1]
    rows += [
        (n, same, 0, "x", 1), (n + 1, same, 1, "x", 1), (n + 2, same, None, "x", 1), (n + 3, None, 0, "x", 1), (n + 4, [0.0] * 32, 0, "x", 1),
        (n + 5, [float("nan")] + same[1:], 0, "x", 1), (n + 6, [None] + same[1:], 0, "x", 1), (n + 7, [], 0, "x", 1), (n + 8, same[:16], 0, "x", 1),
        (n + 9, [x * 2 for x in same], 0, "x", 1), (n + 10, [float("inf")] + same[1:], 0, "x", 1),
    ]
    found = linked_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(rows, 0.98)


def test_repeated_rows_count_each(spark):
    rows = [(5, [1.0, 2.0, 3.0], 0, "x", 1)] * 3 + [(4, [1.0, 2.0, 3.2], 0, "x", 1), (3, [1.0, 2.0], 0, "x", 1), (2, [1.0, 2.1], 0, "x", 1)]
    found = linked_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 2, True), (3, 1, 2, False), (4, 3, 4, True)] + [(5, 3, 4, False)] * 3


def test_no_embeddings_give_no_rows(spark):
    assert linked_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 120)] + [(105, 105), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 120)}
