"""Whitening and nearest neighbours against plain numpy, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinloom.llm import curve_search
from kinloom.llm.vectors import usable_vectors
from kinloom.llm.whitening import whiten


def test_vectors_with_gaps_or_another_length_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]),
            (7, [1.0, 2.0, 3.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(r.id or 0 for r in usable_vectors(table).collect()) == [0, 1, 1]
    assert usable_vectors(table.limit(0)).count() == 0


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(3)
    x = np.floor(random.standard_normal((5000, 6)) @ random.standard_normal((6, 6)) * 64).astype(int) + 1_000_000
    x[1] = x[0]
    rows = [(None if i == 7 else i // 2, v, "more") for i, v in enumerate(x.tolist())]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>, whitened string").repartition(3)
    found = whiten(vectors, components=4).withColumn("key", F.concat_ws(" ", F.col("id"), F.col("deviation"))).collect()
    centred = x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4]))
    deviation = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert len(found) == len(x) and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, variance[::-1][:4] / variance.sum())
    assert sorted(r.deviation for r in found) == sorted(deviation)
    order = lambda rows: np.array(sorted(map(tuple, np.round(rows, 6).tolist())))
    assert np.allclose(order(np.abs([r.whitened for r in found])), order(expected), atol=1e-5)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id int, vector array<int>")
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in whiten(same).collect()] == [(2, 0, [], 0.0)] * 2
    assert whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [i, 7]) for i in range(9)], "id int, vector array<int>")
    assert {len(r.whitened) for r in whiten(flat).collect()} == {1}


def test_hilbert_places_are_a_walk_through_all_cells():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        place = curve_search.hilbert_place(cells, bits)
        assert sorted(place.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def nearest_by_brute_force(rows, asked, k):
    found = {}
    for q, a in rows:
        if asked(q):
            near = sorted((float(np.sqrt(((np.array(b, float) - np.array(a, float)) ** 2).sum())), i) for i, b in rows if i != q)
            found[q] = [(i, d) for d, i in near[:k]]
    return found


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK", 100)


def test_nearest_vectors_equal_brute_force_where_groups_are_tight(spark, small_blocks):
    random = np.random.default_rng(5)
    centres = random.standard_normal((60, 12)) * 20
    rows = [(i, (centres[i % 60] + random.standard_normal(12)).astype(np.float32).tolist()) for i in range(3000)]
    # A third of all rows are one vector; ties go to the smallest ids, and a query is not among its own neighbours.
    rows += [(i, rows[0][1]) for i in range(3000, 4500)]
    table = spark.createDataFrame(rows + rows[:50] + [(None, rows[1][1]), (9000, [0.0] * 12)], "id long, vector array<float>")
    found, expected = {}, nearest_by_brute_force(rows, lambda i: i % 50 == 0, 10)
    for r in curve_search.nearest(table, "id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert sum(hits) >= 0.95 * 10 * len(expected)
    assert found[3000] == expected[3000] and [i for i, _ in found[3000]][0] == 0


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = curve_search.nearest(table, "id = 0").orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2)]
    assert found[1].score == np.sqrt(5.0)
    assert curve_search.nearest(table, "id = 7").count() == 0
    assert curve_search.nearest(table.limit(0), "id = 0").count() == 0
    assert curve_search.nearest(table.limit(1), "id = 0").count() == 0
