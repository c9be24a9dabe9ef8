"""Dynamic time warping against exhaustive path search and the worked example."""

from __future__ import annotations

import itertools
import math
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtrail.functions.dtw import distances_for_trips, distances_to_routes, warping_path
from gridtrail.operators import similarity
from gridtrail.plans import similarity as route_jobs
from tests.helpers import cost_matrix


def _all_paths(m, n):
    """Every monotone path from (0, 0) to (m-1, n-1) with unit steps."""
    def walk(i, j):
        if (i, j) == (m - 1, n - 1):
            yield [(i, j)]
            return
        for di, dj in ((1, 0), (0, 1), (1, 1)):
            a, b = i + di, j + dj
            if a < m and b < n:
                for rest in walk(a, b):
                    yield [(i, j)] + rest
    yield from walk(0, 0)


def _exhaustive(a, b):
    return min(sum((b[i] - a[j]) ** 2 for i, j in p) for p in _all_paths(len(b), len(a)))


def test_worked_example():
    a, b = np.array([1.0, 2.0, 3.0]), np.array([1.0, 3.0])
    assert cost_matrix(a, b).tolist() == [[0.0, 1.0, 5.0], [4.0, 1.0, 1.0]]
    assert distances_to_routes(a, b[None, :], np.array([2])).tolist() == [1.0]
    assert warping_path(a, b).tolist() == [[0, 0], [1, 1], [1, 2]]


values = st.lists(st.integers(-3, 3).map(float), min_size=1, max_size=5)


@settings(max_examples=60, deadline=None)
@given(values, st.lists(values, min_size=1, max_size=4))
def test_distances_equal_exhaustive_search(a, routes):
    width = max(len(r) for r in routes)
    mat = np.zeros((len(routes), width))
    for k, r in enumerate(routes):
        mat[k, : len(r)] = r
    got = distances_to_routes(np.array(a), mat, np.array([len(r) for r in routes]))
    for k, r in enumerate(routes):
        assert math.isclose(got[k], _exhaustive(a, r), abs_tol=1e-12)


@settings(max_examples=40, deadline=None)
@given(values, values)
def test_symmetry_zero_on_self_and_path_cost(a, b):
    a_, b_ = np.array(a), np.array(b)
    d_ab = distances_to_routes(a_, b_[None, :], np.array([len(b)]))[0]
    d_ba = distances_to_routes(b_, a_[None, :], np.array([len(a)]))[0]
    assert math.isclose(d_ab, d_ba, abs_tol=1e-12)
    assert distances_to_routes(a_, a_[None, :], np.array([len(a)]))[0] == 0.0
    path = [tuple(cell) for cell in warping_path(a_, b_).tolist()]
    assert path[0] == (0, 0) and path[-1] == (len(b) - 1, len(a) - 1)
    assert all(
        (i2 - i1, j2 - j1) in {(1, 0), (0, 1), (1, 1)} for (i1, j1), (i2, j2) in itertools.pairwise(path)
    )
    assert math.isclose(sum((b[i] - a[j]) ** 2 for i, j in path), d_ab, abs_tol=1e-12)
    costs = cost_matrix(a, b)
    for (i, j), cell in itertools.pairwise(reversed(path)):
        back = [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
        assert cell == min((c for c in back if min(c) >= 0), key=lambda c: costs[c])


def test_empty_inputs_give_null(spark):
    paths = spark.createDataFrame(
        [("t1", [1.0, 2.0, 3.0], [5.0, 5.0, 6.0]), ("t2", [], [])],
        "trip_id string, path_lat array<double>, path_lon array<double>",
    )
    routes = spark.createDataFrame(
        [(10, [1.0, 3.0], [5.0, 6.0]), (11, [], []), (12, None, None), (13, [1.0, 3.0], [5.0, 6.0])],
        "route_id long, lat array<double>, lon array<double>",
    )
    dist = {
        (r["trip_id"], r["route_id"], r["axis"]): r["distance"]
        for r in similarity.dtw_distances(paths, routes).collect()
    }
    assert len(dist) == 2 * 4 * 2
    assert dist[("t1", 10, "lat")] == 1.0
    assert dist[("t1", 11, "lat")] is None and dist[("t1", 12, "lon")] is None
    assert dist[("t2", 10, "lat")] is None
    matches = similarity.nearest_routes(paths, routes).collect()
    assert [(r["trip_id"], r["route_id"]) for r in matches] == [("t1", 10)]
    steps = similarity.alignments(paths, similarity.nearest_routes(paths, routes), routes)
    lat_path = sorted((r["step"], r["i"], r["j"]) for r in steps.where("axis = 'lat'").collect())
    assert lat_path == [(0, 0, 0), (1, 1, 1), (2, 1, 2)]
    usage = {r["route_id"]: (r["n_trips"], r["mean_distance"]) for r in similarity.route_usage(
        similarity.nearest_routes(paths, routes), routes).collect()}
    assert usage == {10: (1, 1.0), 11: (0, None), 12: (0, None), 13: (0, None)}


def test_routes_are_processed_in_chunks_when_large(spark):
    paths = spark.createDataFrame(
        [("t", [1.0, 2.0], [3.0, 4.0])], "trip_id string, path_lat array<double>, path_lon array<double>"
    )
    routes = spark.createDataFrame(
        [(k, [1.0 + k, 2.0], [3.0, 4.0 + k]) for k in range(20)],
        "route_id long, lat array<double>, lon array<double>",
    )
    whole = sorted(map(tuple, similarity.dtw_distances(paths, routes).collect()))
    chunked = sorted(map(tuple, similarity.dtw_distances(paths, routes, max_points=10).collect()))
    assert len(list(similarity.route_chunks(routes, max_points=10))) > 1
    assert whole == chunked
    # Ties go to the smaller id, within a chunk and across chunks.
    nearest = similarity.nearest_routes(paths, routes.union(routes.selectExpr("route_id - 100", "lat", "lon")), 10)
    assert [tuple(r) for r in nearest.collect()] == [("t", -100, 0.0)]


def test_nearest_route_is_the_least_sum_of_both_distances(spark, odd_tables):
    found = {r["trip_id"]: (r["distance"], r["route_id"]) for r in route_jobs.route_nearest_match(spark, odd_tables).collect()}
    sums = {}
    for r in route_jobs.dtw_distance(spark, odd_tables).where("distance IS NOT NULL").collect():
        sums.setdefault((r["trip_id"], r["route_id"]), []).append(r["distance"])
    best = {}
    for (trip, route), both in sums.items():
        if len(both) == 2:
            best[trip] = min(best.get(trip, (math.inf, 0)), (sum(both), route))
    assert found.keys() == best.keys() and found
    for trip, (distance, route) in best.items():
        assert found[trip][1] == route and math.isclose(found[trip][0], distance, rel_tol=1e-9)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.integers(-3, 3).map(float), max_size=12), min_size=1, max_size=40), st.lists(values, min_size=1, max_size=4))
def test_batched_sweep_equals_one_trip_at_a_time(trips, routes):
    width = max(len(r) for r in routes)
    mat = np.zeros((len(routes), width))
    for k, r in enumerate(routes):
        mat[k, : len(r)] = r
    lengths = np.array([len(r) for r in routes])
    batched = distances_for_trips([np.array(t) for t in trips], mat, lengths)
    for k, t in enumerate(trips):
        single = distances_to_routes(np.array(t), mat, lengths)
        assert np.array_equal(batched[k], single, equal_nan=True)


def test_a_path_worked_out_in_intervals_is_the_same():
    rng = np.random.default_rng(12)
    for n, m in [(1, 1), (1, 40), (300, 1), (700, 30), (33, 400)]:
        a, b = rng.integers(0, 9, n).astype(float), rng.integers(0, 9, m).astype(float)
        assert warping_path(a, b, step_bytes=1).tolist() == warping_path(a, b).tolist()


def test_memory_for_a_long_trip_stays_within_its_limit():
    a, b = np.arange(40_000) % 900.0, np.arange(200) * 4.5
    tracemalloc.start()
    path = warping_path(a, b, step_bytes=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert path[0].tolist() == [0, 0] and path[-1].tolist() == [199, 39_999]
    assert peak < 8 * len(b) * (len(a) + len(b)) ** 0.5 + path.base.nbytes + 5e6


def test_long_trips_are_compared_by_several_tasks_with_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(f"t{k}", rng.random(n).tolist(), rng.random(n).tolist()) for k, n in enumerate((40, 5, 33, 1))]
    paths = spark.createDataFrame(rows, "trip_id string, path_lat array<double>, path_lon array<double>")
    routes = spark.createDataFrame(
        [(k, rng.random(1 + k % 5).tolist(), rng.random(1 + k % 4).tolist()) for k in range(11)],
        "route_id long, lat array<double>, lon array<double>",
    )

    def found():
        tables = similarity.dtw_distances(paths, routes), similarity.nearest_routes(paths, routes)
        return [sorted(map(tuple, t.collect())) for t in tables]

    whole = found()
    monkeypatch.setattr(similarity, "LONG_PATH", 20)
    assert similarity._path_rows(paths).where("trip_id = 't0'").count() == 2 * similarity.ROUTE_PARTS
    assert found() == whole and len(whole[0]) == 4 * 11 * 2
