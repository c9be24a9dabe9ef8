import numpy as np
import pytest

from gridtrail.llm.whitening import (
    eigenvalues_above,
    fit_whitening,
    identity_error,
    leading_eigenpairs,
    whiten,
    whitened_embeddings,
)

SCHEMA = "vec_id long, embedding array<float>, component string"


def symmetric(values, seed=3):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turned * np.array(values, dtype=float) @ turned.T


@pytest.mark.parametrize(
    "values",
    [[5, 4, 3, 2, 1], [7, 7, 7, 2, 2, 0], [1e6, 1, 1 - 1e-9, 1e-3], [3], [2, 2, 2, 2], [0, 0], [9, 1e-20, 0]],
)
def test_slicing_finds_all_eigenvalues_with_orthogonal_vectors(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, len(values))
    expected = [v for v in sorted(values, reverse=True) if v > 1e-12 * max(values)]
    assert found == pytest.approx(expected, rel=1e-6, abs=1e-9 * max(values))
    assert vectors.T @ vectors == pytest.approx(np.eye(len(expected)), abs=1e-9)
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-9 * max(1, max(values)))


def test_pivots_count_eigenvalues_also_where_no_diagonal_entry_is_a_pivot():
    matrix = np.array([[0.0, 1.0], [1.0, 0.0]])
    assert [eigenvalues_above(matrix, shift) for shift in (-2, 0, 0.5, 2)] == [2, 1, 1, 0]
    random = symmetric(np.random.default_rng(1).standard_normal(30))
    for shift in np.linspace(-3, 3, 25):
        assert eigenvalues_above(random, shift) == (np.linalg.eigvalsh(random) > shift).sum()


def test_whitened_vectors_equal_a_plain_computation(spark):
    random = np.random.default_rng(8)
    good = (random.standard_normal((60, 6)) * [3, 2, 1, 0.7, 0.5, 0.2]).astype(np.float32)
    good[:5] = good[5]  # repeated vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    odd = [
        (100, None, None), (101, [], None), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0], None),
        (103, [float("nan")] * 6, None), (104, [float("inf")] + [0.0] * 5, None), (105, [1.0, 2.0], None),
    ]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    model = fit_whitening(vectors, components=4)
    found = sorted(whiten(vectors, model).collect())
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    plain = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(60, 4)
    plain *= np.sign((plain * got).sum(axis=0))
    assert got == pytest.approx(plain, abs=1e-6)
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(60) for c in range(1, 5)]
    away = ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found[::4]] == away.tolist()
    assert [r.explained for r in found[:4]] == pytest.approx(values / np.cov(x.T, bias=True).trace())
    assert {r.n for r in found} == {60}
    assert identity_error(vectors, model) < 1e-9


def test_deviations_too_large_for_a_long_are_null_and_others_exact(spark):
    vectors = spark.createDataFrame([(1, [3e30, 0.0], None), (2, [0.0, 1.0], None)], SCHEMA)
    near = spark.createDataFrame([(1, [3e5, 0.0], None), (2, [0.0, 1.0], None)], SCHEMA)
    assert {r.deviation for r in whiten(vectors, fit_whitening(vectors)).collect()} == {None}
    away = (64 * 300_000) ** 2 + 64**2
    assert {r.deviation for r in whiten(near, fit_whitening(near)).collect()} == {away}


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(3)], SCHEMA)
    none = spark.createDataFrame([(1, None, None)], SCHEMA)
    assert whiten(same, fit_whitening(same)).count() == 0
    assert fit_whitening(none) is None
    assert whiten(none, None).count() == 0


def test_job_whitens_every_embedding(spark, small_tables):
    found = whitened_embeddings(spark, small_tables).toPandas()
    vectors = spark.read.parquet(f"{small_tables}/embeddings.parquet")
    assert len(found) == 32 * vectors.count()
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.cov(wide.T, bias=True) == pytest.approx(np.eye(32), abs=1e-9)
    assert found["identity_error"].max() < 1e-9
