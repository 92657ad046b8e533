"""Tests for spectrum slicing and whitening, using NumPy's dense eigensolver as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brimwatch.llm import jobs
from brimwatch.llm.spectrum import leading_eigenpairs, tridiagonalize
from brimwatch.llm.whitening import WhiteningModel, fit_whitening, whiten
from tests.llm.support import assert_rows_preserved, documents, collect_tuples
from tests.support import collect_by_key

SPECTRA = {
    "decaying": 0.7 ** np.arange(40),
    "flat": np.linspace(1.01, 1, 64),
    "repeated": [5, 5, 5, 2, 2, 1, 1, 1],
    "all equal": [3] * 12,
    "nearly repeated": [1 + 1e-6, 1 + 1e-10, 1 + 1e-13, 1 + 1e-15, 1, 0.5],
    "tiny": [3e-200, 2e-200, 1e-200],
    "huge": [3e200, 2e200],
    "single": [7],
}


def make_matrix_with_spectrum(values, seed):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(values),) * 2)
    )[0]
    return (
        rotation @ np.diag(values) @ rotation.T
        if seed
        else np.diag(np.asarray(values, float))
    )


def test_count_above_counts_eigenvalues_greater_than_shift():
    values = np.linspace(0.01, 0.9, 30)
    matrix, _ = tridiagonalize(make_matrix_with_spectrum(values, 1))
    for shift in np.random.default_rng(2).uniform(-0.1, 1, 300):
        assert matrix.count_above(shift) == (values > shift).sum()
    # This shift makes the first pivot exactly zero.
    assert tridiagonalize(np.array([[0.5, 0.25], [0.25, 0.5]]))[0].count_above(0.5) == 1


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_eigenpairs_in_order_to_double_precision(name):
    values = np.array(SPECTRA[name], float)
    for seed in range(20):
        matrix = make_matrix_with_spectrum(values, seed)
        pairs = leading_eigenpairs(matrix, 100)
        vectors = np.array([pair.vector for pair in pairs])
        actual = np.array([pair.value for pair in pairs])
        assert all(
            abs(pair.value - value) <= pair.radius < 1e-11 * values[0]
            for pair, value in zip(pairs, values)
        )
        assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13
        assert (
            np.abs(vectors @ matrix - actual[:, None] * vectors).max()
            < 1e-13 * values.sum()
        )


def test_small_integer_covariance_eigenvalues_match_dense_solver():
    rng = np.random.default_rng(3)
    for _ in range(1_500):
        points = rng.integers(0, 2, (rng.integers(1, 9), rng.integers(1, 8)))
        covariance = np.atleast_2d(np.cov(points.T, bias=True))
        expected = [
            value for value in np.linalg.eigvalsh(covariance)[::-1] if value > 1e-9
        ]
        assert [
            pair.value for pair in leading_eigenpairs(covariance, 9)
        ] == pytest.approx(expected, abs=1e-13)


def test_tightly_clustered_eigenvalues_are_within_error_bounds():
    rng = np.random.default_rng(6)
    for seed in range(1, 800):
        size = rng.integers(2, 14)
        values = rng.choice([1, 2, 1e-6], size) * (
            1 + 10.0 ** rng.integers(-15, -11) * rng.standard_normal(size)
        )
        pairs = leading_eigenpairs(make_matrix_with_spectrum(values, seed), size)
        assert all(
            abs(pair.value - value) <= pair.radius < 1e-9
            for pair, value in zip(pairs, np.sort(values)[::-1])
        )


def test_isolated_eigenvalues_converge_faster_than_bisection():
    steps = [
        pair.steps
        for pair in leading_eigenpairs(
            make_matrix_with_spectrum(np.linspace(2, 1, 100), 4), 100
        )
    ]
    assert np.median(steps) <= 5 and max(steps) <= 15


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def test_job_matches_dense_solver_with_duplicate_and_invalid_vectors(
    spark, corpus_dir, tmp_path
):
    valid = pq.read_table(f"{corpus_dir}/embeddings.parquet")["embedding"].to_pylist()
    valid += [valid[0]] * 300
    invalid = [
        None,
        [],
        valid[1][:5],
        *([bad_value, *valid[2][1:]] for bad_value in (None, np.nan, np.inf, -np.inf)),
    ]
    pq.write_table(
        make_embeddings_table(valid + invalid), tmp_path / "embeddings.parquet"
    )
    actual = collect_by_key(
        jobs.whitened_embeddings(spark, str(tmp_path)), "vec_id", "component"
    )

    quantized = np.floor(256 * np.array(valid)).astype(np.int64)
    unique = np.unique(quantized, axis=0)
    values, vectors = np.linalg.eigh(np.cov(unique.T, bias=True))
    assert len(actual) == 4 * len(valid)
    for component in range(1, 5):
        rows = [actual[vec_id, component] for vec_id in range(len(valid))]
        expected = (
            (quantized - unique.mean(axis=0))
            @ vectors[:, -component]
            / np.sqrt(values[-component])
        )
        sign = np.sign(expected[0] * rows[0].whitened)
        assert [row.whitened for row in rows] == pytest.approx(
            sign * expected, abs=1e-9
        )
        assert [row.deviation for row in rows] == (
            (len(unique) * quantized - unique.sum(axis=0)) ** 2
        ).sum(axis=1).tolist()
        [(count, explained, error)] = {
            (row.n, row.explained, row.identity_error) for row in rows
        }
        assert (count, explained) == (
            len(unique),
            pytest.approx(values[-component] / values.sum()),
        ) and error < 1e-12


def test_fit_keeps_precision_with_large_mean_and_can_include_duplicates(spark):
    points = np.random.default_rng(5).standard_normal((400, 6)) * np.arange(1, 7) + 1e9
    points = np.vstack([points, points[:100]])
    df = spark.createDataFrame(make_embeddings_table(points.tolist())).repartition(11)
    model = fit_whitening(df, "embedding", 6, distinct=False)
    assert model.count == 500 and model.identity_error < 1e-9
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1], rel=1e-9
    )


DEGENERATE_CASES = {
    "empty table": ([], 0),
    "no usable vector": ([None, [], [np.nan]], 0),
    "one vector": ([[0.5, 0.25]] * 3, 0),
    "a line": ([[step, 2.0 * step, 1.0] for step in range(5)], 1),
    "a square": ([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]], 2),
    "too far apart to square": ([[0.0], [1e15]], 1),
    "too far out to count in steps": ([[3e38, 0.0], [3e38, -3e38]], 1),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", DEGENERATE_CASES)
def test_drops_zero_variance_components(spark, tmp_path, case):
    vectors, num_components = DEGENERATE_CASES[case]
    (tmp_path / case).mkdir()
    pq.write_table(
        make_embeddings_table(vectors), tmp_path / case / "embeddings.parquet"
    )
    actual = collect_by_key(
        jobs.whitened_embeddings(spark, str(tmp_path / case)), "vec_id", "component"
    )
    assert Counter(component for _, component in actual) == dict.fromkeys(
        range(1, num_components + 1), len(vectors)
    )
    for row in actual.values():
        assert (
            row.explained == pytest.approx(1 / num_components)
            and row.identity_error < 1e-12
        )
        assert (row.deviation is None) == case.startswith("too far")


def test_whitening_preserves_rows_and_other_columns(spark):
    rows = [(1, "1"), (1, "1"), (None, "3"), (2, None), (3, "NaN"), (4, "1 2")]
    df = documents(spark, rows, clashing=True).withColumn(
        "embedding", F.split("text", " ").cast("array<float>")
    )
    result = whiten(df, "embedding", 2)
    assert dict(collect_tuples(result, "text", "embedding")) == {
        "1": [-1],
        "3": [1],
        None: None,
        "NaN": None,
        "1 2": None,
    }
    assert_rows_preserved(result.drop("embedding"), rows)


@pytest.mark.side_by_side
@pytest.mark.parametrize("count", [0, 1, 200])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(spark, tmp_path, count):
    points = (
        np.random.default_rng(7).standard_normal((count + 5, 6)) * np.arange(1, 7)
    ).tolist()
    fitted = fit_whitening(
        spark.createDataFrame(make_embeddings_table(points[:count])), "embedding", 3
    )
    fitted.save(spark, path := str(tmp_path / f"model-{count}"))
    loaded = WhiteningModel.load(spark, path)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    unseen_df = spark.createDataFrame(make_embeddings_table(points[count:]))
    pairs = collect_tuples(
        unseen_df.select(
            fitted.apply("embedding").alias("fitted"),
            loaded.apply("embedding").alias("loaded"),
        )
    )
    assert len(pairs) == 5 and all(expected == actual for expected, actual in pairs)
