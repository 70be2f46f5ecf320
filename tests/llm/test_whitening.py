"""Tests for spectrum slicing against LAPACK and whitening against a NumPy reference, using synthetic vectors."""

from dataclasses import asdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tallywatt.llm.spectrum import SymmetricEigensolver
from tallywatt.llm.whitening import MAX_DIMENSIONS, Whitener, build_whitening_report
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = rotation * np.array(eigenvalues, float) @ rotation.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    pairs = list(SymmetricEigensolver(matrix).descending())
    scale = np.abs(matrix).max() * len(matrix) or 1
    eigenvalues = np.array([pair.value for pair in pairs])
    eigenvectors = np.array([pair.vector for pair in pairs])
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1])
        <= [pair.radius for pair in pairs]
    ).all()
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= 1e-13 * scale
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(matrix))).max() <= 1e-13
    return pairs


MATRICES = {
    "one entry": np.array([[3.0]]),
    "zero": np.zeros((3, 3)),
    "identity": np.eye(6),
    "diagonal": np.diag([1.0, 4, 2, 4, 0, 0.5]),
    "ties": make_matrix_with_eigenvalues([5] * 20 + [2] * 20 + [0] * 24),
    "nearly ties": make_matrix_with_eigenvalues(1 + np.arange(30) * 1e-14),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "huge": make_matrix_with_eigenvalues([3e200, 2e200, 1e200]),
    "tiny": make_matrix_with_eigenvalues([3e-200, 2e-200, 1e-200]),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "wide": np.cov(np.random.default_rng(1).standard_normal((256, 100))),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigendecomposition_of_edge_case_matrices(name):
    assert_valid_eigendecomposition(MATRICES[name])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-17, 0)), min_size=1, max_size=16
    ),
    st.integers(0, 99),
)
def test_eigendecomposition_with_clustered_eigenvalues(eigenvalue_specs, seed):
    assert_valid_eigendecomposition(
        make_matrix_with_eigenvalues(
            [centre + 10.0**exponent for centre, exponent in eigenvalue_specs], seed
        )
    )


def test_inertia_counts_eigenvalues_above_shift_and_solver_converges_quickly():
    matrix = make_matrix_with_eigenvalues(np.arange(64.0))
    assert [
        SymmetricEigensolver(matrix).count_above(shift)
        for shift in (-1, 0.5, 31.5, 62.999, 64)
    ] == [64, 63, 32, 1, 0]
    assert SymmetricEigensolver(np.diag([1.0, 2, 4])).count_above(2) == 1
    assert (
        np.median([pair.steps for pair in assert_valid_eigendecomposition(matrix)]) <= 5
    )


def test_whitening_matches_numpy_with_large_mean_offset(spark):
    rng = np.random.default_rng(2)
    samples = np.round(
        rng.standard_normal((900, 12)) @ rng.standard_normal((12, 12)) * 20
    )
    samples[:300] = samples[0]
    invalid_rows = [
        (-1, None),
        (-2, [None] * 12),
        (-3, [float("nan")] * 12),
        (-4, [float("-inf")] * 12),
    ]
    vectors = make_df(
        spark, VECTOR_SCHEMA, [*enumerate((samples + 1e12).tolist()), *invalid_rows]
    ).repartition(5)

    report_rows = collect_sorted(build_whitening_report(vectors, components=5))
    assert all(row[3] == row[-1] for row in report_rows)
    actual = np.array([row[:-1] for row in report_rows]).reshape(900, 5, 7)

    centred = samples - samples.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., :-6:-1] for part in np.linalg.eigh(centred.T @ centred / 900)
    )
    whitened = centred @ eigenvectors / np.sqrt(eigenvalues)
    assert (actual[..., 1] == np.arange(1, 6)).all() and (actual[..., 2] == 900).all()
    assert (
        actual[..., 3].T == ((900 * samples - samples.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual[..., 4] * np.sign(actual[0, :, 4] * whitened[0]) == pytest.approx(
        whitened, abs=1e-11
    )
    assert actual[0, :, 5] == pytest.approx(
        eigenvalues / centred.var(axis=0).sum(), rel=1e-12
    )
    assert 0 < actual[..., 6].min() == actual[..., 6].max() < 1e-12


def test_handles_short_vectors_zero_variance_tied_eigenvalues_and_colliding_columns(
    spark,
):
    rows = [
        (1, [1.0]),
        (1, [-1.0, 0.0]),
        (None, [0.0, 1.0, 0.0]),
        (4, [0.0, -1.0]),
        (5, []),
    ]
    vectors = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("whitened", "results", "cell")}
    )

    whitener = Whitener.fit(vectors)

    assert (
        whitener.variances == pytest.approx([0.4, 0.4])
        and whitener.identity_error(vectors) < 1e-14
    )
    result_df = whitener.transform(vectors)
    assert (
        sorted(result_df.columns) == sorted(vectors.columns)
        and collect_sorted(result_df, "results", "cell") == [("mine",) * 2] * 5
    )
    assert [
        np.linalg.norm(row.whitened) ** 2 for row in result_df.collect()
    ] == pytest.approx([2.5] * 4 + [0])
    assert collect_sorted(
        build_whitening_report(vectors).where("component = 2"), "deviation"
    ) == [(0,), *[(25,)] * 4]
    assert (
        whitener.identity_error(
            make_df(spark, VECTOR_SCHEMA, [(1, [2.0, 0.0, 0.0, 9.0]), (2, [-2.0])])
        )
        > 3
    )


def test_deviation_is_null_on_long_overflow(spark):
    report_df = build_whitening_report(
        make_df(spark, VECTOR_SCHEMA, [(1, [3e30]), (2, [1e30])])
    )
    assert collect_sorted(report_df, "deviation", "whitened") == [
        (None, pytest.approx(-1)),
        (None, pytest.approx(1)),
    ]
    assert collect_sorted(report_df, "wide_deviation") == [(None,), (None,)]


def test_wide_deviation_is_exact_within_and_beyond_long_range(spark):
    magnitude = 10**15 + 1
    report_df = build_whitening_report(
        make_df(
            spark,
            "vec_id long, embedding array<long>",
            [(1, [magnitude]), (2, [-magnitude]), (3, [3])],
        )
    )
    expected = [
        (1, None, (3 * magnitude - 3) ** 2),
        (2, None, (3 * magnitude + 3) ** 2),
        (3, 36, 36),
    ]
    assert (
        collect_sorted(report_df, "vec_id", "deviation", "wide_deviation") == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.1, 7.0])] * 3], ids=range(4)
)
def test_zero_variance_input_has_no_components(spark, rows):
    report_df = build_whitening_report(make_df(spark, VECTOR_SCHEMA, rows))
    assert report_df.isEmpty()
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
        "decimal(38,0)",
    ]
    assert [dtype for _, dtype in report_df.dtypes] == expected_dtypes


def test_fit_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        Whitener.fit(make_df(spark, VECTOR_SCHEMA, [(1, [0.0] * (MAX_DIMENSIONS + 1))]))


@pytest.mark.parametrize("count", [0, 1, 30])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(spark, tmp_path, count):
    samples = np.random.default_rng(count).standard_normal((count + 3, 12)) + 1e6
    rows = list(enumerate(samples.tolist()))
    path = str(tmp_path / "model")
    fitted = Whitener.fit(
        make_df(spark, VECTOR_SCHEMA, rows[3:]), components=4, padding=1e6
    )
    unseen_df = make_df(spark, VECTOR_SCHEMA, [*rows[:3], (-1, [1e6]), (-2, None)])

    fitted.save(spark, path)
    loaded = Whitener.load(spark, path)

    np.testing.assert_equal(asdict(loaded), asdict(fitted))
    assert collect_sorted(loaded.transform(unseen_df)) == collect_sorted(
        fitted.transform(unseen_df)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        fitted.save(spark, path)
