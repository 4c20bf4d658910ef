"""Tests that compare whitening against a dense eigensolver on synthetic vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.folders import HadoopPath
from skyledger.llm import feast
from skyledger.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    moments,
    fit_whitening_from_moments,
    whiten,
)

RNG = np.random.default_rng(1)
SPECTRA = {
    "even": np.linspace(1, 2, 100),
    "falling over twelve orders": np.logspace(0, -12, 80),
    "close pairs": np.repeat(np.linspace(1, 2, 35), 2) + np.tile([0, 1e-13], 35),
    "all equal": np.full(70, 3.0),
    "two values": np.repeat([1.0, 0.5], 40),
    "low rank": np.concatenate([[5, 4, 3], np.zeros(60)]),
    "one far above": np.concatenate([[1e9], RNG.uniform(1, 2, 63)]),
    "tiny": RNG.uniform(1, 2, 40) * 1e-200,
    "zero": np.zeros(50),
    "one dimension": np.array([2.0]),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [None] * 12,
    [float("nan")] * 12,
    [0.0] * 11 + [float("-inf")],
]


def table(spark, vectors, conflicting_cols=()):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in conflicting_cols})


@pytest.mark.parametrize("is_diagonal", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_complete_orthonormal_and_accurate(name, is_diagonal):
    spectrum = np.sort(SPECTRA[name])[::-1]
    size, scale = len(spectrum), spectrum[0] or 1
    rotation = (
        np.eye(size)
        if is_diagonal
        else np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    )
    matrix = rotation * spectrum @ rotation.T
    for count in (1, 8, size + 5):
        values, vectors = feast.leading_eigenpairs((matrix + matrix.T) / 2, count)
        np.testing.assert_allclose(
            values / scale, spectrum[:count] / scale, rtol=0, atol=1e-13
        )
        np.testing.assert_allclose(
            (matrix @ vectors - vectors * values) / scale, 0, atol=1e-12
        )
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)


def test_spectral_projector_selects_eigenvalues_in_interval():
    gains = np.diag(
        feast.spectral_projector(
            np.diag([0.0, 0.9, 1.0, 1.2, 1.5, 1.75, 9.0]), 0.5, 1.5
        )
    )
    np.testing.assert_allclose(gains, [0, 1, 1, 1, 0.5, 0, 0], atol=1e-5)


def test_inertia_count_detects_missing_eigenvalue(monkeypatch):
    monkeypatch.setattr(
        feast,
        "spectral_projector",
        lambda matrix, low, high: np.diag([0.0, *[1.0] * 99]),
    )
    with pytest.raises(ArithmeticError, match="eigenvalues that an interval holds"):
        feast.leading_eigenpairs(np.diag(np.linspace(2, 1, 100)), 3)


def test_whitening_matches_dense_solution_with_large_mean(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 1e8
    vectors = np.vstack([vectors, vectors[:1].repeat(200, axis=0)])
    input_df = table(
        spark,
        [*vectors.tolist(), *INVALID_VECTORS],
        ["vector", "size", "whitened", "c0", "a.b"],
    )
    model = fit_whitening(input_df, 5)
    result_df = whiten(input_df, model)
    rows = sorted(result_df.collect())
    assert result_df.columns == [
        "vec_id",
        "embedding",
        "vector",
        "size",
        "c0",
        "a.b",
        "whitened",
    ]
    assert model.moments.count == 600 and [row.whitened for row in rows[600:]] == [
        None
    ] * len(INVALID_VECTORS)

    centred = (vectors - 1e8) - (vectors - 1e8).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / 600)
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :-6:-1]
    actual = np.array([row.whitened for row in rows[:600]])
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )
    np.testing.assert_allclose(
        model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-9
    )
    assert identity_error(result_df) < 1e-9 < identity_error(input_df, "embedding")


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 7e5 / 3]] * 3000, 0),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [4.0, 8.0, 12.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no rows", "nothing usable", "copies", "a line", "tied variances"],
)
def test_zero_variance_components_are_dropped(spark, vectors, components):
    input_df = table(spark, vectors)
    result_df = whiten(input_df, fit_whitening(input_df))
    sizes = [
        None if row.whitened is None else len(row.whitened)
        for row in sorted(result_df.collect())
    ]
    assert sizes == [components if vector else None for vector in vectors]
    assert identity_error(result_df) < 1e-12


def test_incremental_update_of_saved_model_matches_full_fit(spark, tmp_path):
    vectors = 1e6 + np.random.default_rng(5).standard_normal((300, 6)) * np.arange(1, 7)
    vectors[200:] += 9
    model_path = HadoopPath(spark, str(tmp_path / "model.npz"))
    fit_whitening(table(spark, vectors[:200].tolist()), 3).save(model_path)
    saved_model = Whitening.load(model_path)
    empty_moments = moments(table(spark, []))
    np.testing.assert_allclose(
        saved_model.components,
        fit_whitening_from_moments(saved_model.moments, 3).components,
        atol=1e-14,
    )

    updated_model = fit_whitening_from_moments(
        empty_moments
        + saved_model.moments
        + moments(table(spark, vectors[200:].tolist()))
        + empty_moments
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert updated_model.moments.count == 300
    np.testing.assert_allclose(
        updated_model.moments.mean, vectors.mean(axis=0), rtol=1e-14
    )
    np.testing.assert_allclose(updated_model.variances, variances[::-1], rtol=1e-9)
    np.testing.assert_allclose(
        np.abs(updated_model.components.T @ eigenvectors[:, ::-1]), np.eye(6), atol=1e-8
    )
