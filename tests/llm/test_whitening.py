import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotgauge.llm.queries import whitened_embeddings
from lotgauge.llm.vectors import scaled_deviation
from lotgauge.llm.whitening import WhiteningModel, fit_whitening, identity_error
from tests.llm.corpus import write_data_dir, embeddings


def test_whitened_sample_embeddings_match_numpy_eigendecomposition(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    count = len(quantized)
    centered = quantized - quantized.mean(axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centered.T @ centered / count)
    )
    expected = (centered @ eigenvectors / np.sqrt(variances))[:, :8]

    result_pdf = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toPandas()
    )
    columns = {
        name: result_pdf[name].to_numpy().reshape(count, 8) for name in result_pdf
    }
    assert (columns["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        columns["component"] == range(1, 9)
    ).all()
    assert (columns["n"] == count).all()
    assert (
        columns["deviation"].T
        == ((count * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert np.allclose(columns["whitened"], expected * signs, rtol=0, atol=1e-9)
    assert np.allclose(
        columns["explained"], variances[:8] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (
        result_pdf["identity_error"].nunique() == 1
        and result_pdf["identity_error"][0] < 1e-12
    )


def test_whitens_data_with_ill_conditioned_covariance(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(600, 12))
    singular_values = np.logspace(0, -11, 12)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    rows = np.linalg.qr(noise - noise.mean(axis=0))[0] * singular_values @ rotation
    assert abs(np.linalg.eigvalsh(rows.T @ rows)[0]) > 100 * singular_values[-1] ** 2

    vectors_df = embeddings(spark, rows.tolist())
    model = fit_whitening(vectors_df)
    assert model.gram_passes == 3
    assert np.allclose(model.variances, singular_values**2 / 600, rtol=1e-4, atol=0)
    assert np.allclose(np.abs(model.components @ rotation.T), np.eye(12), atol=1e-4)
    assert (
        identity_error(
            vectors_df.select(model.transform("embedding").alias("white")), "white"
        )
        < 1e-4
    )


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    coplanar = [
        [1, 0, 1, 0.1],
        [0, 2, 2, 0.1],
        [0, 2, 2, 0.1],
        [-3, 1, -2, 0.1],
        [0, 0, 0, 0.1],
    ]
    invalid = [
        None,
        [],
        [1, 2],
        [1, None, 3, 4],
        [1, math.nan, 3, 4],
        [1, 2, -math.inf, 4],
    ]
    vectors_df = embeddings(spark, coplanar + invalid).withColumns(
        {"vector": F.lit("clash"), "length": F.lit(1)}
    )
    model = fit_whitening(vectors_df)
    assert model.count == 5
    assert np.allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(np.array(coplanar).T, bias=True))[:1:-1],
    )

    whitened = [
        vector
        for _, vector in sorted(
            vectors_df.select("vec_id", model.transform("embedding")).collect()
        )
    ]
    assert whitened[5:] == [None] * len(invalid) and whitened[1] == pytest.approx(
        whitened[2]
    )
    assert np.allclose(np.cov(np.array(whitened[:5]).T, bias=True), np.eye(2))


def test_equal_variance_components_are_orthogonal(spark):
    model = fit_whitening(embeddings(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]]))
    assert np.allclose(model.explained, 0.5)
    assert np.allclose(model.components @ model.components.T, np.eye(2))


@pytest.mark.parametrize(
    "vectors",
    [[], [None, [math.nan]], [[0.25, 0.5]] * 3],
    ids=["empty", "unusable", "equal"],
)
def test_input_without_variance_returns_no_rows(spark, tmp_path, vectors):
    result_df = whitened_embeddings(
        spark, write_data_dir(tmp_path, embeddings=embeddings(spark, vectors, "float"))
    )
    assert result_df.collect() == [] and len(result_df.columns) == 8


def test_long_overflow_nulls_deviation_and_preserves_wide_deviation(spark, tmp_path):
    result_df = whitened_embeddings(
        spark,
        write_data_dir(tmp_path, embeddings=embeddings(spark, [[-1e7], [0], [1e7]])),
    )
    overflowed = (None, (3 * 1024 * 10**7) ** 2)
    assert [
        (row.deviation, row.wide_deviation) for row in sorted(result_df.collect())
    ] == [overflowed, (0, 0), overflowed]


def test_scaled_deviation_is_exact_for_a_trillion_vectors(spark):
    count = 10**12 + 39
    sums = [100_003 * count + 7, -5 * count - 1, 0]
    valid = [[100_900, -800, 17], [100_003, -5, 0]]
    invalid = [None, [1, 2], [1, None, 3]]

    def compute_deviations(vectors):
        result_df = embeddings(spark, vectors, "long").select(
            "vec_id", scaled_deviation("embedding", count, sums)
        )
        return [deviation for _, deviation in sorted(result_df.collect())]

    expected = [
        sum((count * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in valid
    ]
    assert compute_deviations(valid + invalid) == expected + [None] * 3
    assert compute_deviations([[2**62, -(2**62), 0], *valid * 3]) == [
        None,
        *expected * 3,
    ]


def test_merged_models_match_fit_on_full_dataset(spark):
    rng = np.random.default_rng(2)
    batches = [
        rng.normal(size=(n_rows, 4)) * [5, 2, 1, 1e-6] + [shift, 0, 1e3, 0]
        for n_rows, shift in [(50, 0), (3, 9)]
    ]
    batches += [np.array([[1, 2, 1e3, 0]]), np.zeros((0, 4))]
    first_model, *other_models = (
        fit_whitening(embeddings(spark, batch.tolist())) for batch in batches
    )
    merged = reduce(WhiteningModel.merged, other_models, first_model)
    rows = np.vstack(batches)
    _, singular_values, components = np.linalg.svd(rows - rows.mean(axis=0))
    assert merged.count == 54 and np.allclose(
        merged.mean, rows.mean(axis=0), rtol=1e-12
    )
    assert np.allclose(merged.variances, singular_values**2 / 54, rtol=1e-7, atol=0)
    assert np.allclose(np.abs(merged.components @ components.T), np.eye(4), atol=1e-9)
    with pytest.raises(ValueError, match="4 and 2 dimensions"):
        first_model.merged(replace(first_model, mean=np.zeros(2)))


@pytest.mark.parametrize("count", [0, 1, 40])
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, count):
    model = fit_whitening(
        embeddings(
            spark, np.random.default_rng(8).normal(size=(count, 5)).tolist(), "double"
        )
    )
    model.save(spark, f"{tmp_path}/fit")
    loaded = WhiteningModel.load(spark, f"{tmp_path}/fit")
    assert all(
        np.array_equal(value, vars(loaded)[name]) for name, value in vars(model).items()
    )


def test_reconstruction_error_equals_variance_of_dropped_components(spark):
    vectors = np.random.default_rng(9).normal(size=(60, 4)) * [9, 4, 2, 1] + 100
    vectors_df = embeddings(
        spark, [*vectors.tolist(), None, [1.0], [math.nan] * 4], "double"
    )
    model = fit_whitening(vectors_df)
    for n_components in (4, 2):
        restored_df = vectors_df.select(
            "vec_id",
            model.restore(model.transform("embedding", n_components), n_components),
        )
        actual = [vector for _, vector in sorted(restored_df.collect())]
        assert actual[60:] == [None] * 3
        reconstruction_error = ((actual[:60] - vectors) ** 2).sum() / 60
        assert reconstruction_error == pytest.approx(
            model.variances[n_components:].sum(), abs=1e-18, rel=1e-9
        )
