import numpy as np
import pytest

from textloom.llm.whitening import fit_whitening, whitened, whitened_embeddings, whole_vectors


def _vectors(spark, rows, kind="array<double>"):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"vec_id long, embedding {kind}")


def test_matches_a_dense_eigen_decomposition(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.standard_normal((700, 40)) * np.linspace(90, 40, 40)).astype(int)
    rows = _vectors(spark, x.tolist(), "array<long>").repartition(5)
    fit = fit_whitening(rows.select("embedding"), guard=8)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert fit.n == 700 and fit.sums.tolist() == x.sum(0).tolist()
    assert np.allclose(fit.values, values, rtol=1e-12) and fit.identity_error < 1e-10
    assert np.allclose(np.abs(axes.T @ fit.axes), np.eye(4), atol=1e-10)
    got = rows.select("vec_id", whitened(rows["embedding"], fit).alias("w")).orderBy("vec_id").collect()
    assert np.allclose(np.abs([r.w for r in got]), np.abs((x - x.mean(0)) @ axes / np.sqrt(values)), atol=1e-9)


@pytest.mark.parametrize("rows, directions", [
    ([], 0),
    ([[1.0, 2.0]] * 5, 0),
    ([[1.0, 2.0], [1.0, 3.0], [1.0, 7.0]], 1),
    ([[], [1.0], [0.5, 2.0]], 2),
    ([None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [0.0, -0.0], [3.0, 1.0]], 1),
])
def test_odd_vectors(spark, tmp_path, rows, directions):
    _vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    kept = [r for r in rows if r is not None and all(c is not None and np.isfinite(c) for c in r)]
    assert len(got) == len(kept) * directions
    assert all(r.identity_error < 1e-6 for r in got)


def test_whole_vectors_keep_other_columns(spark):
    rows = spark.createDataFrame([(1, "a", [0.5, -0.001])], "vec_id long, X string, embedding array<float>")
    assert whole_vectors(rows).drop("embedding").collect() == [(1, [128, -1])]


def test_query_values(spark, odd_dir):
    got = whitened_embeddings(spark, odd_dir).toPandas()
    raw = [r.embedding for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    x = np.array([np.floor(256 * np.array(v, float)) for v in raw if v is not None and None not in v and np.isfinite(v).all()])
    fit = np.unique(x, axis=0)
    assert (got.n == len(fit)).all() and len(got) == 4 * len(x)
    assert sorted(got.deviation) == sorted(np.repeat(((len(fit) * x - fit.sum(0)) ** 2).sum(1).astype(int), 4))
    values = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert np.allclose(got.groupby("component").explained.first(), values[:4] / values.sum(), rtol=1e-10)
