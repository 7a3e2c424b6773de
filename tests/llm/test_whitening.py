"""Whitening against the eigenvectors of the covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(vectors):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)
    return x, sums, centred, values[order], directions[:, order]


def collected(table, **options):
    table = table.withColumn("vector", whitening.fixed_point(F.col("embedding")))
    return whitening.whiten(table, **options).collect()


@pytest.mark.parametrize("parts", [1, 5])
def test_components_equal_eigenvectors(spark, parts):
    rng = np.random.default_rng(1)
    scales = np.array([30, 10, 5, 2, 1, 0.5, 0.1, 0.05, 0.01, 0.01, 0.0])  # from large to constant entries
    vectors = (rng.normal(size=(400, 11)) * scales + 3).astype(np.float32)
    vectors[50:170] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [None] * 11, ""), (902, [float("inf")] * 11, ""), (903, [float("nan")] * 11, "")]
    got = collected(spark.createDataFrame(rows + odd, SCHEMA).repartition(parts))
    x, sums, centred, values, directions = expected(vectors)
    assert len(got) == 400 * 8 and {r.n for r in got} == {400}
    whitened, deviation = np.zeros((400, 8)), {}
    for r in got:
        whitened[r.vec_id, r.component - 1] = r.whitened
        deviation[r.vec_id] = r.deviation
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-6
    assert deviation == {i: sum((400 * int(a) - int(s))**2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    want = centred @ directions[:, :8] / np.sqrt(values[:8])
    signs = np.sign((want * whitened).sum(0))
    assert np.allclose(whitened, want * signs, atol=1e-6)


def test_directions_without_variance_have_no_component(spark):
    line = [(i, [float(i), 2.0 * i, 5.0], "") for i in range(20)] + [(3, [3.0, 6.0, 5.0], ""), (None, [1.0, 2.0, 5.0], "")]
    got = collected(spark.createDataFrame(line, SCHEMA))
    assert len(got) == 22 and {r.component for r in got} == {1} and all(r.explained == pytest.approx(1) for r in got)
    assert np.var([r.whitened for r in got]) == pytest.approx(1.0)
    for few in ([], [(1, [1.0, 2.0], "")], [(1, [1.0], ""), (2, [1.0], "")], [(1, [], "")], [(1, None, "")]):
        assert collected(spark.createDataFrame(few, SCHEMA)) == []


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="equal lengths"):
        collected(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))


def test_large_deviations_are_exact_or_null(spark):
    far = [(i, [v], "") for i, v in enumerate([0.0, 3e5, 3e9])]
    got = {r.vec_id: r.deviation for r in collected(spark.createDataFrame(far, SCHEMA))}
    x = [int(np.floor(1024 * float(np.float32(v)))) + 100_000 for _, (v,), _ in far]
    exact = {i: (3 * v - sum(x))**2 for i, v in enumerate(x)}
    assert got == {i: d if d < 2**63 else None for i, d in exact.items()}
