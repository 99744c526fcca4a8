import math

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tributary.plans import vectors as vc
from tributary.sources.svm import parse_libsvm

ORACLES = [
    (vc.parse_svm_lines, vc.PARSE_SVM_LINES_SQL),
    (vc.scale_standard_vectors, vc.SCALE_STANDARD_VECTORS_SQL),
    (vc.scale_min_max_vectors, vc.SCALE_MIN_MAX_VECTORS_SQL),
    (vc.scale_max_abs_vectors, vc.SCALE_MAX_ABS_VECTORS_SQL),
    (vc.normalize_vectors, vc.NORMALIZE_VECTORS_SQL),
    (vc.multiply_vectors_elementwise, vc.MULTIPLY_VECTORS_ELEMENTWISE_SQL),
    (vc.expand_polynomial_vectors, vc.EXPAND_POLYNOMIAL_VECTORS_SQL),
    (vc.dct_vectors, vc.DCT_VECTORS_SQL),
    (vc.enforce_vector_size, vc.ENFORCE_VECTOR_SIZE_SQL),
    (vc.silhouette_by_label, vc.SILHOUETTE_BY_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_vectors_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(sql, root), digits=7)


def test_parse_edge_lines(spark):
    # Made-up LIBSVM lines, one per rule.
    lines = [("f", 1, "1 1:0.5 3:2"), ("f", 2, "  "), ("f", 3, "# note"), ("f", 4, "0 1:abc"),
             ("f", 5, "2\t2:1.0 1:3"), ("f", 6, "1.0 0:1"), ("f", 7, "1 12:4 "), ("f", 8, "x 1:1"),
             ("f", 9, "0"), ("f", 10, "1 13:1"), ("f", 11, "1 2:1 2:3")]
    df = spark.createDataFrame(lines, "source string, line_no long, line string")
    valid, rejected = parse_libsvm(df, 12)
    got = {r.line_no: r for r in valid.collect()}
    assert set(got) == {1, 7, 9}
    assert got[1].features[:3] == [0.5, 0.0, 2.0] and got[7].features[11] == 4.0
    assert got[9].features == [0.0] * 12
    assert {r.line_no for r in rejected.collect()} == {4, 5, 6, 8, 10, 11}


def test_pca_matches_numpy(spark, small_root):
    got = vc.pca_vectors(spark, small_root).toPandas().sort_values(["source", "line_no"])
    src = vc.svm_vectors(spark, small_root).toPandas().sort_values(["source", "line_no"])
    x = np.array(src.features.tolist())
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:3]]
    want = x @ comps
    have = np.array(got.projected.tolist())
    for j in range(3):
        sign = np.sign(have[0, j]) * np.sign(want[0, j])
        assert np.allclose(have[:, j], sign * want[:, j], atol=1e-6)


def test_kmeans_fixed_point(spark, small_root):
    got = vc.kmeans_vectors(spark, small_root).toPandas()
    src = vc.svm_vectors(spark, small_root).toPandas()
    m = got.merge(src, on=["source", "line_no"])
    assert set(m.cluster) == {0, 1}
    centres = {c: np.array(g.centre.iloc[0]) for c, g in m.groupby("cluster")}
    for c, g in m.groupby("cluster"):
        mean = np.mean(np.array(g.features.tolist()), axis=0)
        assert np.allclose(mean, centres[c], rtol=1e-4, atol=1e-6)
    for _, r in m.iterrows():
        f = np.array(r.features)
        d = {c: np.sum((f - v) ** 2) for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_logistic_objective(spark, small_root):
    got = vc.fit_logistic_svm(spark, small_root).first()
    src = vc.svm_vectors(spark, small_root).toPandas()
    x = np.array(src.features.tolist())
    y = (src.label != 0).astype(float).to_numpy()
    sd = x.std(axis=0, ddof=1)
    w = np.array(got.coefficients)
    z = x @ w + got.intercept
    loss = np.mean(np.logaddexp(0, z) - y * z)
    ws = w * sd
    penalty = 0.8 * (0.3 * np.abs(ws).sum() + 0.35 * (ws ** 2).sum())
    assert math.isclose(loss + penalty, got.objective, rel_tol=1e-3)
    assert len(got.coefficients) == 12


def test_multinomial_accuracy(spark, small_root):
    got = vc.fit_multinomial_svm(spark, small_root).toPandas()
    held = got[got.held_out]
    assert len(held) > 0 and (held.label == held.prediction).mean() >= 0.9
