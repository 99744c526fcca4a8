"""Jobs over numeric vectors: LIBSVM parsing, scaling, transforms, clustering and fits.

Vectors come from ``svm_lines`` (12 features per line) and ``embeddings``. MLlib
stages do the work; results are returned as ``array<double>`` columns keyed by
(source, line_no). The ``*_SQL`` constants restate the parse and the per-row
arithmetic in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import ElementwiseProduct, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fe
from ..sources.svm import parse_libsvm
from ..tables import read_table

NUM_FEATURES = 12
KEYS = ["source", "line_no"]


def svm_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid parsed LIBSVM rows: source, line_no, label, features (12 doubles)."""
    valid, _ = parse_libsvm(read_table(spark, root, "svm_lines"), NUM_FEATURES)
    return valid


def parse_svm_lines(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines parsed into a label and a 12-slot vector; malformed lines rejected."""
    return svm_vectors(spark, root)


def rejected_svm_lines(spark: SparkSession, root: str) -> DataFrame:
    """The data lines that failed to parse, with source, line number and reason."""
    _, rejected = parse_libsvm(read_table(spark, root, "svm_lines"), NUM_FEATURES)
    return rejected


PARSED_SVM_SQL = """
WITH t AS (SELECT source, line_no, trim(line, ' ' || chr(9)) AS s FROM svm_lines),
d AS (SELECT source, line_no, string_split_regex(s, '[ \\t]+') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '#')),
q AS (SELECT source, line_no, tok[1] AS lab, tok[2:] AS pr FROM d),
w AS (SELECT source, line_no, lab, pr,
        list_transform(pr, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
        list_transform(pr, lambda x: split_part(x, ':', 2)) AS val FROM q
      WHERE coalesce(list_bool_and(list_transform(pr, lambda x: regexp_full_match(x, '[0-9]+:[^:]*'))), true)),
v AS (SELECT * FROM w
      WHERE regexp_full_match(lab, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(list_bool_and(list_transform(val, lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true)
        AND coalesce(list_bool_and(list_transform(idx, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 12)), true)
        AND coalesce(list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1])), true)),
vec AS (SELECT source, line_no, lab::DOUBLE AS label,
          list_transform(range(1, 13), lambda i: coalesce(val[list_position(idx, i)]::DOUBLE, 0.0)) AS f
        FROM v)
"""

PARSE_SVM_LINES_SQL = PARSED_SVM_SQL + "SELECT source, line_no, label, f AS features FROM vec"


def scale_standard_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each slot divided by its sample standard deviation (no centring)."""
    return fe.scale_standard(svm_vectors(spark, root), KEYS, "features")


_SLOTS_SQL = """
, slots AS (SELECT source, line_no, unnest(range(1, 13)) AS i, unnest(f) AS x FROM vec)
"""

SCALE_STANDARD_VECTORS_SQL = PARSED_SVM_SQL + _SLOTS_SQL + """
, st AS (SELECT i, stddev_samp(x) AS sd FROM slots GROUP BY i)
SELECT source, line_no, list(CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE x / sd END ORDER BY i) AS scaled
FROM slots JOIN st USING (i) GROUP BY source, line_no
"""


def scale_min_max_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each slot rescaled linearly to [0, 1] over all rows."""
    return fe.scale_min_max(svm_vectors(spark, root), KEYS, "features")


SCALE_MIN_MAX_VECTORS_SQL = PARSED_SVM_SQL + _SLOTS_SQL + """
, st AS (SELECT i, min(x) AS lo, max(x) AS hi FROM slots GROUP BY i)
SELECT source, line_no, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS scaled
FROM slots JOIN st USING (i) GROUP BY source, line_no
"""


def scale_max_abs_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each slot divided by its largest absolute value over all rows."""
    return fe.scale_max_abs(svm_vectors(spark, root), KEYS, "features")


SCALE_MAX_ABS_VECTORS_SQL = PARSED_SVM_SQL + _SLOTS_SQL + """
, st AS (SELECT i, max(abs(x)) AS m FROM slots GROUP BY i)
SELECT source, line_no, list(CASE WHEN m = 0 THEN 0.0 ELSE x / m END ORDER BY i) AS scaled
FROM slots JOIN st USING (i) GROUP BY source, line_no
"""


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector divided by its 1-norm and by its infinity-norm."""
    v = svm_vectors(spark, root)
    l1 = fe.normalize(v, [*KEYS, "features"], "features", 1.0, "l1")
    return fe.normalize(l1, [*KEYS, "l1"], "features", float("inf"), "linf")


NORMALIZE_VECTORS_SQL = PARSED_SVM_SQL + """
SELECT source, line_no,
  CASE WHEN list_sum(list_transform(f, lambda x: abs(x))) = 0 THEN f
       ELSE list_transform(f, lambda x: x / list_sum(list_transform(f, lambda y: abs(y)))) END AS l1,
  CASE WHEN list_max(list_transform(f, lambda x: abs(x))) = 0 THEN f
       ELSE list_transform(f, lambda x: x / list_max(list_transform(f, lambda y: abs(y)))) END AS linf
FROM vec
"""

DEFAULT_WEIGHTS = [0.0, 1.0, 2.0] * 4


def multiply_vectors_elementwise(spark: SparkSession, root: str, weights=None) -> DataFrame:
    """Each vector multiplied slot by slot with a constant weight vector."""
    w = Vectors.dense(weights or DEFAULT_WEIGHTS)
    v = fe.with_vector(svm_vectors(spark, root), "features")
    stage = ElementwiseProduct(scalingVec=w, inputCol="_vec", outputCol="_out")
    return stage.transform(v).select(*KEYS, vector_to_array("_out").alias("product"))


MULTIPLY_VECTORS_ELEMENTWISE_SQL = PARSED_SVM_SQL + """
SELECT source, line_no, list_transform(range(1, 13), lambda i: f[i] * ((i - 1) % 3)::DOUBLE) AS product FROM vec
"""


def expand_polynomial_vectors(spark: SparkSession, root: str, degree: int = 3) -> DataFrame:
    """The first two slots expanded into all monomials up to ``degree`` (no constant)."""
    v = svm_vectors(spark, root).withColumn("xy", F.slice("features", 1, 2))
    return fe.polynomial(v, KEYS, "xy", degree)


EXPAND_POLYNOMIAL_VECTORS_SQL = PARSED_SVM_SQL + """
SELECT source, line_no, [f[1], f[1]^2, f[1]^3, f[2], f[1]*f[2], f[1]^2*f[2], f[2]^2, f[1]*f[2]^2, f[2]^3] AS expanded
FROM vec
"""


def dct_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Orthonormal DCT-II of each vector."""
    return fe.dct(svm_vectors(spark, root), KEYS, "features")


DCT_VECTORS_SQL = PARSED_SVM_SQL + """
SELECT source, line_no,
  list_transform(range(0, 12), lambda k:
    (CASE WHEN k = 0 THEN sqrt(1.0 / 12) ELSE sqrt(2.0 / 12) END) *
    list_sum(list_transform(range(0, 12), lambda n: f[n + 1] * cos(pi() / 12 * (n + 0.5) * k)))) AS dct
FROM vec
"""


def pca_vectors(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each vector projected (not centred) on the top-k principal components."""
    return fe.pca(svm_vectors(spark, root), KEYS, "features", k)


def enforce_vector_size(spark: SparkSession, root: str, size: int = 64) -> DataFrame:
    """Embeddings of exactly ``size`` entries (as doubles); other sizes and nulls dropped."""
    e = read_table(spark, root, "embeddings").withColumn(
        "_vec", array_to_vector(F.col("embedding").cast("array<double>")))
    hinted = VectorSizeHint(inputCol="_vec", size=size, handleInvalid="skip").transform(
        e.where(F.col("embedding").isNotNull()))
    return hinted.select("vec_id", vector_to_array("_vec").alias("embedding"), "label")


ENFORCE_VECTOR_SIZE_SQL = """
SELECT vec_id, embedding::DOUBLE[] AS embedding, label FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) = 64
"""


def kmeans_vectors(spark: SparkSession, root: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Each vector's cluster and centre under k-means run to a fixed point."""
    v = fe.with_vector(svm_vectors(spark, root), "features").cache()
    model = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="cluster",
                   maxIter=500, tol=0.0).fit(v)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    out = model.transform(v).select(*KEYS, F.col("cluster").cast("int"))
    return out.join(F.broadcast(centres), "cluster").select(*KEYS, "cluster", "centre")


def silhouette_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the vectors grouped by label (squared Euclidean distance)."""
    v = fe.with_vector(svm_vectors(spark, root), "features")
    score = ClusteringEvaluator(featuresCol="_vec", predictionCol="label",
                                distanceMeasure="squaredEuclidean").evaluate(v)
    return spark.createDataFrame([(float(score),)], "silhouette double")


SILHOUETTE_BY_LABEL_SQL = PARSED_SVM_SQL + """
, pts AS (SELECT row_number() OVER () AS rid, label, f FROM vec),
pair_dist AS (SELECT a.rid, a.label AS la, b.label AS lb,
             list_sum(list_transform(range(1, 13), lambda i: (a.f[i] - b.f[i]) ^ 2)) AS d2
      FROM pts a JOIN pts b ON a.rid <> b.rid),
per AS (SELECT rid, la, lb, avg(d2) AS m FROM pair_dist GROUP BY ALL),
sizes AS (SELECT label, count(*) AS n FROM pts GROUP BY label),
s AS (SELECT p.rid, p.label,
        (SELECT m FROM per WHERE per.rid = p.rid AND per.lb = p.label) AS a,
        (SELECT min(m) FROM per WHERE per.rid = p.rid AND per.lb <> p.label) AS b
      FROM pts p)
SELECT avg(CASE WHEN n = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM s JOIN sizes USING (label)
"""


def fit_logistic_svm(spark: SparkSession, root: str, reg: float = 0.8, elastic_net: float = 0.3,
                     max_iter: int = 10) -> DataFrame:
    """Binary logistic regression with an elastic-net penalty on standardised features:
    intercept, coefficients on the original scale, and the final objective."""
    v = fe.with_vector(svm_vectors(spark, root), "features").withColumn(
        "y", (F.col("label") != 0).cast("double"))
    lr = LogisticRegression(featuresCol="_vec", labelCol="y", maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, standardization=True, fitIntercept=True)
    model = lr.fit(v)
    objective = float(model.summary.objectiveHistory[-1])
    return spark.createDataFrame(
        [(float(model.intercept), [float(c) for c in model.coefficients], objective)],
        "intercept double, coefficients array<double>, objective double")


def fit_multinomial_svm(spark: SparkSession, root: str) -> DataFrame:
    """Multi-class logistic regression trained on rows with line_no % 5 != 0; every row
    predicted."""
    v = fe.with_vector(svm_vectors(spark, root), "features").withColumn(
        "held_out", F.col("line_no") % 5 == 0)
    lr = LogisticRegression(featuresCol="_vec", labelCol="label", family="multinomial", maxIter=100)
    model = lr.fit(v.where(~F.col("held_out")))
    return model.transform(v).select(*KEYS, "label", "prediction", "held_out")
