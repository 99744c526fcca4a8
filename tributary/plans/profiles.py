"""Jobs over labelled user profiles: rule labels, counts and feature encodings.

``root`` is a folder holding ``user_profiles.parquet``. Rows that repeat an id are
exact copies, so every job first keeps one row per id (one shuffle on ``id``; later
joins and groupings on ``id`` reuse that partitioning). The ``*_SQL`` constants give
the same results in plain SQL over ``user_profiles``.
"""

from __future__ import annotations

from pyspark.ml.feature import (FeatureHasher, IndexToString, Interaction, SQLTransformer,
                                StringIndexer, VectorAssembler, VectorIndexer, Imputer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.attribute_index import add_to_index, matching_ids
from ..operators.features import (assemble, binarize, bucket_index, frequency_index,
                                  one_hot_drop_last, register_aggregates)
from ..session import checkpointed, run_folder
from ..tables import PROFILE_SCHEMA, read_table

DISTINCT_PROFILES_SQL = "WITH p AS (SELECT DISTINCT * FROM user_profiles)\n"


def distinct_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per profile id, in the declared profile schema. Rows repeating an id are
    exact copies, so a hash aggregation over the rows removes them."""
    df = read_table(spark, root, "user_profiles")
    return df.select([F.col(f.name).cast(f.dataType) for f in PROFILE_SCHEMA]).distinct()


def count_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct profiles per stored label."""
    return distinct_profiles(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("profiles"))


COUNT_BY_LABEL_SQL = DISTINCT_PROFILES_SQL + "SELECT label, count(*) AS profiles FROM p GROUP BY label"


def rule_label(age, declare):
    """0 when age > 30 and declare is exactly 'yes', otherwise 1 (nulls give 1)."""
    return F.when((age > 30) & (declare == "yes"), 0).otherwise(1).cast("int")


def label_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's rule label and whether the stored label agrees with it."""
    p = distinct_profiles(spark, root)
    return p.select("id", "age", "declare", "label",
                    rule_label(F.col("age"), F.col("declare")).alias("rule_label")) \
        .withColumn("agrees", F.col("label") == F.col("rule_label"))


LABEL_BY_RULE_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, age, declare, label, r AS rule_label, label = r AS agrees
FROM (SELECT *, CASE WHEN age > 30 AND declare = 'yes' THEN 0 ELSE 1 END::INTEGER AS r FROM p)
"""


def binarize_age(spark: SparkSession, root: str, threshold: float = 30) -> DataFrame:
    """1.0 for profiles older than ``threshold``, else 0.0; unknown age stays null."""
    p = distinct_profiles(spark, root)
    return p.select("id", "age", binarize("age", threshold).alias("age_flag"))


BINARIZE_AGE_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, age, CASE WHEN age IS NULL THEN NULL WHEN age > 30 THEN 1.0 ELSE 0.0 END::DOUBLE AS age_flag FROM p
"""

DEFAULT_AGE_SPLITS = [float("-inf"), 20.0, 30.0, 40.0, 50.0, float("inf")]


def bucketize_age(spark: SparkSession, root: str, splits=None) -> DataFrame:
    """Bucket index of each profile's age between split points."""
    p = distinct_profiles(spark, root)
    return p.select("id", "age", bucket_index("age", splits or DEFAULT_AGE_SPLITS).alias("bucket"))


BUCKETIZE_AGE_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, age, CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN 0 WHEN age < 30 THEN 1
                     WHEN age < 40 THEN 2 WHEN age < 50 THEN 3 ELSE 4 END::DOUBLE AS bucket FROM p
"""


def age_quantile_buckets(spark: SparkSession, root: str, buckets: int = 3,
                         relative_error: float = 0.001) -> DataFrame:
    """Buckets of similar size from approximate age quantiles (``QuantileDiscretizer``
    semantics). The split points are a scalar subquery, computed by a distributed
    quantile sketch."""
    p = distinct_profiles(spark, root)
    probs = [j / buckets for j in range(1, buckets)]
    accuracy = int(round(1 / relative_error))
    splits = p.select(F.percentile_approx("age", probs, accuracy)).scalar()
    age = F.col("age")
    expr = F.when(age.isNull(), F.lit(None).cast("double"))
    for j in range(buckets - 1):
        expr = expr.when(age < F.element_at(splits, j + 1), float(j))
    return p.select("id", "age", expr.otherwise(float(buckets - 1)).alias("bucket"))


def impute_profile_age(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages replaced by the mean of the known ages (``Imputer``)."""
    p = distinct_profiles(spark, root).withColumn("age_d", F.col("age").cast("double"))
    model = Imputer(strategy="mean", inputCols=["age_d"], outputCols=["age_filled"]).fit(p)
    return model.transform(p).select("id", "age_filled")


IMPUTE_PROFILE_AGE_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, coalesce(age::DOUBLE, (SELECT avg(age) FROM p)) AS age_filled FROM p
"""

ASSEMBLED_COLUMNS = ["age", "gender", "degree", "day_of_week", "day_of_month"]


def assemble_profile_vector(spark: SparkSession, root: str) -> DataFrame:
    """age, gender, degree, day_of_week, day_of_month as one vector (rows with a null left out)."""
    p = distinct_profiles(spark, root)
    return assemble(p, ASSEMBLED_COLUMNS).select("id", vector_to_array("features").alias("features"))


ASSEMBLE_PROFILE_VECTOR_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, [age, gender, degree, day_of_week, day_of_month]::DOUBLE[] AS features FROM p
WHERE age IS NOT NULL AND gender IS NOT NULL AND degree IS NOT NULL
  AND day_of_week IS NOT NULL AND day_of_month IS NOT NULL
"""


def interact_profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Products of degree with one of (age, gender) and one of (day_of_week, day_of_month)."""
    p = distinct_profiles(spark, root).dropna(subset=ASSEMBLED_COLUMNS)
    v1 = VectorAssembler(inputCols=["age", "gender"], outputCol="v_person")
    v2 = VectorAssembler(inputCols=["day_of_week", "day_of_month"], outputCol="v_day")
    staged = v2.transform(v1.transform(p)).withColumn("degree_d", F.col("degree").cast("double"))
    inter = Interaction(inputCols=["degree_d", "v_person", "v_day"], outputCol="products")
    return inter.transform(staged).select("id", vector_to_array("products").alias("products"))


INTERACT_PROFILE_FEATURES_SQL = DISTINCT_PROFILES_SQL + """
SELECT id, [degree * age * day_of_week, degree * age * day_of_month,
            degree * gender * day_of_week, degree * gender * day_of_month]::DOUBLE[] AS products
FROM p WHERE age IS NOT NULL AND gender IS NOT NULL AND degree IS NOT NULL
  AND day_of_week IS NOT NULL AND day_of_month IS NOT NULL
"""


def index_vector_slots(spark: SparkSession, root: str, max_categories: int = 10) -> DataFrame:
    """(day_of_week, degree, age) with few-valued slots re-indexed as categories."""
    p = distinct_profiles(spark, root)
    staged = assemble(p, ["day_of_week", "degree", "age"], out="vec")
    model = VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=max_categories).fit(staged)
    return model.transform(staged).select("id", vector_to_array("indexed").alias("indexed"))


def index_profile_names(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's name index: most frequent name 0, ties by name; null name gives null."""
    p = distinct_profiles(spark, root).select("id", "name")
    return frequency_index(p, "name", "name_index").select("id", "name", "name_index")


INDEX_PROFILE_NAMES_SQL = DISTINCT_PROFILES_SQL + """
, f AS (SELECT name, count(*) AS n FROM p WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT name, (row_number() OVER (ORDER BY n DESC, name) - 1)::DOUBLE AS name_index FROM f)
SELECT id, name, name_index FROM p LEFT JOIN r USING (name)
"""


def restore_name_from_index(spark: SparkSession, root: str) -> DataFrame:
    """Names restored from their indices with the labels the fitted indexer recorded in
    the indexed column's metadata."""
    p = distinct_profiles(spark, root).where(F.col("name").isNotNull()).select("id", "name")
    indexer = StringIndexer(inputCol="name", outputCol="name_index",
                            stringOrderType="frequencyDesc").fit(p)
    indexed = indexer.transform(p)
    restored = IndexToString(inputCol="name_index", outputCol="restored").transform(indexed)
    return restored.select("id", "name_index", "restored")


RESTORE_NAME_FROM_INDEX_SQL = DISTINCT_PROFILES_SQL + """
, f AS (SELECT name, count(*) AS n FROM p WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT name, (row_number() OVER (ORDER BY n DESC, name) - 1)::DOUBLE AS name_index FROM f)
SELECT id, name_index, name AS restored FROM p JOIN r USING (name)
"""


def one_hot_profile_categories(spark: SparkSession, root: str) -> DataFrame:
    """Degree and gender as one-hot arrays whose last category is all zeros."""
    p = distinct_profiles(spark, root)
    return p.select("id", one_hot_drop_last(p, "degree").alias("degree_vec"),
                    one_hot_drop_last(p, "gender").alias("gender_vec"))


ONE_HOT_PROFILE_CATEGORIES_SQL = DISTINCT_PROFILES_SQL + """
, m AS (SELECT max(degree) AS md, max(gender) AS mg FROM p)
SELECT id,
  CASE WHEN degree IS NULL THEN NULL ELSE list_transform(range(md), lambda i: CASE WHEN i = degree THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS degree_vec,
  CASE WHEN gender IS NULL THEN NULL ELSE list_transform(range(mg), lambda i: CASE WHEN i = gender THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS gender_vec
FROM p, m
"""


def hash_profile_features(spark: SparkSession, root: str, num_features: int = 12) -> DataFrame:
    """name, declare, gender and age hashed into one vector: strings add 1 at
    column=value, numbers add their value at the column's slot."""
    p = distinct_profiles(spark, root)
    hasher = FeatureHasher(inputCols=["name", "declare", "gender", "age"], outputCol="hashed",
                           numFeatures=num_features)
    return hasher.transform(p).select("id", vector_to_array("hashed").alias("features"))


PROFILE_SQL_STATEMENT = ("SELECT *, age + degree AS age_plus_degree, age * degree AS age_times_degree "
                         "FROM __THIS__")


def profile_sql_features(spark: SparkSession, root: str) -> DataFrame:
    """A fixed SQL statement applied as a transformation stage to every profile row."""
    p = read_table(spark, root, "user_profiles").select("id", "age", "degree")
    return SQLTransformer(statement=PROFILE_SQL_STATEMENT).transform(p)


PROFILE_SQL_FEATURES_SQL = """
SELECT id, age, degree, age + degree AS age_plus_degree, age * degree AS age_times_degree FROM user_profiles
"""


def mean_age_by_degree(spark: SparkSession, root: str, mean_name: str = "long_mean",
                       count_name: str = "long_count") -> DataFrame:
    """Mean age per degree with the registered whole-number mean aggregate.

    The registered aggregate runs once per (degree, input partition), so no group is
    larger than one partition; the parts are then merged by their counts. A degree
    with no known age gives NaN.
    """
    register_aggregates(spark, mean_name, count_name)
    distinct_profiles(spark, root).select("degree", "age").createOrReplaceTempView("_profile_ages")
    return spark.sql(f"""
        SELECT degree,
               CASE WHEN sum(n) = 0 THEN CAST('NaN' AS DOUBLE)
                    ELSE sum(IF(n = 0, 0D, m * n)) / sum(n) END AS mean_age
        FROM (SELECT degree, part, {mean_name}(age) AS m, {count_name}(age) AS n
              FROM (SELECT degree, age, spark_partition_id() AS part FROM _profile_ages)
              GROUP BY degree, part)
        GROUP BY degree""")


MEAN_AGE_BY_DEGREE_SQL = DISTINCT_PROFILES_SQL + """
SELECT degree, coalesce(avg(age), 'NaN'::DOUBLE) AS mean_age FROM p GROUP BY degree
"""


def join_profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Text, category and number feature tables joined back on id, one row per profile.

    The profiles are read and deduplicated once and written to the checkpoint folder;
    the three tables are narrow projections of that copy, so only they are shuffled
    for the joins. All three have a row for every profile, so none is ever sent whole to
    all tasks, however small its files are."""
    p = (distinct_profiles(spark, root).where(F.col("id").isNotNull())
         .select("id", "declare", "gender", "degree", "age"))
    p = checkpointed(p)
    text = p.select("id", "declare")
    category = p.select("id", "gender", "degree")
    number = p.select("id", "age")
    return (text.join(category.hint("merge"), "id").join(number.hint("merge"), "id")
            .select("id", "declare", "gender", "degree", "age"))


JOIN_PROFILE_FEATURES_SQL = DISTINCT_PROFILES_SQL + "SELECT id, declare, gender, degree, age FROM p WHERE id IS NOT NULL"

DEFAULT_LOOKUP = [("age", "35"), ("degree", "2"), ("gender", "1")]
LOOKUP_COLUMNS = ["id", "label", "name", "age", "gender", "degree", "declare", "day_of_week", "day_of_month"]


def lookup_by_attributes(profiles: DataFrame, index: DataFrame, conditions) -> DataFrame:
    """Profiles meeting every (column, value-as-text) condition, found through the index."""
    if unknown := {column for column, _ in conditions} - set(profiles.columns):
        raise ValueError(f"no such profile columns: {sorted(unknown)}")
    return profiles.join(matching_ids(index, conditions), "id", "left_semi")


def profile_attribute_lookup(spark: SparkSession, root: str, conditions=None) -> DataFrame:
    """Profiles matching equality conditions on several attributes, answered through a
    stored bitmap index from (column, value) to ids."""
    p = distinct_profiles(spark, root)
    index = add_to_index(p, run_folder(spark, "attribute-index"), LOOKUP_COLUMNS)
    return lookup_by_attributes(p, index, conditions or DEFAULT_LOOKUP)


PROFILE_ATTRIBUTE_LOOKUP_SQL = DISTINCT_PROFILES_SQL + """
SELECT * FROM p WHERE age::VARCHAR = '35' AND degree::VARCHAR = '2' AND gender::VARCHAR = '1'
"""


def profile_json() -> Column:
    """The profile columns of a row as a JSON object (null fields left out)."""
    return F.to_json(F.struct(F.col("id"), F.col("label"), F.col("name"), F.col("age"), F.col("degree"),
                              F.col("gender"), F.col("declare"), F.col("day_of_week").alias("dayOfWeek"),
                              F.col("day_of_month").alias("dayOfMonth")))


def encode_profiles(profiles: DataFrame) -> DataFrame:
    """Topic records keyed by id: key = id as text, value = the profile as JSON."""
    return profiles.select(F.col("id").cast("string").alias("key"), profile_json().alias("value"))


def encode_profiles_as_records(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct profile as a (key, JSON value) topic record."""
    return encode_profiles(distinct_profiles(spark, root))


def profiles_json_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The distinct profiles written as JSON lines and read back with the declared
    schema (no inference pass), unchanged."""
    from ..sinks.files import write_json
    from ..sources.files import read_json
    target = path or run_folder(spark, "profiles-json")
    write_json(distinct_profiles(spark, root), target)
    return read_json(spark, target, PROFILE_SCHEMA)


PROFILES_JSON_ROUND_TRIP_SQL = DISTINCT_PROFILES_SQL + "SELECT * FROM p"
