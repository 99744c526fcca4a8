import pytest
from pyspark.sql import functions as F
from tributary.operators.words import count_vectorize, tf_idf


@pytest.mark.parametrize("vectorize", [count_vectorize, tf_idf])
def test_a_common_term_is_not_gathered_in_one_task(spark, vectorize):
    docs = spark.range(12_000).select("id", F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id"))).alias("tokens"))
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in plain}
    for key, value in plain.items():
        spark.conf.set(key, value)
    try:
        got = vectorize(docs, "tokens", keys=["id"]).withColumn("task", F.spark_partition_id()).toPandas()
        common = got[got.term == "the"]
        assert len(got) == 24_000 and sorted(common.id) == list(range(12_000))
        assert got.term.nunique() == 12_001
        assert common.task.value_counts().max() < 6_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
