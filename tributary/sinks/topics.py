"""Writing (key, value) records to a live topic with Spark's Kafka sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_sink_options(bootstrap_servers: str, topic: str | None = None, headers: bool = False) -> dict[str, str]:
    """Options of the sink. Without ``topic``, every record needs a ``topic`` column.

    Records are sent by an idempotent producer and count once all replicas have them."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers must name at least one server")
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all", "kafka.enable.idempotence": "true",
               "includeHeaders": str(headers).lower()}
    return options | ({"topic": topic} if topic else {})


def publish(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Send a batch of records. Needs the spark-sql-kafka package on the classpath."""
    options = kafka_sink_options(bootstrap_servers, topic, "headers" in records.columns)
    records.write.format("kafka").options(**options).save()
