"""Message topics: Kafka through Spark's connector, or a folder of broker-shaped records.

The Kafka connector ships separately from Spark (``spark-sql-kafka``); when
it is not on the classpath, a folder topic keeps the same record shape
(``key``, ``value``, ``topic``, ``partition``, ``timestamp``) in Parquet, so
landed feeds can be replayed with ``readStream`` and published records can
be consumed by batch or streaming readers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.streaming.sinks import write_batch


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster."""

    servers: str
    topic: str


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files of broker-shaped records under ``path``."""

    path: str
    topic: str
    partitions: int = 8


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream; lost offsets do not fail the query.

    ``max_offsets_per_trigger`` bounds a micro-batch (back-pressure) and
    ``min_partitions`` splits large topic partitions over more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load()


def kafka_records(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """All records that a Kafka topic holds now."""
    return spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("subscribe", topic.topic).load()


def folder_source(spark: SparkSession, topic: FolderTopic, stream: bool = False) -> DataFrame:
    """Records of a folder topic, as a batch or as a stream of newly landed files."""
    schema = "key binary, value binary, topic string, partition int, timestamp timestamp"
    reader = (spark.readStream if stream else spark.read).schema(schema)
    return reader.parquet(topic.path)


def to_records(rows: DataFrame, key: str | Column | None = None) -> DataFrame:
    """Serialise rows as ``key`` (text, may be NULL) and ``value`` (a JSON object of all columns).

    Timestamps are written as ISO-8601 UTC text.  NULL columns are left out
    of the object.
    """
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"})
    return rows.select(k.cast("string").alias("key"), value.alias("value"))


def publish(records: DataFrame, target: KafkaTopic | FolderTopic, batch_id: int | None = None) -> None:
    """Publish ``key``/``value`` text records to a topic.

    A stream passes the ``batch_id`` of its micro-batch.  A batch that is run
    again then replaces its records in a folder topic; Kafka receives them again.
    """
    if isinstance(target, KafkaTopic):
        (
            records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", target.topic)
            .save()
        )
        return
    shaped = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(target.topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(target.partitions)).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
    )
    if batch_id is None:
        shaped.write.mode("append").parquet(target.path)
    else:
        write_batch(shaped, target.path, batch_id)


def decoded(records: DataFrame) -> DataFrame:
    """Broker records with ``key`` and ``value`` read back as text."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def kafka_publish(rows: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Serialise rows as JSON records keyed by ``key`` and publish them to a Kafka topic."""
    publish(to_records(rows, key), KafkaTopic(servers, topic))
