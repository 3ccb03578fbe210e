"""The message topic: record schema, batch archive reader and stream readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns a topic reader delivers for each record.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

COORDINATES = ["topic", "partition", "offset"]


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8; null when null or not valid UTF-8."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_records(records: DataFrame) -> DataFrame:
    """Keep coordinates and broker time; decode key and value to text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        utf8_text(F.col("key")).alias("message_key"),
        utf8_text(F.col("value")).alias("message"),
    )


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records stored as Parquet, read with the declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Topic records replayed from Parquet files as a stream (same schema as Kafka).

    One of the two limits can be set; a trigger always takes at least one file.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def kafka_stream_options(brokers: str, topic: str, group: str | None = None,
                         starting_offsets: str = "latest", min_partitions: int | None = None) -> dict[str, str]:
    """Options subscribing to one topic from the latest offsets on first start.

    Later starts resume from the query checkpoint, not from ``latest``.
    ``min_partitions`` splits busy topic partitions into more Spark tasks
    without a shuffle.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if group:
        opts["kafka.group.id"] = group
    return opts


def stream_topic_kafka(spark: SparkSession, brokers: str, topic: str, group: str | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_stream_options(brokers, topic, group)).load()
