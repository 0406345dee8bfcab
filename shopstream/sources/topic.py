"""Reading the event topic: as a table, as a stream, from Kafka or from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.sources.tables import table_exists


def read_topic(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """The delivered messages as a batch table (``msg_partition, msg_offset, msg_ts, payload``).

    Decoding the payloads is the CPU-heavy step of every report, and a topic
    table of many files decodes in parallel as it is read.  For one that is
    stored as a few large row groups, ``tasks`` spreads the messages first,
    which costs a shuffle of their text.
    """
    df = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(path)
    return df.repartition(tasks) if tasks else df


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same messages as a stream over a folder of Parquet files, oldest files first.

    New files dropped into the folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A single file is read as a one-file pattern inside its folder.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    if not table_exists(spark, path):
        return False
    found = spark.read.format("binaryFile").load(path).inputFiles()
    return len(found) == 1 and found[0].rstrip("/").endswith(path.rstrip("/"))


def read_event_stream(spark: SparkSession, fmt: str = "kafka", **options: str) -> DataFrame:
    """Subscribe to the event topic from its first message, as topic message rows.

    ``fmt="kafka"`` needs ``bootstrap_servers`` (and optionally ``topic`` and
    other Kafka options); ``fmt="parquet"`` needs ``path``, a folder (or one
    file) of topic message tables.
    """
    if fmt == "kafka":
        servers = options.pop("bootstrap_servers")
        topic = options.pop("topic", "ecommerce_events")
        return read_kafka_stream(spark, servers, topic, **options)
    if fmt == "parquet":
        limit = options.pop("max_files_per_trigger", None)
        return read_topic_stream(spark, options.pop("path"), int(limit) if limit else None)
    raise ValueError(f"unsupported event stream format: {fmt}")


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "ecommerce_events",
                      max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to the event topic from the earliest offset.

    Returns the topic columns of :data:`shopstream.schemas.TOPIC_MESSAGES`.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_messages(reader.load())


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows as topic messages: partition, offset, broker time, UTF-8 text."""
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def write_message_files(encoded: DataFrame, path: str) -> None:
    """Write encoded messages (a ``value`` column) as UTF-8 text files, one message per line."""
    encoded.select("value").write.mode("append").option("lineSep", "\n").text(path)


def write_kafka(encoded: DataFrame, bootstrap_servers: str, topic: str = "ecommerce_events") -> None:
    """Publish encoded messages (a ``value`` column) to the event topic.

    Needs the Kafka connector on the classpath.
    """
    (encoded.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
