"""Trade-message stream sources.

Every source yields the same columns as a message topic read by Spark:
``topic``, ``topic_partition``, ``topic_offset``, ``timestamp`` (broker append
time) and ``value`` (the message text).  In production that is a Kafka topic;
offline, a folder of Parquet files with those columns stands in for it, read
with the file stream source so the same streaming plans and checkpoints apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.session import prepare

MESSAGE_COLUMNS = schemas.TRADE_STREAM.fieldNames()


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest", **options: str
) -> DataFrame:
    """A Kafka topic as a message stream (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that Spark reads it from."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet message files as a stream.

    ``path`` is a folder of message files, or one file (then its folder is
    watched for files of that name).  Files are taken in arrival order, which
    is the order of the topic they were captured from.
    """
    reader = spark.readStream.schema(schemas.TRADE_STREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = path.rstrip("/")
    if folder.endswith(".parquet") and not _is_folder(spark, folder):
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def stream_messages(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The message stream: a streaming DataFrame as given, or the capture under a lake root."""
    if isinstance(source, DataFrame):
        return source
    path = source.rstrip("/")
    if not path.endswith(".parquet"):
        path = f"{path}/trade_stream.parquet"
    return file_stream(prepare(spark), path)
