"""Message-broker source and sink for camera frames.

On a deployment the frame messages arrive on a broker topic keyed by camera
id. These helpers need the Spark Kafka connector on the classpath; the file
stream in ``roadlens.streaming.common`` reads the same message schema from
Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def frame_topic_stream(spark: SparkSession, servers: str, topic: str = "traffic-stream",
                       max_offsets_per_trigger: int | None = None,
                       starting_offsets: str = "latest") -> DataFrame:
    """A stream of frame messages with the columns of the ``frame_messages`` table.

    ``max_offsets_per_trigger`` bounds each micro-batch (backpressure).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*MESSAGE_COLUMNS)


def publish_to_topic(messages: DataFrame, servers: str, topic: str = "traffic-stream") -> None:
    """Write messages (columns ``key`` and ``value``) to a topic, keyed by camera."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
