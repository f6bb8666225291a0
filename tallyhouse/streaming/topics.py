"""Streams of JSON records. Each record is read from and written to a ``payload`` column."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.streaming.run import StreamRun

# A message ID packs the Kafka partition into its low bits and the offset into the high bits.
PARTITION_BITS = 16
# Approximate size of a message in a compressed file. The connector limits batches by message count.
STORED_BYTES_PER_MESSAGE = 32


@dataclass(frozen=True)
class FolderTopic:
    """A folder of JSON Lines files. A Spark reader sees each published record exactly once."""

    path: str

    def stream(self, spark: SparkSession, batch_bytes: int) -> DataFrame:
        """Stream records as they are published, starting from the earliest."""
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        lines = reader.text(self.path).select(
            "value", "_metadata.file_modification_time"
        )
        return lines.toDF("payload", "received_at")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.text(self.path).toDF("payload")

    def publish(self, run: StreamRun, job: str, records: DataFrame) -> StreamingQuery:
        """Start or resume writing ``records`` to the folder."""
        writer = records.select("payload").writeStream.format("text")
        return run.start_to_folder(job, writer, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Setting ``username`` enables SASL authentication over TLS. ``options`` go to the connector.

    Delivery is at-least-once: the connector may republish a batch after a failure. Records are
    keyed by their source ``message_id`` so that consumers can deduplicate them.
    """

    servers: str
    topic: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        """Return the connector options for reads and writes. They contain the password."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            user = json.dumps(self.username, ensure_ascii=False)
            password = json.dumps(self.password, ensure_ascii=False)
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required"
                    f" username={user} password={password};"
                ),
            }
        return options | dict(self.options)

    def stream(self, spark: SparkSession, batch_bytes: int) -> DataFrame:
        """Stream new messages. A job without a checkpoint starts at the latest offset."""
        rate_limit = {
            "maxOffsetsPerTrigger": 1 + batch_bytes // STORED_BYTES_PER_MESSAGE
        }
        reader = spark.readStream.format("kafka").options(
            **rate_limit | self.connection_options()
        )
        return as_messages(reader.option("subscribe", self.topic).load())

    def publish(self, run: StreamRun, job: str, records: DataFrame) -> StreamingQuery:
        """Start or resume publishing ``records`` to the topic."""
        keyed_df = records.select(F.col("message_id").cast("string"), "payload").toDF(
            "key", "value"
        )
        writer = keyed_df.writeStream.format("kafka").options(
            **self.connection_options()
        )
        return run.start(job, writer.option("topic", self.topic))


def as_messages(kafka_records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the ``traffic_messages`` schema.

    Also keeps the ``key`` column, which is the same for a record and its duplicates.
    """
    return kafka_records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
        "key",
    )


type Topic = FolderTopic | KafkaTopic
