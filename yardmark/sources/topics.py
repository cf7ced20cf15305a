"""Kafka and file-based message transports. Both produce rows with the ``TOPIC_MESSAGES`` schema."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.schemas import PROVIDER_RESPONSES, TOPIC_MESSAGES
from yardmark.sources.files import HadoopDirectory, scan_parquet_prefix
from yardmark.vocabulary import (
    GAME_EVENTS_TOPIC,
    INJURIES_TOPIC,
    PROJECTIONS_TOPIC,
    STATS_TOPIC,
    TRANSACTIONS_TOPIC,
)

# Kafka topics. A topic's position is encoded in its message IDs, so add new topics at the end.
BROKER_TOPICS = (
    STATS_TOPIC,
    GAME_EVENTS_TOPIC,
    INJURIES_TOPIC,
    TRANSACTIONS_TOPIC,
    PROJECTIONS_TOPIC,
)

_OFFSET_BITS = 44
_PARTITION_BITS = 14


class StreamSource(Protocol):
    """A streaming source for consumers. If ``redelivers`` is true, it may emit exact duplicate rows."""

    redelivers: bool

    def subscribe(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        """Return a streaming DataFrame for the given topics, or for all topics if None."""


class MessageTransport(StreamSource, Protocol):
    """Delivers unkeyed JSON messages from publishers to consumers."""

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish each row's ``payload`` to its ``topic``. Retries may reuse the same ``idempotency_key``."""


@dataclass(frozen=True)
class FileTransport:
    """Stores topics as Parquet directories, for archives, backfills and deployments without a broker."""

    root: str
    redelivers = True

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish the messages atomically, unless a batch with this ``idempotency_key`` is already published."""
        if not (
            idempotency_key
            and HadoopDirectory(messages.sparkSession, self.root).exists(
                f"published-{idempotency_key}-0"
            )
        ):
            list(self.publish_in_parts(messages, F.lit(0), 1, idempotency_key))

    def publish_in_parts(
        self,
        messages: DataFrame,
        part_col: Column,
        num_parts: int,
        batch_name: str | None = None,
    ) -> Iterator[int]:
        """Stage all messages, then publish one part per iteration. ``part_col`` is the zero-based part index."""
        df = TOPIC_MESSAGES.conform(messages).withColumns(
            {"part": part_col, "destination": F.col("topic")}
        )
        return _publish_parts(
            df, ["part", "destination"], self.root, num_parts, batch_name
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return scan_parquet_prefix(spark, self.root, TOPIC_MESSAGES.ddl)

    def subscribe(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        topic_glob = "*" if topics is None else "{" + ",".join(topics) + "}"
        return spark.readStream.schema(TOPIC_MESSAGES.ddl).parquet(
            f"{self.root}/published-*/destination={topic_glob}",
            recursiveFileLookup=True,
        )


@dataclass(frozen=True)
class ResponseInbox:
    """A recursively scanned input directory into which fetchers move ``PROVIDER_RESPONSES`` Parquet files."""

    root: str
    redelivers = False

    def publish_in_parts(
        self, responses: DataFrame, part_col: Column, num_parts: int
    ) -> Iterator[int]:
        """Stage all responses, then publish one part per iteration. ``part_col`` is the zero-based part index."""
        return _publish_parts(
            responses.withColumn("part", part_col), ["part"], self.root, num_parts, None
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        return spark.readStream.schema(PROVIDER_RESPONSES.ddl).parquet(
            self.root, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTransport:
    """Kafka-backed transport. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    ``options`` are passed through to the connector, e.g. credentials or ``maxOffsetsPerTrigger``.
    """

    bootstrap_servers: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)
    redelivers = False

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection()
        ).save()

    def subscribe(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            subscribe=",".join(topics or BROKER_TOPICS),
            startingOffsets=self.starting_offsets,
            **self._connection(),
        )
        return from_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records with the UTF-8 encoded payload as the value."""
    return messages.select("topic", F.col("payload").cast("binary").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs pack topic, partition and offset, so they increase within a partition."""
    topic_number = F.array_position(F.lit(list(BROKER_TOPICS)), F.col("topic"))
    topic_partition_id = F.shiftleft(topic_number, _PARTITION_BITS) + F.col("partition")
    return records.select(
        (F.shiftleft(topic_partition_id, _OFFSET_BITS) + F.col("offset")).alias(
            "message_id"
        ),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _publish_parts(
    df: DataFrame,
    partition_by: list[str],
    root: str,
    num_parts: int,
    batch_name: str | None,
) -> Iterator[int]:
    directory = HadoopDirectory(df.sparkSession, root)
    attempt_id = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{directory.root}/_draft-{attempt_id}")
    for part in range(num_parts):
        if directory.exists(f"_draft-{attempt_id}/part={part}"):
            directory.rename(
                f"_draft-{attempt_id}/part={part}",
                f"published-{batch_name or attempt_id}-{part}",
            )
        yield part
