"""Streaming collector that writes incoming provider responses to their topics and the raw zone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.messages import decode_envelopes
from yardmark.feeds.responses import (
    encode_envelopes,
    latest_raw_objects,
    topic_of_response,
)
from yardmark.functions import documents
from yardmark.schemas import Table
from yardmark.session import checkpoint, run_concurrently
from yardmark.sources.raw_zone import OBJECT_INDEX, RawZone
from yardmark.sources.store import StagedChange, TableStore
from yardmark.sources.topics import MessageTransport
from yardmark.streaming.runner import Consumer

SKIPPED_RESPONSES = Table(
    "skipped_responses",
    {
        "response_id": "bigint",
        "source": "string",
        "type": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)

_CONSUMER_NAME = "collector"


def build_collector(transport: MessageTransport) -> Consumer:
    """Build a response consumer backed by the raw zone store, which also retains unpublishable responses.

    Each batch is published before it is committed, with an idempotency key that is stable across retries.
    Delivery is therefore exactly-once for file-based topics and at-least-once for Kafka.
    """

    def process_batch(store: TableStore, responses: DataFrame) -> list[StagedChange]:
        idempotency_key = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{store.root}#{store.progress(_CONSUMER_NAME)}"
        ).hex
        envelopes = checkpoint(encode_envelopes(responses))
        skipped = responses.join(
            envelopes.selectExpr("message_id AS response_id"),
            "response_id",
            "left_anti",
        )
        tasks = [
            lambda: transport.publish(envelopes, idempotency_key),
            lambda: RawZone(store).stage_landing(latest_raw_objects(responses)),
            lambda: store.stage(SKIPPED_RESPONSES, skipped),
        ]
        return run_concurrently(store.spark, tasks)[1:]

    return Consumer(
        _CONSUMER_NAME, None, (OBJECT_INDEX, SKIPPED_RESPONSES), process_batch, raw=True
    )


def build_collection_report(published: DataFrame, skipped: DataFrame) -> DataFrame:
    """Summarize ``published`` messages and ``skipped`` responses by source, type, fetch date and topic."""
    sent = decode_envelopes(published).withColumns(
        {"fetch_date": F.to_date("sent_at"), "size": documents.size("data")}
    )
    unsent = skipped.select(
        "source",
        "type",
        F.to_date("fetched_at").alias("fetch_date"),
        topic_of_response(),
    )
    return (
        sent.unionByName(unsent, allowMissingColumns=True)
        .groupBy(*unsent.columns)
        .agg(
            F.count("sent_at").alias("published_count"),
            F.count_if(F.isnull("sent_at")).alias("skipped_count"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("record_count"),
            F.max("sent_at").alias("last_timestamp"),
        )
    )
