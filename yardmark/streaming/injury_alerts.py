"""Consumers that detect injury status changes and match in-game injuries to follow-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.injuries import polled_statuses
from yardmark.feeds.messages import ARRIVAL_ORDER, is_injury_poll
from yardmark.functions import documents
from yardmark.operators.joins import lookup
from yardmark.operators.sequences import Timeline, first_and_last
from yardmark.schemas import Table
from yardmark.session import checkpoint_with_summary, run_concurrently
from yardmark.sources.keyed_writes import stage_aggregate_merge
from yardmark.sources.store import StagedChange, TableStore
from yardmark.streaming.runner import Consumer
from yardmark.vocabulary import GAME_EVENTS_TOPIC, INJURIES_TOPIC

# Maximum time between an in-game injury and its follow-up report.
FOLLOW_UP_WINDOW = "INTERVAL 48 HOURS"

LAST_STATUSES = Table(
    "last_injury_statuses",
    {
        "source_id": "string",
        "received_at": "timestamp_ntz",
        "message_id": "bigint",
        "game_status": "string",
    },
    natural_key=("source_id",),
)

STATUS_CHANGES = Table(
    "injury_status_changes",
    {
        "source_id": "string",
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "old_status": "string",
        "new_status": "string",
    },
)

POLLED_REPORTS = Table(
    "polled_injury_reports",
    {
        "source_id": "string",
        "sent_at": "timestamp_ntz",
        "message_id": "bigint",
        "game_status": "string",
    },
    partition_by=("week",),
    derived={"week": "trunc(date(sent_at), 'WEEK')"},
    sort_by=("sent_at",),
)

INCIDENTS = Table(
    "in_game_injuries",
    {
        "message_id": "bigint",
        "game_id": "string",
        "source_id": "string",
        "injured_at": "timestamp_ntz",
        "follow_up": "struct<sent_at:timestamp_ntz, message_id:bigint, game_status:string>",
    },
    natural_key=("message_id",),
    partition_by=("week",),
    derived={"week": "trunc(date(injured_at), 'WEEK')"},
    sort_by=("injured_at",),
)


def read_follow_ups(store: TableStore) -> DataFrame:
    """Return each in-game injury with its follow-up report's time and status, or nulls if there is none yet."""
    return store.read(INCIDENTS.name).selectExpr(
        "message_id",
        "game_id",
        "source_id",
        "injured_at",
        "follow_up.sent_at AS reported_at",
        "follow_up.game_status",
    )


def _detect_status_changes(
    store: TableStore, envelopes: DataFrame
) -> list[StagedChange]:
    """Compare each report with the player's previous one in the batch, falling back to the last stored status."""
    status = F.struct("game_status")
    batch_statuses = LAST_STATUSES.conform(polled_statuses(envelopes))
    reports, timeline = Timeline.over(batch_statuses, ["source_id"], ARRIVAL_ORDER)
    with_previous_status = timeline.with_previous(
        reports.withColumn("status", status), "status", "before"
    )
    stored_statuses = store.read(LAST_STATUSES.name).select(
        "source_id", status.alias("saved")
    )
    status_changes = (
        lookup(with_previous_status, stored_statuses, "source_id", "left")
        .withColumn("before", F.coalesce("before", "saved"))
        .filter("before IS NOT NULL AND NOT before.game_status <=> game_status")
        .selectExpr(
            "*", "before.game_status AS old_status", "game_status AS new_status"
        )
    )
    return run_concurrently(
        store.spark,
        [
            lambda: store.stage(STATUS_CHANGES, status_changes),
            lambda: stage_aggregate_merge(
                store, LAST_STATUSES, reports, _get_latest_statuses
            ),
        ],
    )


def _get_latest_statuses(reports: DataFrame) -> DataFrame:
    return first_and_last(
        reports, ["source_id"], ARRIVAL_ORDER, last=[*ARRIVAL_ORDER, "game_status"]
    )


def _match_follow_ups(store: TableStore, envelopes: DataFrame) -> list[StagedChange]:
    """Match new incidents to follow-up reports, and rematch stored incidents that may now have an earlier one."""
    is_incident = (F.col("topic") == GAME_EVENTS_TOPIC) & (
        F.col("event_type") == "injury"
    )
    timestamped = envelopes.filter("sent_at IS NOT NULL").drop("payload")
    injury_messages, (min_sent_at, max_sent_at, start_partition) = (
        checkpoint_with_summary(
            timestamped.filter(is_incident | is_injury_poll()),
            "string(min(sent_at))",
            "string(max(sent_at))",
            f"concat('week=', trunc(date(min(sent_at) - {FOLLOW_UP_WINDOW}), 'WEEK'))",
        )
    )
    if min_sent_at is None:
        return []
    new_reports = POLLED_REPORTS.conform(polled_statuses(injury_messages))
    new_incidents = injury_messages.filter(is_incident).withColumns(
        {
            "source_id": documents.get_field("data", "player_id", "string"),
            "injured_at": F.col("sent_at"),
        }
    )
    # Only stored rows within the follow-up window of this batch's event-time range can match it.
    range_filter = f"BETWEEN TIMESTAMP_NTZ '{min_sent_at}' - {FOLLOW_UP_WINDOW} AND TIMESTAMP_NTZ '{max_sent_at}' + {FOLLOW_UP_WINDOW}"
    stored_incidents = _read_partitions_since(store, INCIDENTS, start_partition).filter(
        f"injured_at {range_filter}"
    )
    incidents = INCIDENTS.conform(new_incidents.filter("source_id IS NOT NULL")).union(
        stored_incidents
    )
    reports = new_reports.union(
        _read_partitions_since(store, POLLED_REPORTS, start_partition).filter(
            f"sent_at {range_filter}"
        )
    )
    return run_concurrently(
        store.spark,
        [
            lambda: store.stage(POLLED_REPORTS, new_reports),
            lambda: stage_aggregate_merge(
                store,
                INCIDENTS,
                _with_follow_up(incidents, reports),
                _get_earliest_follow_ups,
            ),
        ],
    )


def _read_partitions_since(
    store: TableStore, table: Table, start_partition: str
) -> DataFrame:
    return store.read(
        table.name,
        [
            name
            for name in store.version(table.name).partitions
            if name >= start_partition
        ],
    )


def _with_follow_up(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join incidents to the next report, unioning both into a per-player timeline to avoid join fan-out."""
    events = incidents.selectExpr(
        "*", "injured_at AS sent_at", "false AS is_report"
    ).unionByName(
        reports.selectExpr(
            "*",
            "true AS is_report",
            "struct(sent_at, message_id, game_status) AS report",
        ),
        allowMissingColumns=True,
    )
    events, timeline = Timeline.over(
        events, ["source_id"], ["sent_at", "is_report", "message_id"]
    )
    follow_up = F.expr(
        f"IF(next_report.sent_at <= injured_at + {FOLLOW_UP_WINDOW}, next_report, NULL)"
    )
    return (
        timeline.with_next(events, "report", "next_report")
        .filter("NOT is_report")
        .withColumn("follow_up", follow_up)
    )


def _get_earliest_follow_ups(incidents: DataFrame) -> DataFrame:
    grouped = incidents.groupBy("message_id", "game_id", "source_id", "injured_at")
    return grouped.agg(F.min("follow_up").alias("follow_up"))


STATUS_CHANGES_CONSUMER = Consumer(
    "injury_status_changes",
    (INJURIES_TOPIC,),
    (LAST_STATUSES, STATUS_CHANGES),
    _detect_status_changes,
)
FOLLOW_UPS_CONSUMER = Consumer(
    "injury_follow_ups",
    (GAME_EVENTS_TOPIC, INJURIES_TOPIC),
    (POLLED_REPORTS, INCIDENTS),
    _match_follow_ups,
)
