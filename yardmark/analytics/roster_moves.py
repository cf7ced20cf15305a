"""Adds, drops and transfers, derived by diffing consecutive league snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.leagues import LEAGUE_KEY, league_snapshots
from yardmark.feeds.player_ids import resolve_player_ids
from yardmark.functions import documents
from yardmark.functions.values import all_not_null
from yardmark.operators.sequences import Timeline, first_and_last

_OWNERSHIP_KEY = [*LEAGUE_KEY, "source_id"]
_MOVE_SCHEMA = "struct<moved_at timestamp_ntz, move_type string, from_team_no int, to_team_no int, held_since timestamp_ntz>"


def league_roster_moves(messages: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per player ownership change between consecutive snapshots of a league.

    Snapshots are ordered by event time, even if they arrive late. For drops and transfers, ``held_since`` is
    when the previous owner acquired the player. Players are processed only in snapshots that list them,
    so the cost scales with roster entries rather than players times snapshots.
    """
    ownership, timeline = Timeline.over(
        _get_snapshot_owners(messages), _OWNERSHIP_KEY, ["sent_at"]
    )
    with_adjacent = timeline.with_next(
        timeline.with_previous(ownership, "hold", "earlier"), "hold", "later"
    )
    changes = with_adjacent.withColumns(
        {
            "team_before": F.expr(
                "IF(earlier.sent_at = previous_at, earlier.team_no, NULL)"
            ),
            "team_after": F.expr("IF(later.sent_at = next_at, later.team_no, NULL)"),
        }
    ).withColumn("began_at", F.expr("IF(team_before <=> team_no, NULL, sent_at)"))
    add_move = F.expr("struct(sent_at, 'add', NULL, team_no, NULL)").cast(_MOVE_SCHEMA)
    move_type_sql = "IF(team_after IS NULL, 'drop', 'transfer')"
    held_since_sql = "coalesce(began_at, began_before)"
    outgoing_move = F.expr(
        f"struct(next_at, {move_type_sql}, team_no, team_after, {held_since_sql})"
    ).cast(_MOVE_SCHEMA)
    candidates = F.array(
        F.when(F.expr("team_before IS NULL AND previous_at IS NOT NULL"), add_move),
        F.when(
            F.expr("NOT team_after <=> team_no AND next_at IS NOT NULL"), outgoing_move
        ),
    )
    with_start_times = timeline.with_previous(changes, "began_at", "began_before")
    moves = resolve_player_ids(
        with_start_times.select(*_OWNERSHIP_KEY, F.inline(F.array_compact(candidates))),
        players,
        "left",
    )
    return moves.select(
        *_OWNERSHIP_KEY,
        "moved_at",
        "player_id",
        "move_type",
        "from_team_no",
        "to_team_no",
        "held_since",
    )


def _get_snapshot_owners(messages: DataFrame) -> DataFrame:
    """Return the lowest team number listing each player per snapshot, with the previous and next snapshot times."""
    snapshot_keys = [*LEAGUE_KEY, "sent_at"]
    parsed = league_snapshots(messages).withColumn(
        "teams", documents.get_field("data", "teams", "array<variant>")
    )
    deduplicated = first_and_last(
        parsed.filter(all_not_null("sent_at", "teams")),
        snapshot_keys,
        ["message_id"],
        last=["teams"],
    )
    snapshots, timeline = Timeline.over(deduplicated, LEAGUE_KEY, ["sent_at"])
    snapshot_times = timeline.with_previous(
        snapshots.select(snapshot_keys), "sent_at", "previous_at"
    )
    return (
        snapshots.select(*snapshot_keys, F.explode("teams").alias("team"))
        .select(
            *snapshot_keys,
            *documents.get_fields(
                "team", {"team_no": "int", "roster": "array<variant>"}
            ),
        )
        .select(*snapshot_keys, "team_no", F.explode("roster").alias("entry"))
        .withColumn("source_id", documents.get_field("entry", "player_id", "string"))
        .filter(all_not_null("source_id", "team_no"))
        .groupBy(*snapshot_keys, "source_id")
        .agg(F.min("team_no").alias("team_no"))
        .join(timeline.with_next(snapshot_times, "sent_at", "next_at"), snapshot_keys)
        .withColumn("hold", F.struct("sent_at", "team_no"))
    )
