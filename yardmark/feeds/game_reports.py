"""Build the game feed from providers' schedule and result files and from live game events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.feeds.messages import decode_envelopes, is_kind
from yardmark.functions import documents
from yardmark.operators.ranking import number_rows
from yardmark.schemas import UNIFIED_GAMES
from yardmark.vocabulary import GAME_EVENTS_TOPIC

GAME_KEY = ("season", "week", "home_team_id", "away_team_id")

# A live game id encodes the season, week, away team and home team, e.g. 2023w07-AAA-BBB.
LIVE_GAME_ID_PATTERN = r"^(\d{4})w(\d\d)-([^-]+)-([^-]+)\z"

# Each game field's data type, followed by its JSON path in nfl files and in pfr files.
FILE_SOURCES = ("nfl", "pfr")
LINE_FIELDS = {
    "season": ("int", "season", "season"),
    "week": ("int", "week", "week"),
    "game_date": ("string", "date", "date"),
    "home_team_id": ("string", "home", "home.team"),
    "away_team_id": ("string", "away", "away.team"),
    "home_score": ("int", "home_score", "home.score"),
    "away_score": ("int", "away_score", "away.score"),
    "stadium": ("string", "stadium", "venue.stadium"),
    "weather": ("string", "weather", "venue.weather"),
}


def game_reports(
    files: DataFrame, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union all game reports, with the lineage columns ``origin``, ``origin_id``, ``arrived_at`` and ``place``.

    Invalid reports get a rejection ``reason`` and keep their raw ``text``: malformed lines, files from unsupported
    sources, reports missing a season, a week or either team, and game logs, which identify only the opponent.
    """
    reports = _parse_file_lines(files).unionByName(
        _parse_live_events(messages).distinct(), allowMissingColumns=True
    )
    is_complete = "season IS NOT NULL AND week IS NOT NULL AND home_team_id <> '' AND away_team_id <> ''"
    return (
        reports.unionByName(_parse_game_log_lines(responses), allowMissingColumns=True)
        .withColumn(
            "reason", F.expr(f"coalesce(reason, IF({is_complete}, NULL, 'incomplete'))")
        )
        .withColumn("text", F.expr("IF(reason IS NULL, NULL, text)"))
    )


def unify_games(reports: DataFrame) -> DataFrame:
    """Merge valid ``game_reports`` into one row per game, in the schema the games load expects.

    Files take precedence over live events, then later reports over earlier ones. Date, stadium and weather each
    take their last non-null value, and both scores come from the last report that has both.
    """
    precedence = F.struct(F.col("origin") == "file", "arrived_at", "origin_id", "place")

    def last_non_null(name: str, *required_cols: str) -> Column:
        is_populated = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in (name, *required_cols))
        )
        return F.max_by(name, F.when(is_populated, precedence)).alias(name)

    scores = last_non_null("home_score", "away_score"), last_non_null(
        "away_score", "home_score"
    )
    valid_reports = reports.filter("reason IS NULL")
    games = valid_reports.groupBy(*GAME_KEY).agg(
        *map(last_non_null, ("game_date", "stadium", "weather")), *scores
    )
    return UNIFIED_GAMES.conform(number_rows(games, GAME_KEY, "seq"))


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the invalid ``game_reports`` with their raw text and rejection reason."""
    return reports.filter("reason IS NOT NULL").select(
        "origin", "origin_id", "arrived_at", "place", "reason", "text"
    )


def _parse_file_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", F.posexplode(F.split("content", r"\r?\n")).alias("place", "text")
    ).drop("content")
    parsed = documents.with_parsed_json(
        lines.filter(F.col("text").rlike(r"\S")), "text", "game"
    )
    source = F.col("source")

    def extract_field(data_type: str, *paths: str) -> Column:
        source_paths = zip(FILE_SOURCES, paths)
        return F.coalesce(
            *(
                F.when(source == name, documents.get_field("game", path, data_type))
                for name, path in source_paths
            )
        )

    reason = F.when(~source.isin(*FILE_SOURCES), "other_source").when(
        ~documents.is_object("game"), "damaged_line"
    )
    date = F.col("game_date")
    return parsed.select(
        *_origin_columns("file", "file_id", "landed_at"),
        "place",
        "text",
        reason.alias("reason"),
        *(
            extract_field(*field_spec).alias(name)
            for name, field_spec in LINE_FIELDS.items()
        ),
    ).withColumn(
        "game_date", F.when(date.rlike(r"^\d{4}-\d\d-\d\d\z"), date.try_cast("date"))
    )


def _parse_live_events(messages: DataFrame) -> DataFrame:
    """Extract game dates from kickoff events and scores from final events. Other events are transient and ignored."""
    events = decode_envelopes(messages.filter(F.col("topic") == GAME_EVENTS_TOPIC))
    season, week, away, home = (
        F.regexp_extract("game_id", LIVE_GAME_ID_PATTERN, group_index)
        for group_index in range(1, 5)
    )
    is_final = F.col("event_type") == "final"
    return events.filter("event_type IN ('kickoff', 'final')").select(
        *_origin_columns("event", "message_id", "received_at"),
        F.col("payload").alias("text"),
        season.try_cast("int").alias("season"),
        week.try_cast("int").alias("week"),
        home.alias("home_team_id"),
        away.alias("away_team_id"),
        F.when(~is_final, F.col("sent_at").cast("date")).alias("game_date"),
        *(
            F.when(is_final, documents.get_field("data", name, "int")).alias(name)
            for name in ("home_score", "away_score")
        ),
    )


def _parse_game_log_lines(responses: DataFrame) -> DataFrame:
    lines = F.posexplode(
        documents.parse_single_json_value("body", "array<string>")[0]
    ).alias("place", "text")
    game_logs = responses.filter(is_kind("pfr", "gamelog"))
    return game_logs.select(
        *_origin_columns("game_log", "response_id", "fetched_at"),
        lines,
        F.lit("one_club").alias("reason"),
    )


def _origin_columns(origin: str, id_col: str, timestamp_col: str) -> list[Column]:
    return [
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
        F.col(timestamp_col).alias("arrived_at"),
    ]
