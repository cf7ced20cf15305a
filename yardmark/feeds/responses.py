"""Extract payloads from provider responses and route them to topics and raw-zone paths."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.functions import documents
from yardmark.vocabulary import INJURIES_TOPIC, STATS_TOPIC, TRANSACTIONS_TOPIC


@dataclass(frozen=True)
class ResponseKind:
    """Parsing and routing configuration for one kind of response.

    A ``type`` of None matches any other type from the source. ``object_name`` is a template rendered from
    the request parameters. ``extras`` maps additional envelope fields to their source columns.
    If ``wrapped`` is set, the payload is an array nested in a body field named after the type.
    """

    source: str
    type: str | None
    topic: str
    object_name: str
    extras: Mapping[str, str] = field(default_factory=dict)
    wrapped: bool = False


# Ingested response kinds, with their topics, raw-zone object names and envelope fields.
RESPONSE_KINDS = (
    ResponseKind(
        "espn",
        "players",
        STATS_TOPIC,
        "players/{year}/batch_{page_offset}_{page_limit}.json",
        {"offset": "page_offset", "limit": "page_limit", "count": "record_count"},
        wrapped=True,
    ),
    ResponseKind(
        "espn",
        "teams",
        TRANSACTIONS_TOPIC,
        "league/{league_id}/{year}/teams.json",
        wrapped=True,
    ),
    ResponseKind(
        "espn", "league_info", TRANSACTIONS_TOPIC, "league/{league_id}/{year}/info.json"
    ),
    ResponseKind(
        "nfl",
        "player_stats",
        STATS_TOPIC,
        "stats/{season}/{period}.json",
        {"season": "season", "week": "week"},
    ),
    ResponseKind(
        "yahoo",
        "league_data",
        TRANSACTIONS_TOPIC,
        "league/{league_key}/info.json",
        {"league_key": "league_key"},
    ),
    ResponseKind("sleeper", "players", STATS_TOPIC, "players/all_players.json"),
    ResponseKind(
        "sleeper",
        "league",
        TRANSACTIONS_TOPIC,
        "leagues/{league_id}/info.json",
        {"league_id": "league_id"},
    ),
    ResponseKind("sleeper", "injuries", INJURIES_TOPIC, "injuries/latest.json"),
    ResponseKind(
        "pfr",
        "gamelog",
        STATS_TOPIC,
        "players/{player_id}/gamelog_{season}.json",
        {"player_id": "player_id", "season": "season"},
    ),
    ResponseKind(
        "pfr", None, STATS_TOPIC, "stats/{season}/{type}.json", {"season": "season"}
    ),
)


def extract_payloads(responses: DataFrame) -> DataFrame:
    """Return valid responses with their parameters as columns and their ``data`` as single-line JSON.

    Unknown kinds, invalid JSON and bodies that do not match their kind's wrapper structure are dropped.
    """
    classified = responses.select(
        "response_id",
        "source",
        "type",
        "fetched_at",
        "params.*",
        "body",
        _kind_index().alias("kind"),
    )
    data = F.when(
        F.isnotnull(documents.parse_single_json_value("body", "string")), F.col("body")
    )
    for index, kind in enumerate(RESPONSE_KINDS):
        if kind.wrapped:
            data = F.when(
                F.col("kind") == index, _extract_array_field(kind.type)
            ).otherwise(data)
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    single_line_json = F.replace(
        F.replace(data, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return (
        documents.with_column_computed_once(
            classified.filter("kind IS NOT NULL"), "data", single_line_json
        )
        .filter("data IS NOT NULL")
        .withColumn(
            "record_count",
            F.expr(
                "IF(source = 'espn' AND type = 'players', json_array_length(data), NULL)"
            ),
        )
        .drop("body")
    )


def topic_of_response() -> Column:
    """Return the ``topic`` for a response's source and type, or null for an unknown kind."""
    return F.elt(
        _kind_index() + 1, *(F.lit(kind.topic) for kind in RESPONSE_KINDS)
    ).alias("topic")


def encode_envelopes(responses: DataFrame) -> DataFrame:
    """Wrap each valid response in a message envelope: ``{source, type, timestamp, <extras>, data}``."""

    def build_header(kind: ResponseKind) -> Column:
        extras = "".join(
            f", '{name}', {column}" for name, column in kind.extras.items()
        )
        fields = f"'source', source, 'type', type, 'timestamp', replace(string(fetched_at), ' ', 'T'){extras}"
        return F.to_json(
            F.expr(f"named_struct({fields})"), {"ignoreNullFields": "false"}
        )

    envelope_prefix = F.regexp_replace(
        _lookup_by_kind(build_header), r"\}\z", ',"data":'
    )
    return extract_payloads(responses).select(
        F.col("response_id").alias("message_id"),
        topic_of_response(),
        F.col("fetched_at").alias("received_at"),
        F.concat(envelope_prefix, "data", F.lit("}")).alias("payload"),
    )


def raw_object_paths(responses: DataFrame) -> DataFrame:
    """Build each valid response's raw-zone bucket and object name, dropping rows that lack a path parameter."""
    payloads = extract_payloads(responses).withColumn(
        "period",
        F.expr("IF(coalesce(week, 0) = 0, 'full_season', concat('week_', week))"),
    )
    return payloads.select(
        raw_bucket_name(F.col("source")).alias("bucket"),
        _lookup_by_kind(lambda kind: _render_template(kind.object_name)).alias(
            "object_name"
        ),
        "response_id",
        "fetched_at",
        F.col("data").alias("content"),
    ).filter("object_name IS NOT NULL")


def latest_raw_objects(responses: DataFrame) -> DataFrame:
    """Return the latest payload for each raw-zone object, with its total number of ``versions``."""
    latest = F.max_by(
        F.struct("response_id", "fetched_at", "content"),
        F.struct("fetched_at", "response_id"),
    )
    return (
        raw_object_paths(responses)
        .groupBy("bucket", "object_name")
        .agg(latest.alias("newest"), F.count("*").alias("versions"))
        .select(
            "bucket",
            "object_name",
            "newest.response_id",
            "newest.fetched_at",
            "versions",
            "newest.content",
        )
    )


def raw_bucket_name(source: Column) -> Column:
    return F.concat(F.lit("raw-"), source, F.lit("-data"))


def _kind_index() -> Column:
    """Return the index of a response's kind in ``RESPONSE_KINDS``, or null if none matches."""
    cases = " ".join(
        f"WHEN source = '{kind.source}'"
        + (f" AND type = '{kind.type}'" if kind.type else "")
        + f" THEN {index}"
        for index, kind in enumerate(RESPONSE_KINDS)
    )
    return F.expr(f"CASE {cases} END")


def _lookup_by_kind(build_column: Callable[[ResponseKind], Column]) -> Column:
    return F.elt(F.col("kind") + 1, *map(build_column, RESPONSE_KINDS))


def _extract_array_field(name: str) -> Column:
    """Return the body's array field ``name`` as JSON text, or ``[]`` if the body is an object without it."""
    # As text, an array looks the same as a string containing one. Only parsing it as an array distinguishes them.
    is_array = F.isnotnull(F.from_json("body", f"`{name}` array<string>")[name])

    def get_field_json(fields: Column) -> Column:
        last_entry = F.try_element_at(
            F.filter(F.map_entries(fields), lambda entry: entry["key"] == name),
            F.lit(-1),
        )
        return F.when(F.isnull(last_entry), "[]").when(
            last_entry["value"].startswith("[") & is_array, last_entry["value"]
        )

    objects = F.array_compact(
        documents.parse_single_json_value("body", "map<string,string>")
    )
    return F.get(F.transform(objects, get_field_json), 0)


def _render_template(template: str) -> Column:
    """Substitute column values for a template's placeholders. The result is null if any value is null."""
    parts = (
        f"'{text}'" + (f", string({name})" if name else "")
        for text, name, _, _ in Formatter().parse(template)
    )
    return F.expr(f"concat({', '.join(parts)})")
