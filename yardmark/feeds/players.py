"""Normalize three providers' player files to a unified schema, and derive summaries and history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.functions import documents
from yardmark.operators.sequences import Timeline, first_and_last

UNIFIED_FIELDS = ("source_id", "name", "position", "team_id")

# Record schema per provider. Field order must match UNIFIED_FIELDS.
RECORD_SCHEMAS = {
    "espn": {
        "id": "string",
        "fullName": "string",
        "position": "string",
        "proTeamId": "bigint",
    },
    "nfl": {"id": "string", "name": "string", "position": "string", "teamId": "string"},
    "sleeper": {
        "player_id": "string",
        "full_name": "string",
        "position": "string",
        "team": "string",
    },
}

# The provider whose files may be a JSON object keyed by id instead of an array.
KEYED_SOURCE = "sleeper"

ARRIVAL_ORDER = ("landed_at", "file_id", "place")


def unify_players(files: DataFrame) -> DataFrame:
    """Normalize all known providers' files in a single pass, returning one row per record.

    Nothing is trimmed, reconciled or deduplicated. A file that is not a collection of JSON objects
    yields one ``unparsable`` record of nulls, so it is counted and rejected rather than silently dropped.
    """
    fields = normalize_player(F.col("source"), F.col("record"))
    return file_records(files).select(
        *fields, "source", *ARRIVAL_ORDER, F.isnull("record").alias("unparsable")
    )


def file_records(files: DataFrame) -> DataFrame:
    """Explode known providers' files into one row per ``record``; an unparsable file yields one null record.

    Only individual records are parsed as variants, so the variant size limit does not apply to the file.
    """
    documents.allow_repeated_keys(files.sparkSession)
    is_keyed = (F.col("source") == KEYED_SOURCE) & F.col("content").rlike(r"^\s*\{")
    keyed_records = F.transform(
        documents.parse_single_json_value("content", "map<string,variant>"),
        _last_value_per_key,
    )
    raw_records = F.when(is_keyed, keyed_records).otherwise(
        documents.parse_single_json_value("content", "array<variant>")
    )[0]
    parsed = documents.with_column_computed_once(
        files.filter(F.col("source").isin(*RECORD_SCHEMAS)), "records", raw_records
    )
    null_placeholder = F.expr("array(CAST(NULL AS VARIANT))")
    records = F.when(
        F.forall("records", documents.is_object), F.col("records")
    ).otherwise(null_placeholder)
    return parsed.select(
        "source", "landed_at", "file_id", F.posexplode(records).alias("place", "record")
    )


def unify_player_lines(
    lines: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize JSON Lines input like ``unify_players``. A malformed line does not affect other lines.

    ``extra_fields`` maps additional record fields to their types. They replace any columns of the same name.
    """
    parsed = documents.with_parsed_json(
        lines.filter(F.col("source").isin(*RECORD_SCHEMAS)), "content", "record"
    )
    extras = {
        name: documents.get_field("record", name, data_type)
        for name, data_type in (extra_fields or {}).items()
    }
    fields = normalize_player(F.col("source"), F.col("record"))
    passthrough_cols = dict.fromkeys([*ARRIVAL_ORDER, *extras])
    unparsable = ~documents.is_object("record")
    return parsed.withColumns(extras).select(
        *fields, "source", *passthrough_cols, unparsable.alias("unparsable")
    )


def normalize_player(source: Column, record: Column) -> list[Column]:
    """Extract the unified fields from a record as strings, using the schema of its ``source``."""
    per_source = []
    for name, schema in RECORD_SCHEMAS.items():
        is_source = source == name
        per_source.append(
            [
                F.when(is_source, documents.get_field(record, *item).cast("string"))
                for item in schema.items()
            ]
        )
    return [
        F.coalesce(*candidates).alias(field)
        for field, *candidates in zip(UNIFIED_FIELDS, *per_source)
    ]


def stamp_processed_at(records: DataFrame, processed_at: Column) -> DataFrame:
    """Select the published columns of the unified records and add ``processed_at``."""
    return records.select(*UNIFIED_FIELDS, "source", processed_at.alias("processed_at"))


def conform_players(records: DataFrame) -> DataFrame:
    """Rename the unified columns to match the players dimension."""
    return records.withColumnRenamed("team_id", "team")


def position_counts(records: DataFrame) -> DataFrame:
    """Count records per position, including duplicates. Null positions form their own group."""
    return records.groupBy("position").agg(F.count("*").alias("player_count"))


def multi_source_players(records: DataFrame) -> DataFrame:
    """Return (name, position) pairs listed by multiple providers, with a sorted array of every record's source.

    Only per-provider counts are shuffled; the array is built from the counts after aggregation.
    """
    sources = sorted(RECORD_SCHEMAS)
    counts = records.groupBy("name", "position").agg(
        *(F.count_if(F.col("source") == s).alias(s) for s in sources)
    )
    return counts.select(
        "name",
        "position",
        sum((F.col(source) > 0).cast("bigint") for source in sources).alias(
            "source_count"
        ),
        F.concat(
            *(F.array_repeat(F.lit(s), F.col(s).cast("int")) for s in sources)
        ).alias("sources"),
    ).filter("source_count > 1")


def player_feed_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, position and team for each provider record.

    A version is valid until a later snapshot differs from it; absence from a snapshot does not close it.
    """
    key_cols = ["source", "source_id"]
    time_cols = ["landed_at"]
    tracked_cols = ["name", "position", "team"]
    records_with_id = conform_players(records).filter("source_id IS NOT NULL")
    snapshots = first_and_last(
        records_with_id, key_cols + time_cols, ["file_id", "place"], last=tracked_cols
    )
    snapshots, timeline = Timeline.over(
        snapshots.select(*key_cols, *time_cols, F.struct(*tracked_cols).alias("facts")),
        key_cols,
        time_cols,
    )
    changes = (
        timeline.with_previous(snapshots, "facts", "before")
        .filter("NOT facts <=> before")
        .drop("before")
    )
    versions = timeline.with_next(
        timeline.with_number(changes, "version_no"), "landed_at", "valid_to"
    )
    return versions.selectExpr(
        *key_cols, "int(version_no)", "facts.*", "landed_at AS valid_from", "valid_to"
    )


def _last_value_per_key(members: Column) -> Column:
    """Return a map's values in their original order, keeping only the last occurrence of a duplicate key."""
    keys = F.map_keys(members)
    indexed_keys = F.transform(
        keys, lambda key, index: F.struct(key.alias("key"), index.alias("place"))
    )

    def get_last_indices(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, index: ~item["key"].eqNullSafe(
                F.get(sorted_keys, index + 1)["key"]
            ),
        )["place"]

    # Wrapping the sorted array binds it to a lambda variable, so it is not re-sorted for each element.
    last_indices = F.flatten(
        F.transform(F.array(F.sort_array(indexed_keys)), get_last_indices)
    )
    deduplicated = F.transform(
        F.sort_array(last_indices), lambda index: F.map_values(members)[index]
    )
    return F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.map_values(members)
    ).otherwise(deduplicated)
