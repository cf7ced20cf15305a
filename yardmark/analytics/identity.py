"""Player entity resolution. The warehouse stores each provider's player records separately and never merges them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardmark.analytics.selections import deduplicate_teams
from yardmark.functions.labels import extract_label_name, normalize_name, player_label
from yardmark.functions.values import all_not_null
from yardmark.operators.components import connected_components
from yardmark.operators.joins import lookup
from yardmark.session import checkpoint

# Providers identify teams either by numeric id or by team code.
NUMERIC_TEAM_ID_SOURCE = "espn"
TEAM_CODE_SOURCES = ("nfl", "sleeper")

# SQL expression for a player's team code; null if the team is not comparable across providers.
CLUB_CODE = f"IF(source <> '{NUMERIC_TEAM_ID_SOURCE}', nullif(team, ''), NULL)"

# Two records refer to the same player if they match on all columns of any one rule.
MATCH_RULES = (
    ("source", "source_id"),
    ("plain_name", "position"),
    ("birth_date", "college", "position"),
)


def player_directory(players: DataFrame) -> DataFrame:
    """List all players sorted by name, with their picker label and the player id it resolves to."""
    label = player_label(F.col("name"), F.col("position"), F.col("team"))
    labeled_players = players.select(
        "player_id", "name", "position", "team", label.alias("label")
    )
    min_id_by_name = (
        players.groupBy("name")
        .agg(F.min("player_id"))
        .toDF("picked", "resolved_player_id")
    )
    resolved = lookup(
        labeled_players.withColumn("picked", extract_label_name(F.col("label"))),
        min_id_by_name,
        "picked",
        "left",
    )
    return resolved.drop("picked").orderBy("name", "player_id")


def find_player(players: DataFrame, label: str) -> DataFrame:
    """Return the player with the lowest id whose name matches the picker label, if any."""
    matches = players.filter(F.col("name") == extract_label_name(F.lit(label)))
    return (
        matches.select("player_id", "name", "position", "team")
        .orderBy("player_id")
        .limit(1)
    )


def provider_disagreements(players: DataFrame) -> DataFrame:
    """Return the player names whose position or team conflicts across providers.

    A pair of records differing in both source and value exists if and only if the records with a value
    span multiple sources and multiple values. Four min/max aggregates per name therefore replace
    pairwise comparison.
    """
    field_exprs = {"position": "nullif(position, '')", "team": CLUB_CODE}
    per_source = (
        players.filter("source IS NOT NULL")
        .groupBy("name", "source")
        .agg(
            F.count("*").alias("records"),
            *(
                F.expr(f"{agg}({expr}) AS {agg}_{field}")
                for field, expr in field_exprs.items()
                for agg in ("min", "max")
            ),
        )
    )
    return (
        per_source.groupBy("name")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("source_count"),
            *(
                F.expr(
                    f"count(min_{f}) > 1 AND min(min_{f}) <> max(max_{f}) AS {f}_conflict"
                )
                for f in field_exprs
            ),
        )
        .filter("position_conflict OR team_conflict")
    )


def player_identity_clusters(players: DataFrame) -> DataFrame:
    """Cluster records transitively by ``MATCH_RULES``, using the lowest player id as the cluster id.

    Each record is linked only to the lowest id with the same match key, so the edge count is linear
    rather than quadratic in the number of records, even for hot keys.
    """
    normalized = players.withColumn("plain_name", normalize_name("name"))
    match_keys = (
        F.when(all_not_null(*rule), F.to_json(F.struct(*rule))) for rule in MATCH_RULES
    )
    player_keys = normalized.select(
        "player_id", F.explode(F.array(*match_keys)).alias("key")
    ).filter("key IS NOT NULL")
    anchors = player_keys.groupBy("key").agg(
        F.min("player_id").alias("anchor"), F.count("*").alias("records")
    )
    edges = lookup(player_keys, anchors.filter("records > 1"), "key").select(
        "player_id", "anchor"
    )
    members = players.select("player_id", "source").join(
        connected_components(edges).toDF("player_id", "component"), "player_id", "left"
    )
    members = members.withColumn("cluster_id", F.coalesce("component", "player_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("source").alias("source_count"),
    )
    return lookup(
        members.select("player_id", "cluster_id"), cluster_sizes, "cluster_id"
    )


def near_duplicate_player_names(players: DataFrame) -> DataFrame:
    """Return all pairs of normalized names with the same position and a Levenshtein distance of 1.

    Each name gets a blocking key for every split into a prefix and a suffix that skips zero or one
    character. Distinct names share a split only if they are one edit apart, so the self-join yields
    only matches, and block size is bounded by the size of the alphabet.
    """
    names = (
        players.filter("position IS NOT NULL")
        .groupBy("position", normalize_name("name").alias("name"))
        .agg(F.count("*").alias("records"))
        .selectExpr("xxhash64(position, name) AS id", "position", "name", "records")
    )
    blocking_keys = (
        names.selectExpr("*", "explode(sequence(0, 2 * length(name))) AS step")
        .selectExpr("*", "int(step DIV 2) AS head", "step % 2 AS skipped")
        .selectExpr(
            "xxhash64(position, head, left(name, head), substr(name, head + skipped + 1)) AS cut",
            "id",
        )
    )
    # Spark greatly underestimates the number of blocking keys, so force a sort-merge join to prevent a broadcast.
    pairs = (
        blocking_keys.toDF("cut", "id_a")
        .join(blocking_keys.toDF("cut", "id_b").hint("merge"), "cut")
        .filter("id_a <> id_b")
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            names.toDF(*(f"{column}_{side}" for column in names.columns)),
            f"id_{side}",
        )
    matches = pairs.filter(
        "position_a = position_b AND name_a < name_b AND levenshtein(name_a, name_b, 1) = 1"
    )
    return matches.selectExpr(
        "position_a AS position", "name_a", "name_b", "records_a", "records_b"
    ).distinct()


def team_code_crosswalk(
    players: DataFrame, teams: DataFrame, common_name_threshold: int = 50
) -> DataFrame:
    """Map each numeric team id to a known team code, with the team name and vote counts."""
    team_names = deduplicate_teams(teams, "team_name")
    crosswalk = lookup(
        resolve_numeric_team_ids(players, team_names, common_name_threshold),
        team_names,
        "abbreviation",
    )
    return crosswalk.select(
        "espn_team", "abbreviation", "team_name", "votes", "total_votes"
    )


def with_club(players: DataFrame) -> DataFrame:
    """Add a ``club`` column with each player's team code, resolving numeric team ids; null if unknown."""
    crosswalk = resolve_numeric_team_ids(players).selectExpr(
        "espn_team AS team", "abbreviation AS club"
    )
    return lookup(players, crosswalk, "team", "left").withColumn(
        "club", F.expr(f"coalesce({CLUB_CODE}, club)")
    )


def resolve_numeric_team_ids(
    players: DataFrame,
    allowed_teams: DataFrame | None = None,
    common_name_threshold: int = 50,
) -> DataFrame:
    """Resolve each numeric team id to a team code by majority vote of players that other providers also list.

    Each (name, position) votes once for every (numeric id, code) pair it appears with. A placeholder
    name listed on every team would produce a Cartesian product, so names with more than
    ``common_name_threshold`` codes are counted separately, and still exactly, by ``_add_common_name_votes``.
    If ``allowed_teams`` is given, only the codes in its ``abbreviation`` column are considered.
    """
    join_keys = ["name", "position"]
    players_with_position = players.filter("position IS NOT NULL")
    numeric_id_players = players_with_position.filter(
        F.col("source") == NUMERIC_TEAM_ID_SOURCE
    ).filter("team <> ''")
    team_code_players = players_with_position.filter(
        F.col("source").isin(*TEAM_CODE_SOURCES)
    ).selectExpr(*join_keys, "team AS abbreviation")
    eligible = (
        team_code_players.filter("abbreviation <> ''")
        if allowed_teams is None
        else lookup(team_code_players, allowed_teams, "abbreviation", "left_semi")
    )
    player_codes = eligible.distinct()
    player_team_ids = checkpoint(
        lookup(
            numeric_id_players.selectExpr(*join_keys, "team AS espn_team").distinct(),
            player_codes.groupBy(*join_keys).agg(F.count("*").alias("code_count")),
            join_keys,
        )
    )
    is_common = F.col("code_count") > common_name_threshold
    votes = (
        lookup(player_team_ids.filter(~is_common), player_codes, join_keys)
        .groupBy("espn_team", "abbreviation")
        .count()
    )
    if not player_team_ids.filter(is_common).isEmpty():
        votes = _add_common_name_votes(
            votes, player_team_ids.filter(is_common), player_codes
        )
    totals = player_team_ids.groupBy("espn_team").agg(
        F.sum("code_count").alias("total_votes")
    )
    return (
        _select_top_voted_code(votes, "espn_team")
        .withColumnRenamed("count", "votes")
        .join(totals, "espn_team")
    )


def _select_top_voted_code(votes: DataFrame, group_column: str) -> DataFrame:
    top_codes = votes.groupBy(group_column).agg(
        F.expr("min(struct(-count AS lead, abbreviation)) AS best")
    )
    return top_codes.selectExpr(
        group_column, "best.abbreviation", "-best.lead AS count"
    )


def _add_common_name_votes(
    votes: DataFrame, player_team_ids: DataFrame, player_codes: DataFrame
) -> DataFrame:
    """Add votes from common names to every (numeric id, code) pair that could rank first.

    Numeric ids with the same set of common names get the same votes from them, so each set is counted
    once. The winning code either has votes from other names too or is the set's top-voted code.
    """
    name_sets = player_team_ids.groupBy("espn_team").agg(
        F.bit_xor(F.xxhash64("name", "position")).alias("name_set")
    )
    representative_ids = name_sets.groupBy("name_set").agg(
        F.min("espn_team").alias("espn_team")
    )
    name_set_votes = lookup(
        player_codes,
        lookup(player_team_ids, representative_ids, "espn_team"),
        ["name", "position"],
    )
    name_set_votes = checkpoint(
        name_set_votes.groupBy("name_set", "abbreviation").count()
    )
    top_codes = lookup(
        name_sets, _select_top_voted_code(name_set_votes, "name_set"), "name_set"
    ).drop("name_set")
    extra_votes = name_set_votes.withColumnRenamed("count", "extra")
    combined = lookup(
        lookup(votes, name_sets, "espn_team", "left"),
        extra_votes,
        ["name_set", "abbreviation"],
        "left",
    )
    return combined.selectExpr(
        "espn_team", "abbreviation", "count + coalesce(extra, 0) AS count"
    ).union(top_codes)
