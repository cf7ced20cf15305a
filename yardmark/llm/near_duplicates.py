"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

No step materializes all pairs in a bucket, and bucket sizes are not capped:

1. Deduplicate documents with identical shingle sets.
2. Compare each document that shares a band with the most central document in its buckets, its *leader*. This
   clusters a near-duplicate group of any size with one comparison and one text shuffle per member.
3. In buckets that still have unconnected members, drop documents with too many unique shingles to match
   any other. Such documents inflate the buckets of frequently quoted passages.
4. Split the rest of each bucket into blocks, and compare each pair of blocks that may yield a new link in a task.

Comparisons (``MinHasher.link_tile``) prune by signature and verify on the full shingle sets, so there are
no false positive links.

``doc_id`` is an integer that identifies a document: rows with the same id are treated as one document,
represented by the text with the lowest hash. Rows with a null text, no words or no id are never
linked. Texts are never truncated. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardmark.llm.documents import ROW_KEY, fingerprint
from yardmark.llm.minhash import MinHasher, MinHashSettings
from yardmark.llm.tasks import map_texts, sanitize_text
from yardmark.operators.components import connected_components
from yardmark.operators.joins import lookup, checkpoint_and_broadcast_if_small
from yardmark.session import materialize, materialize_job

_BUCKET_KEY = ["band", "key"]


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's lowest id) and ``kept`` per document."""
    return _assign_clusters(docs, MinHasher(settings)).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per cluster, plus every row with a null id, preserving all columns."""
    hasher = MinHasher(settings)
    duplicates = materialize_job(
        lambda: _assign_clusters(docs, hasher).filter(
            "doc_id <> component_id OR n_rows > 1"
        )
    )
    unaffected = docs.join(
        checkpoint_and_broadcast_if_small(duplicates.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    canonical_keys = checkpoint_and_broadcast_if_small(
        duplicates.filter("doc_id = component_id").select(*ROW_KEY)
    )
    rows = docs.select(
        "doc_id", fingerprint("text").alias("fingerprint"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("fingerprint")
    )
    deduplicated = (
        rows.join(canonical_keys, ROW_KEY, "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
    return deduplicated.unionByName(unaffected)


def _assign_clusters(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        fingerprint("text").alias("fingerprint"),
        sanitize_text(),
    )
    sketch_columns = ["fingerprint", "n_shingles", "digest", "signature"]
    schema = "doc_id long, fingerprint long, n_shingles long, digest binary, signature binary"
    sketches = materialize(
        map_texts(texts, hasher.sketch, schema)
        .groupBy("doc_id")
        .agg(
            F.min(F.struct(*sketch_columns)).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "sketch.*")
    )
    is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    first_by_digest = (
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", *sketch_columns)).alias("first"))
    )
    distinct_sketches = materialize(first_by_digest.select("first.*"))

    candidates = _find_candidates(distinct_sketches, texts, hasher.settings)
    labelled = materialize(_compare_with_leaders(candidates, hasher))
    edges = labelled.select("doc_id", "label").union(
        _link_remaining_candidates(labelled, candidates, hasher)
    )
    components = connected_components(edges).toDF("doc_id", "component")
    digest_components = distinct_sketches.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("lowest")
    )
    component_id = F.when(is_linkable, F.col("lowest")).otherwise(F.col("doc_id"))
    return lookup(sketches, digest_components, "digest", "left").select(
        *ROW_KEY, "n_rows", "n_shingles", component_id.alias("component_id")
    )


def _find_candidates(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Materialize the documents that share a bucket, with those ``buckets``, their ``leader``, ``load`` and ``text``.

    Centrality is the total size of a document's shared buckets, so edited copies get their original as leader.
    """
    band_bytes = settings.band_rows * MinHasher.HASH_BYTES
    band_keys = [
        F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    banded = sketches.select(
        "doc_id", F.posexplode(F.array(*band_keys)).alias(*_BUCKET_KEY)
    )
    shared_buckets = (
        banded.groupBy(*_BUCKET_KEY).agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize(
        lookup(banded, shared_buckets.hint("shuffle_hash"), _BUCKET_KEY)
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("centrality"),
            F.collect_list(F.struct(*_BUCKET_KEY)).alias("buckets"),
        )
    )
    memberships = members.select("doc_id", "centrality", F.inline("buckets"))
    bucket_leaders = memberships.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("centrality", "doc_id")).alias("head")
    )
    with_leaders = (
        lookup(memberships, bucket_leaders, _BUCKET_KEY)
        .groupBy("doc_id")
        .agg(
            F.max("head")["doc_id"].alias("leader"),
            F.collect_list(F.struct(*_BUCKET_KEY)).alias("buckets"),
        )
    )
    candidate_texts = texts.join(
        checkpoint_and_broadcast_if_small(members.select("doc_id")),
        "doc_id",
        "left_semi",
    ).distinct()
    load = F.greatest(
        "n_shingles", F.lit(settings.block_shingles // settings.block_rows)
    )
    return materialize(
        with_leaders.join(sketches.drop("digest"), "doc_id")
        .join(candidate_texts, ROW_KEY)
        .withColumn("load", load)
    )


def _compare_with_leaders(candidates: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compare each block of followers with its leader.

    Returns the candidates without their text, adding ``home`` (the tile in which each was compared) and
    ``label`` (the id of a connected document, or its own id).
    """
    block_counts = (
        candidates.filter("doc_id <> leader")
        .groupBy("leader")
        .agg(_block_count(F.sum("load"), hasher.settings).alias("n_blocks"))
    )
    with_blocks = lookup(candidates, block_counts, "leader", "left").withColumn(
        "block", _block_id(F.col("n_blocks"))
    )
    leaders = candidates.join(
        block_counts.toDF("doc_id", "n_blocks"), "doc_id"
    ).withColumn("leader", F.col("doc_id"))
    tiles = (
        with_blocks.filter("doc_id <> leader")
        .unionByName(
            leaders.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
        )
        .withColumns(
            {
                "label": F.col("doc_id"),
                "leads": F.expr("doc_id = leader"),
                "band": F.lit(None).cast("int"),
            }
        )
    )
    roots = _link_tiles(tiles, ["leader", "block"], hasher).toDF("doc_id", "root")
    return with_blocks.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "load",
        "buckets",
        "coalesce(root, doc_id) AS label",
        "xxhash64(leader, coalesce(block, 0L)) AS home",
    )


def _link_remaining_candidates(
    labelled: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Find edges between labels by verifying every candidate pair not yet connected or compared.

    Within a bucket, blocks of the ``major`` label are numbered last and are never compared with each other.
    """
    memberships = materialize(
        _filter_unresolved_buckets(
            labelled.select("*", F.inline("buckets")), hasher.settings
        )
    )
    memberships = _filter_unresolved_buckets(
        _drop_low_overlap_docs(memberships, candidates, hasher), hasher.settings
    )
    is_major = F.expr("label = major")
    n_minor = F.col("minor_blocks")
    n_major = F.col("major_blocks")
    tiles = (
        memberships.withColumn(
            "block",
            F.when(is_major, n_minor + _block_id(n_major)).otherwise(
                _block_id(n_minor)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_major, n_minor).otherwise(n_minor + n_major) - 1
                )
            ),
        )
        .filter("partner <> block")
        .selectExpr(
            *_BUCKET_KEY,
            "doc_id",
            "label",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    tiles_with_text = tiles.join(
        candidates.select("doc_id", "signature", "text"), "doc_id"
    ).withColumn("leads", F.lit(False))
    return _link_tiles(tiles_with_text, [*_BUCKET_KEY, "low", "high"], hasher)


def _filter_unresolved_buckets(
    memberships: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep memberships of buckets that span multiple labels and multiple ``home`` tiles, and add bucket statistics."""
    label_stats = memberships.groupBy(*_BUCKET_KEY, "label").agg(
        *map(
            F.expr,
            [
                "sum(load) AS load",
                "min(n_shingles) AS smallest",
                "min(home) AS low",
                "max(home) AS high",
            ],
        )
    )
    bucket_stats = label_stats.groupBy(*_BUCKET_KEY).agg(
        F.expr("count(*) > 1 AND min(low) < max(high) AS contested"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("load", "label"))["label"].alias("major"),
        _block_count(F.max("load"), settings).alias("major_blocks"),
        _block_count(F.sum("load") - F.max("load"), settings).alias("minor_blocks"),
    )
    projected = memberships.select(
        *_BUCKET_KEY, "doc_id", "n_shingles", "load", "label", "home"
    )
    return lookup(projected, bucket_stats.filter("contested"), _BUCKET_KEY)


def _drop_low_overlap_docs(
    memberships: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Drop documents that share too few shingles with all others in ``memberships`` to reach the threshold.

    At threshold ``t``, sets of sizes ``a`` and ``b`` need ``t * max(a, (a + b) / (1 + t))`` shared shingles.
    """
    member_texts = candidates.join(
        memberships.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("doc_id", "text")
    unique_shingle_counts = (
        map_texts(member_texts, hasher.list_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    min_percent = hasher.settings.min_percent
    size = F.col("n_shingles")
    n_shared = size - F.coalesce("n_private", F.lit(0))
    can_match = (100 * n_shared >= min_percent * size) & (
        (100 + min_percent) * n_shared >= min_percent * (size + F.col("smallest"))
    )
    return materialize(
        memberships.join(unique_shingle_counts, "doc_id", "left").filter(can_match)
    )


def _link_tiles(tiles: DataFrame, keys: list[str], hasher: MinHasher) -> DataFrame:
    rows = tiles.select(
        F.struct(*keys).alias("tile"), "label", "leads", "band", "signature", "text"
    )
    return rows.groupBy("tile").applyInArrow(
        lambda tile: hasher.link_tile(tile), "label long, root long"
    )


def _block_count(load: Column, settings: MinHashSettings) -> Column:
    return F.ceil(load / settings.block_shingles)


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)
