"""Raw zone storage for provider payloads, stored as raw JSON and keyed by bucket and object name."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardmark.operators.joins import lookup
from yardmark.schemas import Table
from yardmark.session import checkpoint, run_concurrently
from yardmark.sources.store import StagedChange, TableStore

OBJECT_INDEX = Table(
    "object_index",
    {
        "bucket": "string",
        "object_name": "string",
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "versions": "bigint",
        "landing": "string",
        "digest": "string",
    },
    natural_key=("bucket", "object_name"),
    sort_by=("bucket", "object_name"),
)


class RawZone:
    """Stores the latest payload for each provider request.

    To avoid the small files problem, each landing (ingestion batch) writes its payloads as newline-delimited
    JSON under ``payloads/landing=<id>/bucket=<bucket>``. An index table maps each bucket and object name to
    its line, and a landing becomes visible once its index entries are committed. The index is append-only,
    so write cost depends only on the batch size; readers use the latest entry for each object.
    """

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self._store = store
        self._payloads = f"{store.root}/payloads"

    def land(self, objects: DataFrame) -> None:
        """Upsert one payload per object. Objects absent from the batch or with a newer version keep their content."""
        self._store.create(OBJECT_INDEX)
        self._store.commit(self.stage_landing(objects))

    def stage_landing(self, objects: DataFrame) -> StagedChange:
        """Write payloads and stage their index entries, so the caller can commit them with other changes."""
        landing_id = f"l{uuid.uuid4().hex}"
        objects = checkpoint(objects)
        lines = objects.select("bucket", "content").distinct()
        index_entries = objects.withColumns(
            {"landing": F.lit(landing_id), "digest": _content_hash("content")}
        )
        _, change = run_concurrently(
            self.spark,
            [
                lambda: lines.write.partitionBy("bucket").text(
                    f"{self._payloads}/landing={landing_id}"
                ),
                lambda: self._store.stage(OBJECT_INDEX, index_entries),
            ],
        )
        return change

    def objects(self, condition: str = "true") -> DataFrame:
        """Return objects whose index entry matches the SQL ``condition``, scanning only their partitions."""
        index = self._index().filter(condition)
        active_partitions = index.select("landing", "bucket").distinct().collect()
        paths = [
            f"{self._payloads}/landing={landing_id}/bucket={bucket}"
            for landing_id, bucket in active_partitions
        ]
        if not paths:
            return index.drop("landing").withColumnRenamed("digest", "content")
        lines = (
            self.spark.read.option("basePath", self._payloads)
            .text(paths)
            .withColumnRenamed("value", "content")
        )
        joined = lookup(
            index,
            lines.withColumn("digest", _content_hash("content")),
            ["landing", "bucket", "digest"],
        )
        return joined.drop("landing", "digest")

    def player_files(self) -> DataFrame:
        """Return the archived player lists in the daily run's input schema."""
        player_lists = self.objects(
            "object_name LIKE 'players/%' AND object_name NOT LIKE '%/gamelog%'"
        )
        return player_lists.selectExpr(
            "response_id AS file_id",
            "regexp_extract(bucket, '^raw-(.*)-data$') AS source",
            "object_name",
            "fetched_at AS landed_at",
            "content",
        )

    def get(self, bucket: str, object_name: str) -> str | None:
        """Return an object's JSON text, or None if absent. Scans only its landing and bucket partition."""
        entry = (
            self._index()
            .filter((F.col("bucket") == bucket) & (F.col("object_name") == object_name))
            .first()
        )
        if entry is None:
            return None
        lines = self.spark.read.text(
            f"{self._payloads}/landing={entry.landing}"
        ).filter(F.col("bucket") == bucket)
        return lines.filter(_content_hash("value") == entry.digest).first().value

    def _index(self) -> DataFrame:
        latest = F.max(
            F.struct("fetched_at", "response_id", "landing", "digest")
        ).alias("latest")
        grouped = self._store.read(OBJECT_INDEX.name).groupBy(*OBJECT_INDEX.natural_key)
        return OBJECT_INDEX.conform(
            grouped.agg(latest, F.sum("versions").alias("versions")).select(
                "*", "latest.*"
            )
        )


def _content_hash(col_name: str) -> Column:
    return F.sha2(col_name, 256)
