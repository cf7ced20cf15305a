"""Named Parquet tables with atomic commits.

Overwriting a Parquet directory while reading from it loses data. Each write therefore goes to a new numbered
directory and becomes visible only once a commit manifest references it:

    <root>/<table>/write=<number>/<partition>/    data files written by Spark
    <root>/_commits/<number>.json                 manifest listing the writes in each partition of each table

Files are never overwritten or deleted. A store supports one writer process at a time, which may be multithreaded.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardmark.schemas import Table
from yardmark.session import small_splits, enable_concurrent_writers
from yardmark.sources.files import HadoopDirectory, create_literal_df

_LOCK = threading.RLock()
_INITIAL_COMMIT = {"number": 0, "tables": {}, "progress": {}}


class ConcurrentChangeError(RuntimeError):
    """Raised when a table is modified between being read and rewritten. The job is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """Table snapshot metadata, as recorded in a commit manifest.

    ``partitions`` maps each partition to ``[first, last]`` ranges of write numbers, so consecutive appends need
    only one range. ``export`` is the path of the external Parquet data that seeded the table, until it is rewritten.
    ``highest_id``, if known, lets the next load skip a scan.
    """

    schema: dict
    partitions: dict[str, list[list[int]]] = field(default_factory=dict)
    export: str | None = None
    highest_id: int | None = None


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted write, whose new data is described by ``added``.

    Appends by default. If ``replaced`` is set, it supersedes those partitions and any export. ``based_on`` is
    the version its rows were derived from, used for conflict detection.
    """

    table: str
    added: TableVersion
    replaced: frozenset[str] | None = None
    based_on: TableVersion | None = None

    def applied_to(self, current: TableVersion) -> TableVersion:
        partitions = {
            name: spans
            for name, spans in current.partitions.items()
            if name not in (self.replaced or ())
        }
        for name, spans in self.added.partitions.items():
            partitions[name] = _merge_spans([*partitions.get(name, []), *spans])
        export = self.added.export or (
            current.export if self.replaced is None else None
        )
        return replace(self.added, partitions=partitions, export=export)


class TableStore:
    """Manages the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, root)
        self.root = self._folder.root
        self.is_local = self._folder.scheme == "file"
        self._last_writes: dict[str, int] = {}
        latest_file = self._folder.last_match("_commits/[0-9]*.json")
        self._latest = (
            self._folder.read_json(f"_commits/{latest_file}")
            if latest_file
            else _INITIAL_COMMIT
        )

    def tables(self) -> list[str]:
        return sorted(self._marker()["tables"])

    def version(self, table: str) -> TableVersion:
        metadata = self._marker()["tables"].get(table)
        if metadata is None:
            raise LookupError(f"There is no table {table} in {self.root}.")
        return TableVersion(**metadata)

    def progress(self, key: str) -> int | None:
        """Return the last committed value for a progress key, such as a consumer's batch ID."""
        return self._marker()["progress"].get(key)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the directories that may contain ``partitions``."""
        return self._read(table, self.version(table), partitions)

    def read_after(self, change: StagedChange) -> DataFrame:
        """Read a table as it will be once ``change`` is committed."""
        return self._read(
            change.table, change.applied_to(self.version(change.table)), None
        )

    def stage(
        self, table: Table | str, df: DataFrame, clustered: bool = False
    ) -> StagedChange:
        """Stage an append using the table's schema and layout. Given only a table name, write ``df`` as is.

        Set ``clustered`` to skip the rebalance shuffle when rows are already sufficiently clustered by partition.
        Tasks then write directly, sorting only for ``sort_by`` or when they encounter very many partitions.
        The input is read in small splits to keep those sorts small.
        """
        table, df = (
            (table, table.conform(df))
            if isinstance(table, Table)
            else (Table(table, {}), df)
        )
        output_df = df.withColumns(
            {name: F.expr(expression) for name, expression in table.derived.items()}
        )
        if table.partition_by and clustered:
            enable_concurrent_writers(df.sparkSession)
        elif table.partition_by:
            output_df = output_df.hint("rebalance", *map(F.col, table.partition_by))
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
        write_number = self._next_write(table.name)
        write_dir = f"{table.name}/write={write_number}"
        with (
            small_splits(self.spark)
            if table.partition_by and clustered
            else nullcontext()
        ):
            output_df.write.partitionBy(*table.partition_by).parquet(
                f"{self.root}/{write_dir}"
            )
        partitions = self._folder.partitions(write_dir, table.partition_by)
        added = TableVersion(
            df.schema.toNullable().jsonValue(),
            {name: [[write_number, write_number]] for name in partitions},
        )
        return StagedChange(table.name, added)

    def stage_replacement(self, table: Table | str, df: DataFrame) -> StagedChange:
        """Stage a full overwrite of the table."""
        name = table.name if isinstance(table, Table) else table
        base_version = self.version(name) if name in self.tables() else None
        replaced = frozenset(base_version.partitions if base_version else ())
        return replace(self.stage(table, df), replaced=replaced, based_on=base_version)

    def stage_adoption(self, table: Table, path: str) -> StagedChange:
        """Stage a table backed by existing Parquet data, which is read in place and never modified."""
        return StagedChange(
            table.name,
            replace(
                _empty_version(table), export=HadoopDirectory(self.spark, path).location
            ),
        )

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its committed contents."""
        change = self.stage_replacement(table, df)
        self.commit(change)
        return self.read(change.table)

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        with _LOCK:
            existing = self.tables()
            self.commit(
                *(
                    StagedChange(table.name, _empty_version(table))
                    for table in tables
                    if table.name not in existing
                )
            )

    def commit(
        self, *changes: StagedChange, progress: dict[str, int] | None = None
    ) -> None:
        """Atomically commit the staged changes and any ``progress`` updates."""
        if not changes and not progress:
            return
        with _LOCK:
            manifest = self._marker()
            tables = dict(manifest["tables"])
            commit_number = manifest["number"] + 1
            for change in changes:
                current = TableVersion(
                    **tables.get(change.table, {"schema": change.added.schema})
                )
                if change.based_on not in (None, current):
                    raise ConcurrentChangeError(
                        f"{change.table} was changed by another job."
                    )
                tables[change.table] = asdict(change.applied_to(current))
            next_manifest = dict(
                number=commit_number,
                tables=tables,
                progress=manifest["progress"] | (progress or {}),
            )
            self._folder.create_json(_commit_path(commit_number), next_manifest)
            self._latest = next_manifest

    def _read(
        self, table: str, version: TableVersion, partitions: Collection[str] | None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        base_path = f"{self.root}/{table}"
        paths = [
            f"{base_path}/write={write_number}/{partition}"
            for partition in (
                version.partitions if partitions is None else sorted(partitions)
            )
            for first, last in version.partitions.get(partition, [])
            for write_number in range(first, last + 1)
        ]
        scans = (
            [
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            ]
            if paths
            else []
        )
        scans += (
            [self.spark.read.schema(schema).parquet(version.export)]
            if version.export
            else []
        )
        columns = [f"`{name}`" for name in schema.names]
        selected = [scan.selectExpr(*columns) for scan in scans]
        return (
            reduce(DataFrame.union, selected)
            if scans
            else create_literal_df(self.spark, [], schema)
        )

    def _marker(self) -> dict:
        """Return the latest commit manifest, probing successive commit numbers to avoid relisting the directory."""
        with _LOCK:
            while self._folder.exists(
                next_path := _commit_path(self._latest["number"] + 1)
            ):
                self._latest = self._folder.read_json(next_path)
            return self._latest

    def _next_write(self, table: str) -> int:
        """Allocate a write number not already used by another thread or a failed run."""
        with _LOCK:
            committed = (
                self._marker()["tables"].get(table, {}).get("partitions", {}).values()
            )
            start = (
                max(
                    [
                        self._last_writes.get(table, 0),
                        *(spans[-1][1] for spans in committed),
                    ]
                )
                + 1
            )
            write_number = next(
                n for n in count(start) if not self._folder.exists(f"{table}/write={n}")
            )
            self._last_writes[table] = write_number
            return write_number


def _commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:012d}.json"


def _empty_version(table: Table) -> TableVersion:
    return TableVersion(StructType.fromDDL(table.ddl).jsonValue())


def _merge_spans(spans: Iterable[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        merged.append(
            [merged.pop()[0] if merged and merged[-1][1] + 1 == first else first, last]
        )
    return merged
