"""I/O for Parquet inputs and small metadata files on any file system configured in Spark."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from yardmark.schemas import Table


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    @property
    def location(self) -> str:
        """The fully qualified root path, independent of the working directory."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last file or directory matching a glob pattern, if any."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def partitions(self, name: str, columns: Sequence[str]) -> list[str]:
        """List the partition directories under ``name``. With no partition columns, list only the empty path."""
        statuses = self._system.globStatus(
            self._at("/".join([name, *(f"{column}=*" for column in columns)]))
        )
        split_paths = (status.getPath().toString().split("/") for status in statuses)
        return ["/".join(parts[len(parts) - len(columns) :]) for parts in split_paths]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(f"Could not create {self.root}/{new_name}")

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _at(self, name: str):
        return self._path(f"{self.root}/{name}")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return (
            spark.range(1)
            .select(F.lit(None).cast(schema.toNullable()).alias("row"))
            .select("row.*")
            .limit(0)
        )
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def scan_parquet_prefix(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Recursively read all ``.parquet`` files under ``path``. A missing or empty directory yields no rows."""
    if not HadoopDirectory(spark, path).exists():
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a feed like ``read_table``, but allow a missing path or nested directories."""
    return scan_parquet_prefix(spark, table_path(data_dir, table), table.ddl)
