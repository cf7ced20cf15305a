"""I/O for raw provider files, stored at any depth under ``<root>/raw-<source>-data`` or compacted into bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardmark.schemas import RAW_PLAYER_FILES
from yardmark.session import enable_concurrent_writers
from yardmark.sources.files import HadoopDirectory, create_literal_df


def scan_raw_files(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read one row per file from each provider's ``dataset`` directory (``players`` or ``games``).

    ``landed_at`` is the file's modification time, and ``file_id`` is a hash of its source and object name.
    """
    return _scan_text_files(spark, root, dataset, wholetext=True).drop("place")


def scan_raw_lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read JSON Lines like ``scan_raw_files``, but with one row per non-blank line, so that files are splittable.

    ``place`` orders the lines of a file: it holds the split's start offset and an id that increases within the split.
    """
    return _scan_text_files(spark, root, dataset, wholetext=False).filter(
        F.col("content").rlike(r"\S")
    )


def write_bundles(files_df: DataFrame, root: str) -> None:
    """Compact raw files into JSON Lines bundles and append them to ``root``, partitioned by source and year."""
    enable_concurrent_writers(files_df.sparkSession)
    landed_at = F.col("landed_at")
    bundles_df = files_df.withColumns(
        {"year": F.year(landed_at), "landed_at": landed_at.cast("string")}
    )
    bundles_df.write.mode("append").partitionBy("source", "year").json(root)


def scan_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Read the bundles under ``root``, returning one row per raw file."""
    schema = "file_id bigint, object_name string, landed_at string, content string, source string, year int"
    return RAW_PLAYER_FILES.conform(spark.read.schema(schema).json(root))


def _scan_text_files(
    spark: SparkSession, root: str, dataset: str, wholetext: bool
) -> DataFrame:
    pattern = f"raw-*-data/{dataset}"
    if HadoopDirectory(spark, root).last_match(pattern) is None:
        return create_literal_df(
            spark, [], f"{RAW_PLAYER_FILES.ddl}, place array<bigint>"
        )
    text_df = spark.read.text(
        f"{root}/{pattern}", wholetext=wholetext, recursiveFileLookup=True
    )
    source, name = (
        F.regexp_extract(
            "_metadata.file_path", f".*/raw-([^/]+)-data/({dataset}/.*)", n
        )
        for n in (1, 2)
    )
    return text_df.select(
        F.xxhash64(source, name).alias("file_id"),
        source.alias("source"),
        name.alias("object_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.col("value").alias("content"),
        F.array("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
