"""File-backed tables published as immutable, numbered versions.

Each version is written to its own folder ``v=<number>``; a marker file is
written only after every data file of the version is committed, and readers
resolve the newest marked version.  Publishing therefore never touches a
version someone may still be reading, a half-written version is never seen,
and publishing a version that is already marked changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import list_dirs, path_exists, touch

MARKER = "_PUBLISHED"


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:010d}"


def is_published(spark: SparkSession, table_dir: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(table_dir, version)}/{MARKER}")


def published_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of all complete versions, ascending."""
    out = []
    for name in list_dirs(spark, table_dir):
        if name.startswith("v=") and name[2:].isdigit():
            v = int(name[2:])
            if is_published(spark, table_dir, v):
                out.append(v)
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = published_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """Rows of ``version``, or of the newest complete version."""
    v = current_version(spark, table_dir) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(version_path(table_dir, v))


def publish_version(df: DataFrame, table_dir: str, version: int) -> bool:
    """Write ``df`` as ``version`` unless that version is already complete.

    Returns True when it wrote the version.  A folder left by an interrupted
    attempt has no marker and is overwritten.
    """
    spark = df.sparkSession
    if is_published(spark, table_dir, version):
        return False
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    touch(spark, f"{path}/{MARKER}")
    return True


def create_table(spark: SparkSession, table_dir: str, schema: str) -> None:
    """Publish version 0: no rows, but the columns and types of ``schema``, so that readers can open the table."""
    publish_version(spark.createDataFrame([], schema), table_dir, 0)


def publish_next(df: DataFrame, table_dir: str) -> int:
    """Publish ``df`` as the version after the current one and return its number."""
    current = current_version(df.sparkSession, table_dir)
    version = 1 if current is None else current + 1
    publish_version(df, table_dir, version)
    return version
