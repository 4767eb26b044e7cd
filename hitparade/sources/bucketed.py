"""File-backed tables whose versions share the buckets that did not change.

Rows lie in buckets.  A version writes only the buckets that changed, and a small
manifest, itself a versioned table, tells for every bucket which version wrote it
last.  So each version is complete for its readers, while publishing costs as much as
the buckets that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import list_dirs
from .versioned import current_version, is_published, publish_version, read_version

MANIFEST_SCHEMA = "bucket int, part bigint"


def _manifest(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The version that last wrote each bucket; at most one entry per bucket."""
    table = f"{table_dir}/manifest"
    if current_version(spark, table) is None:
        return {}
    return {r["bucket"]: r["part"] for r in read_version(spark, table).collect()}


def published(spark: SparkSession, table_dir: str, version: int | None = None) -> bool:
    """Whether ``version``, or any version, is complete."""
    table = f"{table_dir}/manifest"
    return current_version(spark, table) is not None if version is None else is_published(spark, table, version)


def last_published(spark: SparkSession, table_dir: str) -> int | None:
    return current_version(spark, f"{table_dir}/manifest")


def read_buckets(spark: SparkSession, table_dir: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows of the newest complete version, or of some of its buckets, with their ``bucket``."""
    wanted = [(b, p) for b, p in _manifest(spark, table_dir).items() if buckets is None or b in buckets]
    full = f"{schema}, part bigint, bucket int"
    if not wanted:
        return spark.createDataFrame([], full).drop("part")
    base = f"{table_dir}/rows"
    return (spark.read.schema(full).option("basePath", base)
            .parquet(*[f"{base}/part={p}/bucket={b}" for b, p in sorted(wanted)]).drop("part"))


def publish_buckets(rows: DataFrame, table_dir: str, version: int, changed: list[int],
                    check: Callable[[DataFrame], object] | None = None) -> None:
    """Publish ``version``: ``rows`` replace the buckets ``changed``, all others stay as they are.

    ``check`` sees the written rows before readers do.  A changed bucket without rows
    leaves the table.  Files of an attempt that did not reach its manifest are overwritten.
    """
    spark = rows.sparkSession
    part = f"{table_dir}/rows/part={version}"
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(part)
    if check:
        check(spark.read.schema(rows.schema).parquet(part))
    kept = {b: p for b, p in _manifest(spark, table_dir).items() if b not in changed}
    filled = {int(d.split("=")[1]): version for d in list_dirs(spark, part) if d.startswith("bucket=")}
    publish_version(spark.createDataFrame(sorted((kept | filled).items()), MANIFEST_SCHEMA).coalesce(1),
                    f"{table_dir}/manifest", version)
