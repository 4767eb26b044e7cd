"""Intermediate tables in the shared work folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.session import remove_folder, work_path

#: Spark otherwise keeps shuffle files until the driver collects garbage, which may be long after a job.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _store(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir``, in folders ``by`` column, and return the table read back.

    The shuffle files of the write are removed as soon as it ends.
    """
    return _store(df, work_path(df.sparkSession, "llm", name), by)


@contextmanager
def passing() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like ``written`` whose tables are removed at the end of the block."""
    made: list[tuple[SparkSession, str]] = []

    def write(df: DataFrame, name: str) -> DataFrame:
        path = work_path(df.sparkSession, "llm", name)
        made.append((df.sparkSession, path))
        return _store(df, path)

    try:
        yield write
    finally:
        for spark, path in made:
            remove_folder(spark, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(doc_id, text, at, row): a null-free order and identity for rows whose doc_id may be null or repeated.

    ``at`` is the doc_id, or the smallest long for null; ``row`` tells texts of
    one doc_id apart.  Rows that agree in both columns count as one document.
    The columns named in ``carry`` travel in the struct ``others``, so their
    names cannot clash.
    """
    others = [F.struct(*[docs[c] for c in carry]).alias("others")] if carry else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *others) \
        .withColumns({"at": F.coalesce("doc_id", F.lit(-2**63)), "row": F.xxhash64("text")})
