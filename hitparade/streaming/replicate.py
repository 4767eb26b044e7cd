"""Replication as a Structured Streaming job that recomputes only the keys a batch touches.

Landing-file rows (``file_id, bucket, landed_at, object_key, size_bytes, body``)
arrive as a stream, in batches of any size.  ``foreachBatch`` handles each batch:

1. The lines of files not seen before join a log of changes, which lies in buckets by
   key.  A replayed batch rewrites its own part of the log and adds nothing twice.
2. The keys that the batch touches are replayed from the log: load rows first, then
   changes in file-name and line order, whatever order they landed in.  So a late
   file, or a full load after its changes, lands where it belongs.
3. Only buckets with touched keys are read, checked for key violations and written;
   the new version of the target takes all others from the version before.

Changes are held until a full load lands.  The stream's checkpoint records which
landing files were consumed, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import cdc
from ..plans.replication import KEY, REPLICATED_UPDATE_COLUMNS, TARGET_COLUMNS, TARGET_SCHEMA, report_key
from ..session import path_exists
from ..sources import landing as L
from ..sources.bucketed import last_published, publish_buckets, published, read_buckets

log = logging.getLogger(__name__)

LANDING_SCHEMA = ("file_id bigint, bucket string, landed_at timestamp_ntz, object_key string, "
                  "size_bytes bigint, body string")
LOG_SCHEMA = f"{TARGET_SCHEMA}, loaded boolean, action string, at string, batch_id bigint, bucket int"
#: Buckets of the log and the target.  Raise it with the table: a touched bucket is rewritten whole.
BUCKETS = 32


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landing-file rows from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return left[KEY[0]].eqNullSafe(right[KEY[0]]) & left[KEY[1]].eqNullSafe(right[KEY[1]])


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")


def _log_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Write the batch's new files and their lines as part ``batch_id`` of the log."""
    spark, files_dir = batch.sparkSession, f"{state_dir}/files"
    files = L.delivered_files(batch)
    if batch_id and path_exists(spark, files_dir):
        seen = (spark.read.schema("object_key string, kind string, batch_id bigint").parquet(files_dir)
                .where(F.col("batch_id") < batch_id))
        files = files.join(seen, "object_key", "left_anti")
    lines = L.landed_changes(files).withColumn("bucket", _bucket())
    lines.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/log/batch_id={batch_id}")
    files.select("object_key", "kind").write.mode("overwrite").parquet(f"{files_dir}/batch_id={batch_id}")


def _publish(spark: SparkSession, batch_id: int, target_dir: str, state_dir: str) -> None:
    """Bring the keys touched since the last version up to date and publish version ``batch_id + 1``."""
    done = (last_published(spark, target_dir) or 0) - 1
    changes = spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log").where(F.col("batch_id") <= batch_id)
    fresh = changes.where(F.col("batch_id") > done)
    touched = fresh.select(*KEY).distinct()
    # Bounded by the number of buckets; the list prunes the folders that are read.
    buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    inside = changes.where(F.col("bucket").isin(buckets))
    replayed = inside.join(touched, _same_key(inside, touched), "left_semi")
    base = replayed.where("loaded").select(*TARGET_COLUMNS)
    new = cdc.apply_changes(base, replayed.where("not loaded"), KEY, REPLICATED_UPDATE_COLUMNS, seq="at", start="")
    old = read_buckets(spark, target_dir, TARGET_SCHEMA, buckets)
    rest = old.join(touched, _same_key(old, touched), "left_anti")
    rows = rest.select(*TARGET_COLUMNS).unionByName(new).withColumn("bucket", _bucket())
    publish_buckets(rows, target_dir, batch_id + 1, buckets,
                    check=lambda written: report_key(written, f"{state_dir}/key_reports/batch_id={batch_id}"))


def _apply_batch(target_dir: str, state_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if published(spark, target_dir, batch_id + 1):
            return
        _log_batch(batch, batch_id, state_dir)
        loads = spark.read.parquet(f"{state_dir}/files").where("kind = 'load'").limit(1).count()
        if loads:
            _publish(spark, batch_id, target_dir, state_dir)
        else:
            log.info("batch %d: holding changes until a full load lands", batch_id)

    return apply


def start_replication(stream: DataFrame, target_dir: str, state_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the replication stream; with ``available_now`` it stops once every landed file is applied."""
    writer = (stream.writeStream.foreachBatch(_apply_batch(target_dir, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def release_held_changes(spark: SparkSession, target_dir: str, state_dir: str) -> None:
    """Publish changes that were held for a full load that is not going to come, on an empty table."""
    if published(spark, target_dir) or not path_exists(spark, f"{state_dir}/log"):
        return
    last = spark.read.schema("object_key string, kind string, batch_id bigint").parquet(f"{state_dir}/files") \
        .agg(F.max("batch_id")).first()[0]
    _publish(spark, last or 0, target_dir, state_dir)


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows of the newest complete version of the target; none before the first one."""
    return read_buckets(spark, target_dir, TARGET_SCHEMA).select(*TARGET_COLUMNS)
