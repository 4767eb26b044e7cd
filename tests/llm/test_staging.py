"""Intermediate tables leave no files behind that nothing reads any more."""

import os
import time

from pyspark.sql import functions as F

from hitparade.llm import line_dedup, staging
from hitparade.session import ensure_checkpoint_dir


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


def test_written_table_leaves_no_shuffle_files(spark):
    before = spark.conf.get(staging.SHUFFLE_CLEANUP)
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffles = lambda: {f for folder in folders for f in _files(folder) if "shuffle_" in f}
    found = shuffles()
    sums = staging.written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("n")), "sums")
    late = time.time() + 10
    while shuffles() - found and time.time() < late:
        time.sleep(0.1)
    assert not shuffles() - found
    assert sums.count() == 7
    assert spark.conf.get(staging.SHUFFLE_CLEANUP) == before


def test_repeated_lines_keep_only_the_places_to_drop(spark):
    folder = os.path.join(ensure_checkpoint_dir(spark), "hitparade", "llm")
    before = _files(folder)
    docs = spark.createDataFrame([(1, "one line of this text\nand more"), (2, "one line of this text\nother words")],
                                 "doc_id long, text string")
    left = line_dedup.dedup_lines(docs)
    assert {os.path.relpath(f, folder).split(os.sep)[0] for f in _files(folder) - before} == {"removed"}
    assert {r.doc_id: r.text for r in left.collect()} == {1: "one line of this text\nand more", 2: "other words"}
