"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path


def components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, component) for every ``id`` of ``nodes``; the component is its smallest id.

    ``links`` holds pairs (a, b) of ids.  In each round a node takes the smallest label
    around it and then that label's own label, so the way a label has to go about
    halves.  Labels are written once a round; only links and labels travel.
    """
    spark = links.sparkSession
    run = work_path(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .where("a <> b").distinct(), "links")
    labels = written(nodes.select("id", F.col("id").alias("component"), F.lit(True).alias("moved")), "labels_0")
    step = 0
    while not labels.where("moved").isEmpty():
        step += 1
        around = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")) \
            .agg(F.min("component").alias("near"))
        lower = labels.join(around, "id", "left").select("id", F.col("component").alias("old"),
                                                         F.least("component", "near").alias("component"))
        jump = lower.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = written(lower.join(jump, "component").select(
            "id", F.col("further").alias("component"), (F.col("further") != F.col("old")).alias("moved")),
            f"labels_{step}")
    return labels.select("id", "component")
