"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.staging import written


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id of ``links`` (a, b), the component being its smallest id.

    In each round every vertex moves to the neighbour, or itself, whose hash is
    smallest, and links are redrawn between the new places.  The random order
    shrinks long chains by a constant factor, so rounds grow with the logarithm
    of the longest chain.  Only links travel; vertices with many links are
    combined on the map side.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
        moves = written(both.groupBy(F.col("a").alias("id"))
                        .agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("to")), "moves")
        steps.append(moves)
        to = lambda end: moves.select(F.col("id").alias(end), F.col("to").alias(f"to_{end}"))
        links = written(links.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b")
                        .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                        .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    place = steps[0]
    for moves in steps[1:]:
        next_step = moves.select(F.col("id").alias("to"), F.col("to").alias("later"))
        place = place.join(next_step, "to", "left").select("id", F.coalesce("later", "to").alias("to"))
    place = written(place, "places")
    smallest = written(place.groupBy("to").agg(F.min("id").alias("component")), "smallest")
    return place.join(smallest, "to").select("id", "component")
