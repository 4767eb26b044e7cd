"""Links in a crowd of similar sets, found from what tells each set from the crowd's centre.

Beside many near copies, a set just under the wanted similarity to one is just under
it to most of them, and listing all these pairs takes the product of both numbers.
With d(x) for the elements in which x and the centre differ, sets x and y differ in
|d(x)| + |d(y)| - 2 |d(x) & d(y)| elements, so they have a similarity of p percent if

    cost(x) + cost(y) <= 2 (100 + p) |d(x) & d(y)|,  cost(x) = (100 + p) |d(x)| - (100 - p) |x|

1. A set that is linked with any other without a common difference is also linked
   with the hub, the set of least cost.
2. All further links need common differences, at least k for a set of some cost.
   Such a pair shares one of the first |d| - k + 1 differences of either set, in any
   order that holds for the whole crowd.  What the centre lacks comes first, as few
   sets share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.staging import written


def _apart(a: str, b: str) -> Column:
    """Elements of only one of two sets: first those of ``a``, then those of ``b``."""
    return F.concat(F.sort_array(F.array_except(a, b)), F.sort_array(F.array_except(b, a)))


def _centres(members: DataFrame, first: DataFrame) -> DataFrame:
    """(crowd, centre): about the elements that more than half of a crowd's sets hold, starting from one of its sets."""
    differing = members.join(first, "crowd").select("crowd", F.explode(_apart("shingles", "centre")).alias("element"))
    sizes = members.groupBy("crowd").agg(F.count("*").alias("size"))
    usual = (differing.groupBy("crowd", "element").count().join(sizes, "crowd").where("2 * count > size")
             .groupBy("crowd").agg(F.collect_list("element").alias("usual")))
    return (first.join(usual, "crowd", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
            .select("crowd", _apart("centre", "usual").alias("centre")))


def crowd_links(members: DataFrame, first: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) with the hubs, and a table of ``crowd, element, doc_id, place, s, outer, inner`` to find the others.

    ``members`` has crowd, doc_id, component, s and shingles; ``first`` has one set of
    each crowd as its centre.  Rows of different places may be linked if they have an
    element in common, one of them as ``outer`` and the other as ``inner``.
    """
    cost = (100 + percent) * F.size("apart") - (100 - percent) * F.size("shingles")
    known = written(members.join(_centres(members, first), "crowd").withColumn("apart", _apart("shingles", "centre"))
                    .select("crowd", "doc_id", "component", "s", "apart", cost.alias("cost")), "apart")
    hubs = known.groupBy("crowd").agg(F.min(F.struct("cost", "doc_id", "component")).alias("hub"))
    placed = known.join(F.broadcast(hubs), "crowd").withColumn("over", F.col("cost") + F.col("hub.cost"))
    near = placed.where("over <= 0 and doc_id <> hub.doc_id")
    links = near.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))

    # An outer set costs more than the hub can make up for, which its partner's differences have to match as well.
    share = 2 * (100 + percent)
    as_outer = F.greatest(F.lit(1), F.ceil(F.col("over") / share))
    as_inner = F.floor((F.col("cost") - F.col("hub.cost")) / share) + 1
    outer = (F.col("over") > 0) & (F.col("component") != F.col("hub.component"))
    place = F.when(F.col("over") > 0, F.col("component")).otherwise(F.col("hub.component"))
    last = lambda least: F.size("apart") - least
    spread = (placed.select("crowd", "doc_id", place.alias("place"), "s", F.when(outer, last(as_outer)).alias("outer"),
                            last(as_inner).alias("inner"), F.posexplode("apart").alias("at", "element"))
              .withColumns({c: F.coalesce(F.col("at") <= F.col(c), F.lit(False)) for c in ("outer", "inner")}))
    return links, spread.where("outer or inner").drop("at")
