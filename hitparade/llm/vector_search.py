"""Exact top-k search by inner product over an impact-ordered index.

Integer components are posted in segments by magnitude, halving from one segment
to the next.  Segments are added to all scores from the largest down.  What is
left can change a score by a known bound, and a query stops once that proves
that few rows can still be among its best; those are scored exactly.  Queries
meet the rows in blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
QUERIES_AT_ONCE = 256


def segments(rows: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Yield (the components of one magnitude, elsewhere 0; the largest magnitude left after it)."""
    size = np.abs(rows)
    top = int(size.max(initial=0))
    while top:
        below = top // 2
        yield np.where((size <= top) & (size > below), rows, 0.0), float(below)
        top = below


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of each query's ``k`` best rows, own id apart; ties to smaller ids."""
    index, out = list(segments(rows)), []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at:at + QUERIES_AT_ONCE]
        weight = np.abs(some).sum(axis=1)
        partial = np.where(query_ids[at:at + len(some), None] == ids, -np.inf, 0.0)
        active, done = np.arange(len(some)), []
        for segment, left in [*index, (None, 0.0)]:
            if segment is not None:
                partial[active] += some[active] @ segment.T
            slack = left * weight[active]
            kth = np.partition(partial[active], -k, axis=1)[:, -k] if len(ids) > k else np.full(len(active), -np.inf)
            open_rows = partial[active] >= np.maximum(kth - 2 * slack, -1e300)[:, None]
            proven = (open_rows.sum(axis=1) <= 8 * k) | (left == 0)
            q, r = np.nonzero(open_rows[proven])
            done.append((active[proven][q], r))
            active = active[~proven]
            if not len(active):
                break
        q, r = (np.concatenate(x) for x in zip(*done))
        exact = np.einsum("ij,ij->i", some[q].astype(np.int64), rows[r].astype(np.int64))
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((q[rank < k] + at, r[rank < k], exact[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and components array<long>.  Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, and all rows come back
    if there are fewer than ``k``.  Rows that share the query's vec_id are its
    own and no answer.  Null ids and vectors take no part, repeated rows of one
    id count once, and short vectors count as ending in zeros.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and components is not null").groupBy(F.col("vec_id").cast("long")) \
            .agg(F.min("components").alias("components")).toDF("vec_id", "components")

    vectors, queries = tidy(vectors), tidy(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    own = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    cells = vectors.select("*", F.lit(False).alias("asks"), own(blocks, "block"), every(groups, "group")).unionByName(
        queries.select("*", F.lit(True).alias("asks"), own(groups, "group"), every(blocks, "block")))

    def search(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids, lists = cell.column("vec_id").to_numpy(), cell.column("components").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        matrix = np.zeros((len(ids), max(1, sizes.max(initial=0))))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        if asks.all() or not asks.any():
            q = r = score = np.zeros(0, np.int64)
        else:
            q, r, score = best_in_block(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)
        return pa.table({"query_id": ids[asks][q], "vec_id": ids[~asks][r], "score": score.astype(np.int64)})

    found = cells.groupBy("block", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
