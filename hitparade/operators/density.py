"""Density clusters of points with whole-number coordinates in the plane.

Rows at one spot are counted first, so what follows grows with the spots and not with
the rows.  The plane is cut into square tiles, each with a margin of two radii, and a
task settles one tile: it counts the rows around each spot from prefix sums of the tile,
and so finds the core spots.  Core spots of one small cell are all neighbours; cells are
linked where two of their core spots are, and the chains of linked cells are the clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from .components import components

#: Cells along one side of a tile.
TILE_CELLS = 12
FOUND = "x long, y long, core boolean, to_x long, to_y long, nearest boolean"


def _disc(radius: int) -> list[tuple[int, np.ndarray]]:
    """Offsets within ``radius`` by rising squared distance."""
    y, x = np.mgrid[-radius:radius + 1, -radius:radius + 1].reshape(2, -1)
    far = x * x + y * y
    order = np.argsort(far, kind="stable")
    order = order[far[order] <= radius * radius]
    return np.split(np.stack([x[order], y[order]]), np.flatnonzero(np.diff(far[order])) + 1, axis=1)


def _touch(a: np.ndarray, b: np.ndarray, radius: int) -> bool:
    """Whether a spot of ``a`` lies within ``radius`` of one of ``b``; spots that face each other are tried first."""
    toward = b.mean(axis=0) - a.mean(axis=0)
    a, b = a[np.argsort(-(a @ toward), kind="stable")], b[np.argsort(b @ toward, kind="stable")]
    size = 16
    while True:
        gap = a[:size, None] - b[None, :size]
        if ((gap ** 2).sum(axis=2) <= radius * radius).any():
            return True
        if size >= max(len(a), len(b)):
            return False
        size *= 4


def _settle(radius: int, cell: int, least: int):
    tile, margin = cell * TILE_CELLS, 2 * radius
    disc = _disc(radius)

    def run(key: tuple, spots: pd.DataFrame) -> pd.DataFrame:
        left, low = int(key[-2]) * tile - margin, int(key[-1]) * tile - margin
        side = tile + 2 * margin
        x, y, n = spots["x"].to_numpy() - left, spots["y"].to_numpy() - low, spots["n"].to_numpy()
        own = (x >= margin) & (x < margin + tile) & (y >= margin) & (y < margin + tile)
        rows = np.zeros((side + 2 * radius, side + 2 * radius + 1), np.int64)
        rows[y + radius, x + radius + 1] = n
        sums = np.cumsum(rows, axis=1)
        around = np.zeros(len(x), np.int64)
        for up in range(-radius, radius + 1):
            reach = math.isqrt(radius * radius - up * up)
            around += sums[y + radius + up, x + radius + reach + 1] - sums[y + radius + up, x + radius - reach]
        core = around >= least
        out = [np.stack([x, y, core, x, y, np.zeros(len(x))], axis=1)[own]]

        held = np.zeros((side + 2 * radius, side + 2 * radius), bool)
        held[y[core] + radius, x[core] + radius] = True
        open_ = np.flatnonzero(own & ~core)
        for offsets in disc:
            if not len(open_):
                break
            to_x, to_y = x[open_, None] + offsets[0], y[open_, None] + offsets[1]
            i, j = np.nonzero(held[to_y + radius, to_x + radius])
            at = open_[i]
            out.append(np.stack([x[at], y[at], np.zeros(len(at)), to_x[i, j], to_y[i, j], np.ones(len(at))], axis=1))
            open_ = np.delete(open_, np.unique(i))

        cells: dict[tuple[int, int], list[int]] = {}
        for i in np.flatnonzero(core).tolist():
            cells.setdefault(((x[i] + left) // cell, (y[i] + low) // cell), []).append(i)
        points = {c: np.stack([x[i], y[i]], axis=1) for c, i in cells.items()}
        first = (left + margin) // cell, (low + margin) // cell
        for (cx, cy), a in points.items():
            if not (0 <= cx - first[0] < TILE_CELLS and 0 <= cy - first[1] < TILE_CELLS):
                continue
            for dx, dy in ((1, 0), (2, 0), *((dx, dy) for dy in (1, 2) for dx in range(-2, 3))):
                b = points.get((cx + dx, cy + dy))
                if b is not None and _touch(a, b, radius):
                    out.append(np.array([[*a[0], 1, *b[0], 0]]))
        found = np.concatenate(out).astype(np.int64) + np.array([left, low, 0, left, low, 0])
        return pd.DataFrame({"x": found[:, 0], "y": found[:, 1], "core": found[:, 2] > 0, "to_x": found[:, 3],
                             "to_y": found[:, 4], "nearest": found[:, 5] > 0})

    return run


def density_clusters(rows: DataFrame, id_col: str, x: str, y: str, apart: Sequence[str], radius: int,
                     least: int) -> DataFrame:
    """Role and cluster of every row: ``id_col, role, cluster``.

    Rows are neighbours when they agree in the columns ``apart`` and lie at most
    ``radius`` from each other in (x, y), whole numbers; a row is its own neighbour.  A
    row with ``least`` neighbours is ``core``.  Core rows linked by neighbouring core rows
    are a cluster, named by its smallest core id.  Another row with a core neighbour is
    ``border`` and joins the cluster of the nearest one, ties to the smaller name; the
    rest is ``noise`` with a null cluster.  No column may be null.
    """
    spark = rows.sparkSession
    cell = max(1, math.isqrt(radius * radius // 2))
    tile = cell * TILE_CELLS
    run = work_path(spark, "density")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    by = [F.col(c).alias(f"g{i}") for i, c in enumerate(apart)]
    groups = [f"g{i}" for i in range(len(apart))]
    placed = rows.select(F.col(id_col).alias("id"), *by, F.col(x).cast("long").alias("x"), F.col(y).cast("long").alias("y"))
    spots = written(placed.groupBy(*groups, "x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")), "spots")
    tiles = lambda c: F.explode(F.sequence(F.floor((F.col(c) - 2 * radius) / tile), F.floor((F.col(c) + 2 * radius) / tile)))
    spread = spots.withColumn("tx", tiles("x")).withColumn("ty", tiles("y"))
    kinds = {g: spots.schema[g].dataType.simpleString() for g in groups}
    settle = _settle(radius, cell, least)

    def run_tile(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        found = settle(key, part)
        for name, value in zip(reversed(groups), reversed(key[:-2])):
            found.insert(0, name, value)
        return found

    found = written(spread.groupBy(*groups, "tx", "ty").applyInPandas(
        run_tile, ", ".join([*[f"{g} {t}" for g, t in kinds.items()], FOUND])), "found")

    # A cell is named by its smallest core id, which makes the smallest name of a chain that of its cluster.
    own = found.where("core and not nearest and x = to_x and y = to_y").select(*groups, "x", "y").distinct()
    places = lambda a, b: [F.floor(F.col(a) / cell).alias("cx"), F.floor(F.col(b) / cell).alias("cy")]
    cores = spots.join(own, [*groups, "x", "y"]).select(*groups, *places("x", "y"), "first")
    names = written(cores.groupBy(*groups, "cx", "cy").agg(F.min("first").alias("id")), "cells")
    at = [*groups, "cx", "cy"]
    links = (found.where("core and not nearest and (x <> to_x or y <> to_y)")
             .select(*groups, *places("x", "y"), *[c.alias(n) for c, n in zip(places("to_x", "to_y"), ("dx", "dy"))])
             .join(names.withColumnRenamed("id", "a"), at).drop("cx", "cy")
             .withColumnsRenamed({"dx": "cx", "dy": "cy"}).join(names.withColumnRenamed("id", "b"), at))
    clusters = names.join(components(links.select("a", "b"), names.select("id")), "id").select(*at, "component")
    known = (found.where("core or nearest").where("nearest or (x = to_x and y = to_y)")
             .select(*groups, "x", "y", "core", *places("to_x", "to_y")).join(clusters, at)
             .groupBy(*groups, "x", "y").agg(F.min("component").alias("cluster"), F.max("core").alias("core")))
    role = F.when(F.col("core"), "core").when(F.col("cluster").isNotNull(), "border").otherwise("noise")
    return (placed.join(known, [*groups, "x", "y"], "left")
            .select(F.col("id").alias(id_col), role.alias("role"), "cluster"))
