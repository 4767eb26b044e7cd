"""Density clusters against plain DBSCAN, on points made up for these tests."""

import random

import pytest

from hitparade.operators.components import components
from hitparade.operators.density import density_clusters


def plain(rows, radius, least):
    near = {i: [j for j, h, u, v in rows if g == h and (x - u) ** 2 + (y - v) ** 2 <= radius ** 2] for i, g, x, y in rows}
    where = {i: (x, y) for i, _, x, y in rows}
    core = {i for i in near if len(near[i]) >= least}
    name = {}
    for i in sorted(core):
        todo = [i] if i not in name else []
        while todo:
            j = todo.pop()
            if j not in name:
                name[j] = i
                todo += [k for k in near[j] if k in core]
    out = set()
    for i in near:
        far = lambda j: sum((a - b) ** 2 for a, b in zip(where[i], where[j]))
        best = min(((far(j), name[j]) for j in near[i] if j in core), default=None)
        out.add((i, "core", name[i]) if i in core else (i, "border", best[1]) if best else (i, "noise", None))
    return out


@pytest.mark.parametrize("radius,spread,least", [(5, 150, 5), (3, 60, 3), (50, 1500, 4), (1, 12, 4)])
def test_density_clusters(spark, radius, spread, least):
    rng = random.Random(radius)
    rows = [(i, rng.choice([3, 4]), rng.randrange(-spread, spread), rng.randrange(spread)) for i in range(500)]
    rows += [(1000 + i, 4, 7, 7) for i in range(200)] + [(2000 + i, 3, 2 * i, 3) for i in range(60)]
    rng.shuffle(rows)
    got = density_clusters(spark.createDataFrame(rows, "row_id long, t int, x long, y long").repartition(4), "row_id",
                           "x", "y", ["t"], radius, least)
    assert set(map(tuple, got.collect())) == plain(rows, radius, least)


def test_long_chain(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (900, 900)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 900, 901, 950]], "id long")
    assert {tuple(r) for r in components(links, nodes).collect()} == {(i, 0) for i in ids} | {
        (900, 900), (901, 900), (950, 950)}
