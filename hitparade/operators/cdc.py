"""Change application and change capture as set operations.

Changes carry a sequence number ``seq`` and an action: ``I`` appends its row
without a key check, ``U`` sets the update columns of every current row with
the same key, ``D`` removes every current row with that key.  Other actions are
ignored, and a null key part matches nothing.

Applying changes one at a time would grow the plan with every change.  Here
the outcome is computed at once: per key the last delete and the last update
(partial aggregates, so a hot key is combined map-side), then one left join.
A row survives when it was born (seq 0 for the base, the insert's seq for an
inserted row) after the key's last delete, and takes the last update's values
when that update is newer than the row.  Splitting the changes into
consecutive batches and applying them one after another gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("I", "U", "D")


def _key_present(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str],
                  update_cols: Sequence[str], seq: str = "seq", action: str = "action",
                  actions: Sequence[str] = ACTIONS, start: int | str = 0) -> DataFrame:
    """Apply I / U / D changes in ``seq`` order to ``base`` and return the rows left.

    ``update_cols`` are the columns a ``U`` sets (nulls included); ``actions``
    restricts which actions take part.  ``seq`` may have any type that sorts;
    ``start`` is a value before all of it.
    """
    columns, order = base.columns, changes.schema[seq].dataType
    changes = changes.where(F.col(action).isin(*actions))
    keyed = changes.where(_key_present(key) & F.col(action).isin("U", "D"))
    update = F.struct(F.col(seq).alias("_useq"), *[F.col(c) for c in update_cols])
    summary = keyed.groupBy(*key).agg(
        F.max(F.when(F.col(action) == "D", F.col(seq))).alias("_last_delete"),
        F.max(F.when(F.col(action) == "U", update)).alias("_last_update"))
    rows = base.select(*columns, F.lit(start).cast(order).alias("_born")).unionByName(
        changes.where(F.col(action) == "I").select(*columns, F.col(seq).alias("_born")))
    joined = rows.join(summary, list(key), "left")
    alive = joined.where(F.col("_last_delete").isNull() | (F.col("_born") > F.col("_last_delete")))
    newer = F.coalesce(F.col("_last_update._useq") > F.col("_born"), F.lit(False))
    out = [F.when(newer, F.col(f"_last_update.{c}")).otherwise(F.col(c)).alias(c)
           if c in update_cols else F.col(c) for c in columns]
    return alive.select(*out)


def apply_updates(base: DataFrame, changes: DataFrame, key: Sequence[str],
                  update_cols: Sequence[str], seq: str = "seq", action: str = "action") -> DataFrame:
    """Apply only ``U`` changes: the last update per key sets ``update_cols`` of its rows."""
    return apply_changes(base, changes, key, update_cols, seq, action, actions=("U",))


def apply_inserts(base: DataFrame, changes: DataFrame, action: str = "action") -> DataFrame:
    """Apply only ``I`` changes: append their rows, with no key check."""
    return base.unionByName(changes.where(F.col(action) == "I").select(*base.columns))


def apply_deletes(base: DataFrame, changes: DataFrame, key: Sequence[str],
                  action: str = "action") -> DataFrame:
    """Apply only ``D`` changes: drop base rows whose key equals a deleted key."""
    deleted = changes.where((F.col(action) == "D") & _key_present(key)).select(*key).distinct()
    return base.join(deleted, list(key), "left_anti")


def key_violations(df: DataFrame, key: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Groups breaking a primary key: more than one row, or a null key part.

    Returns the key, ``problem`` (``duplicate`` or ``null_key``), ``rows`` and,
    with ``id_col``, the smallest and largest id of the group.  Null key parts
    group together, so each null combination is one group.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_col:
        aggs += [F.min(id_col).alias(f"first_{id_col}"), F.max(id_col).alias(f"last_{id_col}")]
    grouped = df.groupBy(*key).agg(*aggs)
    has_null = ~_key_present(key)
    return (grouped.where(has_null | (F.col("rows") > 1))
            .withColumn("problem", F.when(has_null, F.lit("null_key")).otherwise(F.lit("duplicate"))))


def _single_rows(df: DataFrame, key: Sequence[str], value_cols: Sequence[str], tag: str) -> DataFrame:
    grouped = df.where(_key_present(key)).groupBy(*key).agg(
        F.count(F.lit(1)).alias(f"_n_{tag}"),
        *[F.first(c).alias(f"{tag}_{c}") for c in value_cols])
    return grouped


def capture_changes(before: DataFrame, after: DataFrame, key: Sequence[str],
                    value_cols: Sequence[str], action: str = "action") -> DataFrame:
    """The net I / U / D feed that turns ``before`` into ``after`` on keys with one row per side.

    Keys with a null part or with more than one row on either side are left
    out; :func:`capture_exclusions` lists them.  Values compare null-safely.
    """
    b = _single_rows(before, key, value_cols, "b").where(F.col("_n_b") == 1)
    a = _single_rows(after, key, value_cols, "a").where(F.col("_n_a") == 1)
    bad = capture_exclusions(before, after, key).select(*key)
    joined = b.join(a, list(key), "full_outer").join(bad, list(key), "left_anti")
    in_b = F.col("_n_b").isNotNull()
    in_a = F.col("_n_a").isNotNull()
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    act = (F.when(in_a & ~in_b, F.lit("I")).when(in_b & ~in_a, F.lit("D"))
           .when(differs, F.lit("U")))
    values = [F.when(in_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in value_cols]
    return (joined.select(act.alias(action), *key, *values).where(F.col(action).isNotNull()))


def capture_exclusions(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys left out of :func:`capture_changes`: ``side`` and ``reason`` (duplicate or null_key)."""
    parts = []
    for side, df in (("before", before), ("after", after)):
        v = key_violations(df, key).select(*key, F.lit(side).alias("side"),
                                           F.col("problem").alias("reason"), "rows")
        parts.append(v)
    return parts[0].unionByName(parts[1])


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column]) -> DataFrame:
    """SQL ``UPDATE``: set ``values`` on rows where ``predicate`` is true (null counts as false)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """SQL ``DELETE``: drop rows where ``predicate`` is true (null counts as false)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """SQL ``INSERT``: append ``rows``, matching columns by name."""
    return df.unionByName(rows.select(*df.columns))
