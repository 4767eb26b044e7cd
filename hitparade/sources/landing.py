"""Landing files of a change-capture service: routing, line reading and typing.

A landing table holds one row per delivered file (``file_id, bucket,
landed_at, object_key, size_bytes, body``).  The body is headerless CSV.  A
file whose name starts with ``LOAD`` is a full load of the replicated table;
every other file holds change lines that put an action (I, U or D) first.

Everything here is a column expression or an aggregate: a body is split into
lines with array functions in the task that holds the row, and the global line
order is built from per-file line counts, never from a window over all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.csvline import fields, iso_date, int32, raw_fields
from ..operators.ordering import row_offsets

LOAD_PREFIX = "LOAD"
ROW_COLUMNS = ["chart_code", "week_ending", "song", "artists", "sales"]
ACTIONS = ["I", "U", "D"]
# Expected number of CSV fields per line kind.
FIELD_COUNT = {"load": 5, "change": 6}


def file_name(object_key: Column) -> Column:
    """The part of an object key after its last slash."""
    return F.regexp_extract(object_key, r"([^/]*)$", 1)


def route_landing_files(landing: DataFrame) -> DataFrame:
    """One row per delivery: ``file_id, object_key, file_name, kind, first``.

    ``kind`` is ``load`` when the file name starts with ``LOAD`` (case matters, a
    folder named LOAD does not count), else ``change``.  ``first`` marks the
    earliest delivery of each object key (ties: smaller file_id).  The earliest
    delivery is found by a partial aggregate per key and joined back on the
    unique file_id, so a key delivered many times never lands in one task.
    """
    files = landing.select("file_id", "object_key", "landed_at")
    earliest = (files.groupBy("object_key")
                .agg(F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"))
                .select("file_id", F.lit(True).alias("_first")))
    name = file_name(F.col("object_key"))
    return (files.join(earliest, "file_id", "left")
            .select("file_id", "object_key", name.alias("file_name"),
                    F.when(name.startswith(LOAD_PREFIX), F.lit("load")).otherwise(F.lit("change"))
                    .alias("kind"),
                    F.coalesce(F.col("_first"), F.lit(False)).alias("first")))


def captured_at(name: Column) -> Column:
    """The time ``yyyymmdd-hhmmssSSS`` that starts a file name, else null."""
    part = lambda i: F.try_to_number(F.regexp_extract(
        name, r"^(\d{4})(\d\d)(\d\d)-(\d\d)(\d\d)([0-5]\d\d{3})", i), F.lit("99999")).cast("int")
    return F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                    (part(6) / F.lit(1000)).cast("decimal(16,6)"))


def landing_delays(landing: DataFrame) -> DataFrame:
    """One row per change file: its capture and first arrival, their distance and whether it landed out of order.

    A file is out of order when one captured later landed strictly earlier: when the
    least arrival among later captures is before its own.  That is a running minimum,
    taken within days of capture and carried from day to day by one row each.
    """
    first = F.min(F.struct("landed_at", "file_id")).getField("landed_at")
    files = (landing.where(~file_name(F.col("object_key")).startswith(LOAD_PREFIX))
             .groupBy("object_key").agg(first.alias("landed_at"), F.count(F.lit(1)).alias("deliveries"))
             .withColumn("captured_at", captured_at(file_name(F.col("object_key")))))
    later = lambda by, *within: (Window.partitionBy(*within).orderBy(F.desc(by))
                                 .rowsBetween(Window.unboundedPreceding, -1))
    times = (files.where(F.col("captured_at").isNotNull()).groupBy("captured_at").agg(F.min("landed_at").alias("landed"))
             .withColumn("day", F.to_date("captured_at")))
    days = times.groupBy("day").agg(F.min("landed").alias("landed")).select(
        "day", F.min("landed").over(later("day")).alias("after_day"))
    least = times.withColumn("same_day", F.min("landed").over(later("captured_at", "day"))).join(days, "day").select(
        "captured_at", F.least("same_day", "after_day").alias("least"))
    late = F.coalesce(F.col("least") < F.col("landed_at"), F.lit(False))
    return files.join(least, "captured_at", "left").select(
        "object_key", "captured_at", "landed_at",
        (F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("landed_at")) / 1e6).alias("lag_seconds"),
        F.when(F.col("captured_at").isNotNull(), late).alias("out_of_order"), "deliveries")


def delivered_files(landing: DataFrame) -> DataFrame:
    """The first delivery of every object key with its body: ``object_key, file_name, kind, body``."""
    routed = route_landing_files(landing).where("first").select("file_id", "file_name", "kind")
    return (landing.select("file_id", "object_key", "body").join(routed, "file_id")
            .select("object_key", "file_name", "kind", "body"))


def _numbered_lines(body: Column) -> Column:
    """Array of ``(line_no, line)`` for the non-empty lines of ``body``, numbered from 1."""
    lines = F.split(body, "\n")
    numbered = F.transform(lines, lambda x, i: F.struct((i + 1).cast("int").alias("line_no"),
                                                        x.alias("line")))
    return F.filter(numbered, lambda s: s.getField("line") != "")


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode delivered files into ``object_key, file_name, kind, line_no, line_index, line``.

    ``line_index`` counts non-empty lines of the file from 1; ``keep`` names
    further per-file columns to carry along.
    """
    exploded = files.select("object_key", "file_name", "kind", *keep,
                            F.posexplode(_numbered_lines(F.col("body"))).alias("_pos", "_l"))
    return exploded.select("object_key", "file_name", "kind", *keep,
                           F.col("_l.line_no").alias("line_no"),
                           (F.col("_pos") + 1).cast("bigint").alias("line_index"),
                           F.col("_l.line").alias("line"))


def _typed(line: Column, first_field: int) -> list[Column]:
    f = fields(line)

    def at(i: int) -> Column:
        return F.try_element_at(f, F.lit(first_field + i))

    return [at(0).alias("chart_code"), iso_date(at(1)).alias("week_ending"), at(2).alias("song"),
            at(3).alias("artists"), int32(at(4)).alias("sales")]


def read_full_load(landing: DataFrame) -> DataFrame:
    """Typed rows of all full-load lines: ``file_name, line_no`` and the five table columns.

    Missing trailing fields are null, extra fields are ignored and a value that
    is not a valid ISO date or 32-bit integer is null.
    """
    files = delivered_files(landing).where(F.col("kind") == "load")
    lines = file_lines(files)
    return lines.select("file_name", "line_no", *_typed(F.col("line"), 1))


def read_change_files(landing: DataFrame) -> DataFrame:
    """Typed change rows with ``seq`` numbering all lines by (file name, line number).

    Each file's offset is the number of non-empty lines in the files ordered
    before it; those per-file counts come from the array size of each body, so
    the numbering needs no global sort of the lines themselves.
    """
    files = delivered_files(landing).where(F.col("kind") == "change")
    files = files.withColumn("_sort_key", F.concat_ws("\u0000", "file_name", "object_key"))
    counts = files.select("_sort_key", F.size(_numbered_lines(F.col("body"))).cast("bigint")
                          .alias("_lines"))
    offsets = row_offsets(counts, "_sort_key", "_lines", "_offset").select("_sort_key", "_offset")
    # One offset row per file; AQE broadcasts it once its measured size is small.
    lines = file_lines(files.join(offsets, "_sort_key"), keep=("_offset",))
    f = fields(F.col("line"))
    return lines.select((F.col("_offset") + F.col("line_index")).alias("seq"), "file_name", "line_no",
                        F.try_element_at(f, F.lit(1)).alias("action"), *_typed(F.col("line"), 2))


def landed_changes(files: DataFrame) -> DataFrame:
    """All lines of delivered files that change the table: its columns, ``loaded``, ``action`` and ``at``.

    ``loaded`` marks rows of a full load, which have no action.  ``at`` is a text that
    sorts change lines by file name, then line, among any other files.
    """
    lines = file_lines(files)
    loaded = F.col("kind") == "load"
    f = fields(F.col("line"))
    at = [F.try_element_at(f, F.when(loaded, F.lit(i)).otherwise(F.lit(i + 1))) for i in range(1, len(ROW_COLUMNS) + 1)]
    values = [at[0], iso_date(at[1]), at[2], at[3], int32(at[4])]
    action = F.when(~loaded, F.try_element_at(f, F.lit(1)))
    order = F.concat_ws("\u0000", "file_name", "object_key", F.lpad(F.col("line_no").cast("string"), 10, "0"))
    return (lines.select(*[v.alias(c) for v, c in zip(values, ROW_COLUMNS)], loaded.alias("loaded"),
                         action.alias("action"), F.when(~loaded, order).otherwise("").alias("at"))
            .where(F.col("loaded") | F.col("action").isin(*ACTIONS)))


def bad_lines(landing: DataFrame) -> DataFrame:
    """Lines that fail their file's layout or types, with the first failing reason.

    Reasons in order: ``fields`` (count differs from 5 for a load line or 6 for
    a change line), ``date`` (a non-empty week_ending that is not an ISO date),
    ``sales`` (a non-empty sales that is not a 32-bit integer) and, for change
    lines, ``action`` (not exactly I, U or D).  ``mistyped`` tells whether a date
    or sales field fails its type, whatever the first reason is.
    """
    lines = file_lines(delivered_files(landing))
    raw = raw_fields(F.col("line"))
    f = fields(F.col("line"))
    shift = F.when(F.col("kind") == "change", F.lit(1)).otherwise(F.lit(0))
    expected = F.when(F.col("kind") == "change", F.lit(FIELD_COUNT["change"])).otherwise(
        F.lit(FIELD_COUNT["load"]))
    week = F.try_element_at(f, shift + 2)
    sales = F.try_element_at(f, shift + 5)
    action = F.try_element_at(f, F.lit(1))

    def non_empty(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    bad_week = F.coalesce(non_empty(week) & iso_date(week).isNull(), F.lit(False))
    bad_sales = F.coalesce(non_empty(sales) & int32(sales).isNull(), F.lit(False))
    reason = (F.when(F.size(raw) != expected, F.lit("fields"))
              .when(bad_week, F.lit("date"))
              .when(bad_sales, F.lit("sales"))
              .when((F.col("kind") == "change") & ~F.coalesce(action.isin(*ACTIONS), F.lit(False)),
                    F.lit("action")))
    return (lines.select("file_name", "line_no", "kind", "line", reason.alias("reason"),
                         (bad_week | bad_sales).alias("mistyped"))
            .where(F.col("reason").isNotNull()))
