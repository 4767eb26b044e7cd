"""CSV files with a header row: types inferred from all values, strings kept as they are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fields may hold commas, doubled quotes, line breaks and outer spaces; an unquoted empty field is null.
FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}
#: Stands for a quoted empty field while reading, as Spark would otherwise take it for null.
EMPTY = "\ue000empty\ue000"


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of the CSV files at ``path``, with the header's names and inferred types.

    Inference looks at every value and picks the narrowest type that holds them
    all.  ``types`` names columns whose type is known, such as an id that will
    outgrow 32 bits or a text column that may hold only digits.
    """
    reader = spark.read.options(**FORMAT, multiLine=True, emptyValue=EMPTY)
    inferred = reader.option("inferSchema", True).csv(path).schema
    known = {name: T.StructType.fromDDL(f"c {kind}")[0].dataType for name, kind in (types or {}).items()}
    schema = T.StructType([T.StructField(f.name, known.get(f.name, f.dataType)) for f in inferred])
    rows = reader.schema(schema).option("mode", "FAILFAST").csv(path)
    return rows.select(*[F.when(F.col(f"`{f.name}`") == EMPTY, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema])
