"""Split CSV lines held in a string column into typed fields, inside the JVM.

A field is separated by commas; a field in double quotes may hold commas and
doubled quotes (two quotes stand for one); an empty unquoted field is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import to_int32

# One comma-prefixed field: a quoted field with doubled quotes, or a run of non-commas.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def raw_fields(line: Column) -> Column:
    """The fields of ``line`` as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Null for an empty unquoted field; a quoted field loses its quotes and undoubles inner ones."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field == "", F.lit(None)).when(quoted, inner).otherwise(field)


def fields(line: Column) -> Column:
    """Array of field values of ``line``, unquoted, with nulls for empty fields."""
    return F.transform(raw_fields(line), unquote)


def iso_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text of a real calendar day as a date, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def int32(text: Column) -> Column:
    """Text of an optional sign and digits within the 32-bit range as int, else null."""
    return to_int32(text)
