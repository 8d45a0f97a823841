"""Header CSV as a source and a sink.

Written files quote every value, keep leading and trailing spaces, and leave
nulls as empty fields, so text such as ``' 7'``, ``'1,5'`` or a long
semicolon-joined run survives a round trip. Reading binds columns by the
header names, keeps every field as text and turns the load-time column back
into a timestamp; reordered or extra columns change nothing.

A record with more or fewer fields than the header has is malformed. Its fields
cannot be told apart, so it can be kept whole in a column of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Load times are written as UTC instants with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Files whose text holds line breaks are read by one task each; this keeps written files small.
_ROWS_PER_FILE = 500_000


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files into the new folder ``path``."""
    out = df.select(
        [
            F.date_format(F.col(f.name), TIMESTAMP_FORMAT).alias(f.name)
            if isinstance(f.dataType, TimestampType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def has_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether a quoted field of these files runs over the end of a line.

    Such a line holds an odd number of quotes. Lines are searched in parallel.
    """
    lines = spark.read.text(path)
    return not lines.where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | tuple[str, ...],
    timestamp_columns: list[str] | tuple[str, ...] = (),
    multi_line: bool | None = None,
    malformed: str | None = None,
) -> DataFrame:
    """Read header CSV text, bound by header name, as ``columns`` in that order.

    Every column is text except ``timestamp_columns``, parsed as timestamps (null
    if the text is none). A column missing from the header raises an error naming it.

    Files split over tasks unless text may hold line breaks. ``multi_line`` says
    whether it does; by default the files are searched first.
    ``malformed`` names a further column that holds the whole record where it has
    more or fewer fields than the header, and null elsewhere.
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=str(multi_line).lower())
    raw = reader.csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    if malformed:
        schema = StructType([StructField(c, StringType()) for c in (*raw.columns, malformed)])
        raw = reader.options(columnNameOfCorruptRecord=malformed, enforceSchema="false").schema(schema).csv(path)
    bound = [F.try_to_timestamp(F.col(c), F.lit(TIMESTAMP_FORMAT)).alias(c) if c in timestamp_columns else F.col(c) for c in columns]
    return raw.select(*bound, *([malformed] if malformed else []))
