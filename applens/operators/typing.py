"""Typing a source table: measures from text to numbers, everything else as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.functions.number import finite, parse_decimal
from applens.schema import CATEGORY, KEY, LOAD_TS, TABLE_MEASURES


def coerce_numeric(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each of ``columns`` by its value read as a finite double (or null).

    Two projections: the first parses each text once, the second nulls
    overflowing values. Catalyst keeps them apart (it does not inline the
    regular expression twice) and prunes the columns a later step does not use.
    """
    wanted = set(columns)
    parsed = df.select([parse_decimal(c).alias(c) if c in wanted else F.col(c) for c in df.columns])
    return parsed.select([finite(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def typed_table(df: DataFrame, table: str) -> DataFrame:
    """A source table bound by name: key, measures as numbers, category, load time.

    Columns that ``df`` lacks are left out, so a reader may pick those it needs.
    """
    measures = [m for m in TABLE_MEASURES[table] if m in df.columns]
    rest = [c for c in (CATEGORY, LOAD_TS[table]) if c in df.columns]
    parsed = df.select(F.col(KEY), *[parse_decimal(m).alias(m) for m in measures], *[F.col(c) for c in rest])
    return parsed.select(F.col(KEY), *[finite(m).alias(m) for m in measures], *[F.col(c) for c in rest])
