"""Joining the source tables on the applicant key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from applens.operators.skew import SALT, HotKey, add_salt, find_hot_keys

CLASH_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("tables", ArrayType(StringType(), False), False),
    ]
)


def column_clashes(columns_by_table: dict[str, list[str]], key: str) -> list[tuple[str, list[str]]]:
    """Non-key column names (compared upper-cased) found in two or more tables."""
    holders: dict[str, set[str]] = {}
    for table, columns in columns_by_table.items():
        for c in columns:
            name = c.upper()
            if name != key.upper():
                holders.setdefault(name, set()).add(table)
    return sorted((n, sorted(ts)) for n, ts in holders.items() if len(ts) > 1)


def column_clash_frame(spark: SparkSession, frames: dict[str, DataFrame], key: str) -> DataFrame:
    """The clashes of :func:`column_clashes` as a DataFrame, from schemas alone."""
    rows = column_clashes({t: df.columns for t, df in frames.items()}, key)
    return spark.createDataFrame(rows, CLASH_SCHEMA)


def check_no_clashes(frames: dict[str, DataFrame], key: str) -> None:
    """Raise ``ValueError`` naming every non-key column held by several tables."""
    clashes = column_clashes({t: df.columns for t, df in frames.items()}, key)
    if clashes:
        detail = "; ".join(f"{c} in {', '.join(ts)}" for c, ts in clashes)
        raise ValueError(f"column names occur in more than one table: {detail}")


def join_on_key(
    sides: list[DataFrame], key: str, hot_keys: list[HotKey] | None | str = "auto"
) -> DataFrame:
    """Inner equi-join of all ``sides`` on ``key`` (a USING join: key once, first).

    Every combination of matching rows gives one output row, so repeated keys
    multiply. With ``hot_keys="auto"`` the keys holding a large share of some
    side are found from a sample and the join is salted so that no single task
    receives them all; pass a list to reuse a detection, or ``None`` to skip.
    """
    if hot_keys == "auto":
        hot_keys = find_hot_keys(sides, key)
    if not hot_keys:
        return reduce(lambda left, right: left.join(right, key, "inner"), sides)
    salted = [add_salt(df, key, i, hot_keys) for i, df in enumerate(sides)]
    joined = reduce(lambda left, right: left.join(right, [key, SALT], "inner"), salted)
    return joined.drop(SALT)


def select_in_order(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Project ``columns`` in the given order (bound by name)."""
    return df.select([F.col(c) for c in columns])
