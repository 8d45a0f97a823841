"""The wide applicant table: five sources joined on the key, measures as numbers.

*Raw rows* are the inner join of the five typed source tables on the exact
key text, one row per combination of matching rows. *Clean rows* are the raw
rows that pass every cleaning rule. Both are lazy DataFrames: a job that uses
three measures makes Spark read and convert only those columns, and the rule
conditions are pushed below the join to the table holding each column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.factorized import Side
from applens.operators.join import check_no_clashes, join_on_key, select_in_order
from applens.operators.rules import DEFAULT_RULES, Rule, keep_passing, passes_all
from applens.operators.skew import HotKey, find_hot_keys
from applens.operators.typing import typed_table
from applens.schema import APPLICANT_COLUMNS, CATEGORY, KEY, LOAD_TS_COLUMNS, MEASURE_TABLE, MEASURES, TABLES
from applens.sources.tables import read_source_tables

RAW_VIEW = "applicants_raw"
CLEAN_VIEW = "applicants"

_HOT_KEY_CACHE: dict[tuple, list[HotKey]] = {}


def _hot_keys_for(sides: list[DataFrame]) -> list[HotKey]:
    """Hot keys of the given sides, detected once per set of input files."""
    spark = sides[0].sparkSession
    try:
        files = tuple(tuple(sorted(df.inputFiles())) for df in sides)
    except Exception:
        files = None
    cache_key = (spark.sparkContext.applicationId, files)
    if files is None or cache_key not in _HOT_KEY_CACHE:
        found = find_hot_keys(sides, KEY)
        if files is None:
            return found
        _HOT_KEY_CACHE[cache_key] = found
    return _HOT_KEY_CACHE[cache_key]


def applicant_rows(
    frames: dict[str, DataFrame], hot_keys: list[HotKey] | None | str = "auto"
) -> DataFrame:
    """Raw applicant rows from the five source DataFrames (text as delivered).

    Fails, naming the columns, if a non-key column occurs in two tables.
    Columns: the key, the 66 measures as doubles, the category as stored and
    the five load times.
    """
    check_no_clashes(frames, KEY)
    typed = [typed_table(frames[t], t) for t in TABLES]
    if hot_keys == "auto":
        hot_keys = _hot_keys_for([frames[t].select(KEY) for t in TABLES])
    return select_in_order(join_on_key(typed, KEY, hot_keys), APPLICANT_COLUMNS)


def raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw applicant rows of a delivery folder."""
    return applicant_rows(read_source_tables(spark, source_dir))


def clean_rows_of(raw: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Raw rows passing every rule, values unchanged."""
    return keep_passing(raw, rules)


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean applicant rows of a delivery folder."""
    return clean_rows_of(raw_rows(spark, source_dir))


def with_measure_array(df: DataFrame) -> DataFrame:
    """Wide applicant rows as key, ``measures`` array (table order), category, load times."""
    return df.select(
        F.col(KEY),
        F.array(*[F.col(m) for m in MEASURES]).alias("measures"),
        F.col(CATEGORY),
        *[F.col(c) for c in LOAD_TS_COLUMNS],
    )


def register_views(raw: DataFrame, clean: DataFrame) -> None:
    """Name raw and clean rows for SQL, replacing earlier registrations."""
    raw.createOrReplaceTempView(RAW_VIEW)
    clean.createOrReplaceTempView(CLEAN_VIEW)


def count_sides(
    frames: dict[str, DataFrame],
    rules: tuple[Rule, ...] | None = DEFAULT_RULES,
    conditions: dict[str, object] | None = None,
    group_by: dict[str, list[str]] | None = None,
    counts: dict[str, dict[str, object]] | None = None,
    derive: dict[str, dict[str, object]] | None = None,
    sums: dict[str, dict[str, object]] | None = None,
    mins: dict[str, dict[str, object]] | None = None,
    maxs: dict[str, dict[str, object]] | None = None,
) -> list[Side]:
    """The five typed tables as sides of a factorised count over raw rows.

    With ``rules`` (the cleaning rules by default) each table keeps only rows
    passing the rules on its own columns, which makes the joined rows exactly
    the clean rows; ``rules=None`` counts raw rows. ``conditions`` add a
    condition per table; ``group_by`` and ``counts`` name grouping columns and
    conditional counts per table; ``derive`` adds computed columns (such as a
    band index) to a table's rows first.
    """
    check_no_clashes(frames, KEY)
    conditions, group_by, counts, derive = conditions or {}, group_by or {}, counts or {}, derive or {}
    sums, mins, maxs = sums or {}, mins or {}, maxs or {}
    sides = []
    for t in TABLES:
        rows = typed_table(frames[t], t)
        if t in derive:
            rows = rows.select("*", *[expr.alias(name) for name, expr in derive[t].items()])
        own = [r for r in (rules or ()) if MEASURE_TABLE.get(r.column) == t]
        keep = passes_all(own) if own else None
        if t in conditions:
            extra = F.coalesce(conditions[t], F.lit(False))
            keep = extra if keep is None else keep & extra
        sides.append(
            Side(
                rows,
                keep,
                list(group_by.get(t, [])),
                dict(counts.get(t, {})),
                dict(sums.get(t, {})),
                dict(mins.get(t, {})),
                dict(maxs.get(t, {})),
            )
        )
    return sides
