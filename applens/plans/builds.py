"""Jobs that write tables: typed raw rows, clean rows with a quarantine,
de-duplicated source copies, a CSV round trip, and the full reports run from
Parquet or CSV deliveries.

Writes go through :func:`applens.sources.output.write_output`: each run adds a
new version that readers see only once it is complete, so a rerun after a
stop leaves exactly one visible copy and nothing is deleted.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.rules import DEFAULT_RULES, Rule, broken_rules, keep_passing
from applens.plans.applicants import applicant_rows, register_views, with_measure_array
from applens.plans import profiles, reports
from applens.schema import CATEGORY, KEY, LOAD_TS, TABLES, TABLE_TEXT_COLUMNS, TARGET
from applens.sources.csv import read_csv_table, write_csv_table
from applens.sources.output import output_root, write_output
from applens.sources.tables import read_source_tables

log = logging.getLogger(__name__)

VALIDATION = "validation"
BROKEN = "broken_rules"
MALFORMED = "malformed_record"


def applicant_raw_table_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Join the five source tables, read measures as numbers and write the typed table.

    The written table holds the 66 measures as double columns of their own
    names; the returned rows (read back from it) carry them as one array.
    Fails, naming the columns, when a non-key column occurs in two tables.
    """
    raw = applicant_rows(read_source_tables(spark, source_dir))
    path = write_output(raw, output_dir or output_root(spark, "applicant_raw_table_build", source_dir))
    return with_measure_array(spark.read.parquet(path))


def validate_and_write(
    raw: DataFrame, path: str, rules: tuple[Rule, ...] = DEFAULT_RULES
) -> tuple[str, object]:
    """Write raw rows split into clean and quarantined rows, in one pass.

    The output is partitioned by ``validation`` (``clean`` or ``quarantine``);
    quarantined rows carry the names of the rules they broke.
    """
    broken = broken_rules(rules)
    labelled = raw.withColumn(BROKEN, broken).withColumn(
        VALIDATION, F.when(F.size(F.col(BROKEN)) == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    return write_output(labelled, path, partition_by=[VALIDATION]), labelled.schema


def read_validated(spark: SparkSession, version: str, part: str, schema=None) -> DataFrame:
    """The ``clean`` or ``quarantine`` rows of a validated output version."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(version).where(F.col(VALIDATION) == F.lit(part))
    return df.drop(VALIDATION) if part == "quarantine" else df.drop(VALIDATION, BROKEN)


def applicant_clean_table_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate raw rows with the 13 rules: write clean rows and a quarantine.

    Writes the raw, kept and rejected row counts as the table ``counts`` beside
    them and returns the clean rows.
    """
    raw = applicant_rows(read_source_tables(spark, source_dir))
    root = output_dir or output_root(spark, "applicant_clean_table_build", source_dir)
    version, schema = validate_and_write(raw, root)
    counts = spark.read.schema(schema).parquet(version).groupBy(VALIDATION).count().collect()
    by_part = {r[VALIDATION]: r["count"] for r in counts}
    kept, rejected = by_part.get("clean", 0), by_part.get("quarantine", 0)
    counted = spark.createDataFrame([(kept + rejected, kept, rejected)], "raw_rows long, kept_rows long, rejected_rows long")
    write_output(counted.coalesce(1), f"{root}/counts")
    log.info("validated %d raw rows: %d kept, %d rejected (%s)", kept + rejected, kept, rejected, version)
    return with_measure_array(read_validated(spark, version, "clean", schema))


def exact_duplicate_removal(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each source table without exact repeated rows; report rows written."""
    root = output_dir or output_root(spark, "exact_duplicate_removal", source_dir)
    frames = read_source_tables(spark, source_dir)
    results = []
    for t in TABLES:
        path = write_output(frames[t].dropDuplicates(), f"{root}/{t}")
        results.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(t).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, results)


def roundtrip_mismatches(read: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row: read rows not matched one-to-one by an equal delivered row."""
    cols = delivered.columns
    tagged = read.select(*cols, F.lit(1).alias("_r"), F.lit(0).alias("_d")).unionByName(
        delivered.select(*cols, F.lit(0).alias("_r"), F.lit(1).alias("_d"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_r").alias("_r"), F.sum("_d").alias("_d"))
    return per_row.agg(
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_d"), F.lit(0))), F.lit(0)).cast("long").alias("mismatches"),
    )


def csv_source_roundtrip(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every source table as header CSV into a new folder, read it back by
    header name, and count read rows that do not match a delivered row."""
    root = f"{output_dir or output_root(spark, 'csv_source_roundtrip', source_dir)}/run-{uuid.uuid4().hex}"
    frames = read_source_tables(spark, source_dir)
    results = []
    for t in TABLES:
        delivered = frames[t]
        path = f"{root}/{t}"
        write_csv_table(delivered, path)
        back = read_csv_table(spark, path, delivered.columns, timestamp_columns=[LOAD_TS[t]])
        results.append(roundtrip_mismatches(back, delivered).select(F.lit(t).alias("table_name"), "rows_read", "mismatches"))
    return reduce(DataFrame.unionByName, results)


def land_csv_delivery(spark: SparkSession, csv_dir: str, path: str) -> dict[str, DataFrame]:
    """Store the five CSV tables of a delivery under ``path`` as Parquet, for all later reads.

    Records that do not fit their table's header are kept apart, whole, and their
    number per table is written as the table ``malformed``.
    """
    frames, counts = {}, []
    for t in TABLES:
        rows = read_csv_table(
            spark, f"{csv_dir}/{t}.csv", [KEY, *TABLE_TEXT_COLUMNS[t], LOAD_TS[t]], [LOAD_TS[t]], malformed=MALFORMED
        )
        placed = rows.withColumn("fits", F.col(MALFORMED).isNull())
        version = write_output(placed, f"{path}/{t}", partition_by=["fits"])
        stored = spark.read.schema(placed.schema).parquet(version)
        frames[t] = stored.where("fits").drop("fits", MALFORMED)
        counts.append(stored.agg(F.count_if(~F.col("fits")).alias("records")).select(F.lit(t).alias("table_name"), "records"))
    write_output(reduce(DataFrame.unionByName, counts).coalesce(1), f"{path}/malformed")
    return frames


def _values(report: str, df: DataFrame, text_key: str | None = None, key_a: str | None = None, key_b: str | None = None) -> DataFrame:
    """One row per result row and column that is no key: the column's name as ``metric``, and its ``value``."""
    keys = {"text_key": (text_key, "string"), "key_a": (key_a, "double"), "key_b": (key_b, "double")}
    labels = [(F.col(c) if c else F.lit(None)).cast(kind).alias(name) for name, (c, kind) in keys.items()]
    metrics = [c for c in df.columns if c not in (text_key, key_a, key_b)]
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics]
    return df.select(F.lit(report).alias("report"), *labels, F.inline(F.array(*pairs)))


def csv_delivery_reports(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """From five header CSV files to the written raw and clean tables, the eight reports and the mean profile.

    ``csv_dir`` holds one CSV file or folder per source table. Writes, as new
    versions under ``output_dir``, the delivered tables, the typed raw and clean
    rows, the number of malformed records and the results, and names raw and clean
    rows for SQL. Returns the results, one row per report row and value.
    """
    root = output_dir or output_root(spark, "csv_delivery_reports", csv_dir)
    raw, clean = _raw_and_clean(land_csv_delivery(spark, csv_dir, f"{root}/delivered"), root)
    results = [
        _values("orientation_counts", reports.orientation_counts_of(clean), text_key=CATEGORY),
        _values("email_count_range", reports.email_count_range_of(clean)),
        _values("high_income_count", reports.high_income_count_of(clean)),
        _values("welfare_count", reports.welfare_count_of(clean)),
        _values("public_servant_household_share", reports.public_servant_household_share_of(clean)),
        _values("idh_band_shares", reports.band_shares_of(clean), key_a="band_lo"),
        _values("near_risk_high_income_count", reports.near_risk_high_income_count_of(clean)),
        _values("partner_outcome_report", reports.partner_outcome_counts_of(clean), key_a=reports.PARTNER, key_b=TARGET),
        _values("raw_column_means_profile", profiles.column_means_of(raw), text_key="column_name"),
    ]
    return spark.read.parquet(write_output(reduce(DataFrame.unionByName, results).coalesce(1), f"{root}/results"))


def _long(report: str, df: DataFrame, item_cols: list[str], value_cols: list[str]) -> DataFrame:
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols]) if item_cols else F.lit(None).cast("string")
    rows = [
        F.struct(
            F.lit(report).alias("report"),
            (F.concat_ws("|", item, F.lit(v)) if item_cols else F.lit(v)).alias("item"),
            F.col(v).cast("string").alias("value"),
        )
        for v in value_cols
    ]
    return df.select(F.inline(F.array(*rows)))


def _raw_and_clean(frames: dict[str, DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """Raw and clean rows, written once under ``root`` and named for SQL."""
    raw = applicant_rows(frames)
    spark, columns = raw.sparkSession, raw.schema
    raw = spark.read.schema(columns).parquet(write_output(raw, f"{root}/raw"))
    clean = spark.read.schema(columns).parquet(write_output(keep_passing(raw), f"{root}/clean"))
    register_views(raw, clean)
    return raw, clean


def applicant_reports_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Entry point: build raw and clean rows once, then run the eight reports and the profile.

    Both are written once and named for SQL; every report then reads only its
    own columns from those tables.
    Returns every report value as ``(report, item, value)`` text rows.
    """
    root = output_dir or output_root(spark, "applicant_reports_run", source_dir)
    raw, clean = _raw_and_clean(read_source_tables(spark, source_dir), root)
    parts = [
        _long("orientation_counts", reports.orientation_counts_of(clean), ["ORIENTACAO_SEXUAL"], ["n"]),
        _long("email_count_range", reports.email_count_range_of(clean), [], ["min_value", "max_value"]),
        _long("high_income_count", reports.high_income_count_of(clean), [], ["n"]),
        _long("welfare_count", reports.welfare_count_of(clean), [], ["n"]),
        _long("non_null_counts", reports.non_null_counts_of(raw), ["column_name"], ["n"]),
        _long("public_servant_household_share", reports.public_servant_household_share_of(clean), [], ["n", "total", "pct"]),
        _long("idh_band_shares", reports.band_shares_of(clean), ["band_lo", "band_hi"], ["n", "total", "pct"]),
        _long("near_risk_high_income_count", reports.near_risk_high_income_count_of(clean), [], ["n"]),
        _long("partner_outcome_counts", reports.partner_outcome_counts_of(clean), ["SOCIOEMPRESA", "TARGET"], ["n"]),
        _long("raw_column_means", profiles.column_means_of(raw), ["column_name"], ["mean"]),
    ]
    combined = reduce(DataFrame.unionByName, parts)
    return spark.read.parquet(write_output(combined.coalesce(1), f"{root}/reports"))
