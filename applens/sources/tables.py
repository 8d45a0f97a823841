"""Binding the five applicant source tables by name.

Tables are delivered as Parquet named after the table
(``<dir>/applicant_basic.parquet`` and so on) or as header CSV (``.csv``). Columns are always selected by
name, never by position, so reordered or extra columns change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.schema import KEY, LOAD_TS, TABLE_TEXT_COLUMNS, TABLES
from applens.sources.csv import read_csv_table


def source_path(source_dir: str, table: str) -> str:
    """Path of a source table inside a delivery folder."""
    return os.path.join(source_dir, f"{table}.parquet")


def source_format(spark: SparkSession, source_dir: str, table: str) -> str:
    """``csv`` if the table is delivered as header CSV only, else ``parquet``."""
    csv = os.path.join(source_dir, f"{table}.csv")
    return "csv" if not _exists(spark, source_path(source_dir, table)) and _exists(spark, csv) else "parquet"


def read_files(spark: SparkSession, paths: list[str], table: str, fmt: str) -> DataFrame:
    """Files or folders of one source table (text fields, timestamp load time)."""
    if fmt == "csv":
        return read_csv_table(spark, paths, [KEY, *TABLE_TEXT_COLUMNS[table], LOAD_TS[table]], [LOAD_TS[table]])
    return spark.read.parquet(*paths)


def listed_files(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Files of a source table: ``path``, and ``file``, which also tells size and time and so changes with the content.

    Spark lists the files; none is opened.
    """
    place = os.path.join(source_dir, f"{table}.{source_format(spark, source_dir, table)}")
    version = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
    return spark.read.format("binaryFile").load(place).select("path", version.alias("file"))


def read_source_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table as delivered."""
    fmt = source_format(spark, source_dir, table)
    return read_files(spark, [os.path.join(source_dir, f"{table}.{fmt}")], table, fmt)


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_source_tables(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = TABLES
) -> dict[str, DataFrame]:
    """The source tables of a delivery folder, keyed by table name."""
    return {t: read_source_table(spark, source_dir, t) for t in tables}
