"""Carrying out deletion requests under privacy law."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.functions.keys import plain_key
from applens.schema import KEY, OUTCOMES, TABLES
from applens.sources.output import output_root, write_output, written_once
from applens.sources.tables import read_source_table


def erase_applicants(
    spark: SparkSession, source_dir: str, requests: DataFrame, output_dir: str | None = None, tables: tuple[str, ...] = (*TABLES, OUTCOMES)
) -> DataFrame:
    """Write every table without the requested persons and report what was erased.

    ``requests`` holds their keys; white space around a key and lost leading zeros
    make no difference, on either side. All other rows are written as they are, as
    new versions under ``output_dir``, one folder per table; the delivered files
    themselves stay and are for their owner to delete. Fails if a written table
    still holds a requested person. Returns table_name, rows_before, rows_erased,
    rows_left and persons_erased.
    """
    root = output_dir or output_root(spark, "applicant_erasure", source_dir)
    persons = written_once(requests.select(plain_key(KEY).alias("person")).where("person is not null").distinct(), "erasure_requests")
    report = []
    for t in tables:
        rows = read_source_table(spark, source_dir, t)
        named = rows.withColumn("person", plain_key(KEY))
        left = spark.read.schema(rows.schema).parquet(write_output(named.join(persons, "person", "left_anti").select(*rows.columns), f"{root}/{t}"))
        if not left.withColumn("person", plain_key(KEY)).join(persons, "person", "left_semi").isEmpty():
            raise RuntimeError(f"{t} still holds persons to be erased")
        erased = named.join(persons, "person", "left_semi").groupBy("person").agg(F.count("*").alias("rows"))
        counted = erased.unionByName(left.agg(F.count("*").alias("rows")), allowMissingColumns=True).groupBy().agg(
            F.sum("rows").alias("rows_before"),
            F.coalesce(F.sum(F.when(F.col("person").isNotNull(), F.col("rows"))), F.lit(0)).alias("rows_erased"),
            F.sum(F.when(F.col("person").isNull(), F.col("rows"))).alias("rows_left"),
            F.count("person").alias("persons_erased"),
        )
        report.append(counted.select(F.lit(t).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, report)
