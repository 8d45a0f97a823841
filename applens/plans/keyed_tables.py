"""Source tables stored by key, for jobs that join them again and again.

The typed tables are bucketed by the applicant key and registered under stable
names. Spark then joins and groups them by key without shuffling a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.skew import find_hot_keys
from applens.operators.typing import typed_table
from applens.schema import BASIC, KEY, LOAD_TS, TABLES
from applens.sources.output import new_version_path, output_root
from applens.sources.tables import read_source_tables

KEYED_PREFIX = "keyed_"
# Facts older than this many days when a proposal was recorded are outdated.
OUTDATED_DAYS = 90


def store_by_key(df: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` bucketed by key as a new version under ``path`` and register it as the table ``name``.

    Each bucket is one file, written by one task. Rows of a key that holds a large
    share of the table are written by several tasks, into further files of its bucket.
    """
    hot = [h.key for h in find_hot_keys([df.select(KEY)], KEY)]
    dealt = df.repartition(buckets, KEY)
    if hot:
        frequent = F.coalesce(F.col(KEY).isin(hot), F.lit(False))
        dealt = df.where(~frequent).repartition(buckets, KEY).unionByName(df.where(frequent).repartition(buckets))
    writer = dealt.write.format("parquet").bucketBy(buckets, KEY).mode("overwrite")
    writer.option("path", new_version_path(path)).saveAsTable(name)  # earlier versions' files stay
    return df.sparkSession.table(name)


def outdated_facts_of(tables: dict[str, DataFrame], days: int = OUTDATED_DAYS) -> DataFrame:
    """Keys of the basic table with the other tables that lack them or whose newest record is too old.

    A record is outdated if it was loaded more than ``days`` times 24 hours before
    the key's latest proposal.
    """
    newest = [tables[t].groupBy(KEY).agg(F.max(LOAD_TS[t]).alias(t)) for t in TABLES]
    known = reduce(lambda a, b: a.join(b, KEY, "left"), newest)
    others = sorted(t for t in TABLES if t != BASIC)

    def named(condition) -> F.Column:
        return F.filter(F.array(*[F.when(condition(t), F.lit(t)) for t in others]), lambda name: name.isNotNull())

    age = {t: F.unix_micros(BASIC) - F.unix_micros(t) for t in others}
    listed = known.select(
        KEY,
        F.col(BASIC).alias("proposal_time"),
        named(lambda t: F.col(t).isNull()).alias("missing_tables"),
        named(lambda t: age[t] > days * 86_400_000_000).alias("outdated_tables"),
    )
    return listed.where((F.size("missing_tables") > 0) | (F.size("outdated_tables") > 0))


def keyed_source_tables_build(spark: SparkSession, source_dir: str, output_dir: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store the five typed source tables by key; list the applicants whose facts are missing or outdated.

    The tables are registered as ``keyed_applicant_basic`` and so on in the
    session's catalogue; a rerun replaces them. Every bucket of every table should
    fit one task; ``buckets`` is ``spark.sql.shuffle.partitions`` by default.
    """
    root = output_dir or output_root(spark, "keyed_source_tables_build", source_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = read_source_tables(spark, source_dir)
    stored = {t: store_by_key(typed_table(frames[t], t), f"{KEYED_PREFIX}{t}", f"{root}/{t}", buckets) for t in TABLES}
    return outdated_facts_of(stored)
