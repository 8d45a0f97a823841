"""Applicant data for outside analysts, in groups that single nobody out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators.cells import into_cells
from applens.plans.applicants import clean_rows_of
from applens.plans.history import latest_of_table, snapshot_from_latest
from applens.schema import TABLES, TARGET
from applens.sources.output import output_root, write_output, written_once
from applens.sources.tables import read_source_tables

# Measures by which applicants could be recognised, and their names in the release.
RECOGNISED_BY = {"ESTIMATIVARENDA": "income", "IDHMUNICIPIO": "idh", "DISTZONARISCO": "risk_distance", "QTDEMAIL": "emails"}


def _best_cut(values: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray | None:
    """Which rows lie below the most even cut on one column that leaves ``least`` on both sides, if there is one."""
    best, found = 0, None
    for column in values.T:
        order = np.argsort(column, kind="stable")
        below = np.cumsum(weights[order])[:-1]
        smaller = np.minimum(below, weights.sum() - below) * (np.diff(column[order]) > 0)
        if len(smaller) and smaller.max() >= max(least, best + 1):
            at = smaller.argmax()
            best, found = smaller[at], column <= column[order[at]]
    return found


def indivisible_groups(values: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
    """A group number per row: groups are halved until no cut leaves ``least`` on both sides."""
    groups, open_groups, count = np.zeros(len(values), int), [np.arange(len(values))], 0
    while open_groups:
        rows = open_groups.pop()
        below = _best_cut(values[rows], weights[rows], least)
        if below is None:
            groups[rows], count = count, count + 1
        else:
            open_groups += [rows[below], rows[~below]]
    return groups


def anonymous_groups(applicants: DataFrame, measures: dict[str, str] = RECOGNISED_BY, least: int = 10, most: int = 8192) -> DataFrame:
    """Groups of at least ``least`` applicants with their ranges of ``measures`` and their outcomes.

    Groups are parted by limits on single measures, so no applicant fits into the
    ranges of another group and equal applicants stay together; none could be parted
    further. Equal applicants are counted first. Cells of at most ``most`` different
    ones are then finished each in one task. A cell is always small enough: where no
    cut is left, fewer than ``2 * least`` applicants differ from the rest in any measure.
    Fewer than ``least`` applicants give no rows.
    """
    columns, counts = list(measures), ["applicants", "paid", "unpaid"]
    alike = applicants.groupBy(*columns).agg(
        F.count("*").alias("applicants"), F.count_if(F.col(TARGET) == 0).alias("paid"), F.count_if(F.col(TARGET) == 1).alias("unpaid")
    )
    celled = into_cells(written_once(alike, "release_points"), columns, most, least, "applicants")
    ranges = [f"{name}_{end}" for name in measures.values() for end in ("min", "max")]

    def finish(cell: pd.DataFrame) -> pd.DataFrame:
        group = indivisible_groups(cell[columns].to_numpy(float), cell["applicants"].to_numpy(), least)
        parts = cell.groupby(group)
        spans = {f"{name}_{end}": getattr(parts[c], end)() for c, name in measures.items() for end in ("min", "max")}
        return pd.DataFrame(spans | {c: parts[c].sum() for c in counts})[ranges + counts]

    schema = ", ".join([f"{c} double" for c in ranges] + [f"{c} long" for c in counts])
    return celled.groupBy("cell").applyInPandas(finish, schema).where(F.col("applicants") >= least)


def anonymised_release_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current clean applicants as groups of ten or more, as fine as that allows."""
    frames = read_source_tables(spark, source_dir)
    clean = clean_rows_of(snapshot_from_latest({t: latest_of_table(frames[t], t) for t in TABLES}))
    path = write_output(anonymous_groups(clean), output_dir or output_root(spark, "anonymised_release_build", source_dir))
    return spark.read.parquet(path)
