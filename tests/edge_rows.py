"""Sixteen made-up joined applicant rows that sit on every rule and threshold edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from applens.operators.typing import coerce_numeric
from applens.schema import APPLICANT_COLUMNS, CATEGORY, KEY, LOAD_TS_COLUMNS, MEASURES

BASE = {
    CATEGORY: "HETERO",
    "QTDEMAIL": "2",
    "ESTIMATIVARENDA": "6000",
    "QTDDECLARACAO10": "1",
    "QTDDECLARACAOREST10": "1",
    "QTDDECLARACAOPAGAR10": "1",
    "ANOSULTIMARESTITUICAO": "1",
    "ANOSULTIMADECLARACAO": "1",
    "ANOSULTIMADECLARACAOPAGAR": "1",
    "BOLSAFAMILIA": "0",
    "FUNCIONARIOPUBLICOCASA": "0",
    "SOCIOEMPRESA": "0",
    "IDHMUNICIPIO": "75",
    "DISTZONARISCO": "100",
    "TARGET": "0.0",
}

CHANGES = {
    "e01": {},
    "e02": {"ESTIMATIVARENDA": "5000", "IDHMUNICIPIO": "10"},
    "e03": {"ESTIMATIVARENDA": "10000", "DISTZONARISCO": "5", "QTDEMAIL": "9", CATEGORY: "BI"},
    "e04": {
        "ESTIMATIVARENDA": "10001", "DISTZONARISCO": "4", "QTDEMAIL": "10", "SOCIOEMPRESA": "1",
        "TARGET": "1.0", "FUNCIONARIOPUBLICOCASA": "1", CATEGORY: "HOMO",
    },
    "e05": {"ESTIMATIVARENDA": "7000", "DISTZONARISCO": "1", "BOLSAFAMILIA": "1", "IDHMUNICIPIO": "9", CATEGORY: "PAN"},
    "e06": {CATEGORY: None, "TARGET": None},
    "e07": {"IDHMUNICIPIO": "0.75"},
    "e08": {"BOLSAFAMILIA": "1.0"},
    "e09": {"ESTIMATIVARENDA": "5000.5"},
    "e10": {"QTDEMAIL": "-9999"},
    "e11": {"QTDDECLARACAO10": "0"},
    "e12": {"IDHMUNICIPIO": "100"},
    "e13": {"FUNCIONARIOPUBLICOCASA": "2"},
    "e14": {"ESTIMATIVARENDA": None},
    "e15": {"ESTIMATIVARENDA": "abc"},
    "e16": {"ESTIMATIVARENDA": "NaN"},
}


def edge_rows(spark: SparkSession) -> DataFrame:
    """The sixteen rows as typed wide applicant rows (measures read as numbers)."""
    rows = []
    for key, change in CHANGES.items():
        values = {**BASE, **change}
        rows.append(tuple([key] + [values.get(c) for c in APPLICANT_COLUMNS[1:-len(LOAD_TS_COLUMNS)]] + [None] * len(LOAD_TS_COLUMNS)))
    text_schema = ", ".join(
        [f"{KEY} string"]
        + [f"{c} string" for c in APPLICANT_COLUMNS[1:-len(LOAD_TS_COLUMNS)]]
        + [f"{c} timestamp" for c in LOAD_TS_COLUMNS]
    )
    return coerce_numeric(spark.createDataFrame(rows, text_schema), MEASURES)
