"""Row validation rules and the filters built from them.

A rule is a condition on one numeric column. A row passes a rule only when the
condition is true: a null (missing or unparseable text) fails every rule.
Rules are plain data, so callers can pass their own lists; each keeps the
name under which validation reports list it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``column op value``; ``op`` is one of ``>``, ``<``, ``in``."""

    name: str
    column: str
    op: str
    value: float | tuple[float, ...]

    def condition(self) -> Column:
        c = F.col(self.column)
        if self.op == ">":
            raw = c > F.lit(self.value)
        elif self.op == "<":
            raw = c < F.lit(self.value)
        elif self.op == "in":
            raw = c.isin(*[F.lit(float(v)) for v in self.value])
        else:
            raise ValueError(f"unknown rule operator {self.op!r}")
        return F.coalesce(raw, F.lit(False))


def positive(column: str) -> Rule:
    return Rule(f"{column} > 0", column, ">", 0.0)


def in_domain(column: str, values: tuple[float, ...] = (0.0, 1.0)) -> Rule:
    listed = ",".join(f"{v:g}" for v in values)
    return Rule(f"{column} in ({listed})", column, "in", values)


def below(column: str, bound: float) -> Rule:
    return Rule(f"{column} < {bound:g}", column, "<", bound)


def above(column: str, bound: float) -> Rule:
    return Rule(f"{column} > {bound:g}", column, ">", bound)


# Count, income and year columns that must be strictly positive.
POSITIVE_COLUMNS = (
    "QTDEMAIL", "ESTIMATIVARENDA", "QTDDECLARACAO10", "QTDDECLARACAOREST10",
    "QTDDECLARACAOPAGAR10", "ANOSULTIMARESTITUICAO", "ANOSULTIMADECLARACAO",
    "ANOSULTIMADECLARACAOPAGAR", "DISTZONARISCO",
)
# Flags that must be coded 0 or 1.
FLAG_COLUMNS = ("BOLSAFAMILIA", "FUNCIONARIOPUBLICOCASA")
# The municipal development index lies strictly between these bounds.
IDH_COLUMN = "IDHMUNICIPIO"
IDH_LOW, IDH_HIGH = 0.0, 100.0

POSITIVE_RULES = tuple(positive(c) for c in POSITIVE_COLUMNS)
FLAG_RULES = tuple(in_domain(c) for c in FLAG_COLUMNS)
IDH_RULES = (above(IDH_COLUMN, IDH_LOW), below(IDH_COLUMN, IDH_HIGH))

# The 13 cleaning rules applied to raw applicant rows.
DEFAULT_RULES = POSITIVE_RULES + FLAG_RULES + IDH_RULES


def passes_all(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """True when a row passes every rule (true for an empty list)."""
    if not rules:
        return F.lit(True)
    return reduce(and_, [r.condition() for r in rules])


def keep_passing(df: DataFrame, rules: tuple[Rule, ...] | list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows passing every rule, values unchanged.

    One conjunction of per-column conditions: Catalyst pushes each condition
    below the join to the table holding its column.
    """
    return df.where(passes_all(rules))


def filter_positive(df: DataFrame, columns: tuple[str, ...] = POSITIVE_COLUMNS) -> DataFrame:
    """Rows whose ``columns`` are all strictly positive."""
    return keep_passing(df, [positive(c) for c in columns])


def filter_in_domain(
    df: DataFrame, columns: tuple[str, ...] = FLAG_COLUMNS, values: tuple[float, ...] = (0.0, 1.0)
) -> DataFrame:
    """Rows whose ``columns`` each hold one of ``values``."""
    return keep_passing(df, [in_domain(c, values) for c in columns])


def filter_range(df: DataFrame, column: str = IDH_COLUMN, lo: float = IDH_LOW, hi: float = IDH_HIGH) -> DataFrame:
    """Rows with ``lo < column < hi`` (both ends excluded)."""
    return keep_passing(df, [above(column, lo), below(column, hi)])


def broken_rules(rules: tuple[Rule, ...] | list[Rule] = DEFAULT_RULES) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.filter(
        F.array(*[F.when(~r.condition(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def rules_broken_count(rules: tuple[Rule, ...] | list[Rule] = DEFAULT_RULES) -> Column:
    """Number of rules a row breaks."""
    return reduce(lambda a, b: a + b, [(~r.condition()).cast("int") for r in rules])
