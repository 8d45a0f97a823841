"""Predicates on the taxpayer key text (11 ASCII digits, leading zeros kept)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_key(key: Column | str) -> Column:
    """The key without white space around it and, if up to ten digits remain, with its lost leading zeros."""
    text = F.regexp_replace(_col(key), r"(?U)^\s+|\s+\z", "")
    return F.when(text.rlike(r"^[0-9]{1,10}\z"), F.lpad(text, 11, "0")).otherwise(text)


def key_is_well_formed(key: Column | str) -> Column:
    """Exactly eleven ASCII digits."""
    return F.coalesce(_col(key).rlike(r"^[0-9]{11}\z"), F.lit(False))


def key_is_short(key: Column | str) -> Column:
    """Only digits, but fewer than eleven of them (lost leading zeros)."""
    return F.coalesce(_col(key).rlike(r"^[0-9]{1,10}\z"), F.lit(False))


def key_is_spaced(key: Column | str) -> Column:
    """Starts or ends with white space."""
    return F.coalesce(_col(key).rlike(r"(?U)^\s|\s\z"), F.lit(False))


def key_is_zero(key: Column | str) -> Column:
    """The placeholder key made of eleven zeros."""
    return F.coalesce(_col(key) == F.lit("0" * 11), F.lit(False))
