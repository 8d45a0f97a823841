"""Catalogue of the batch jobs, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from applens.plans import audits, builds, deliveries, features, history, keyed_tables, models, outcomes, profiles, proposals, release, reports, scorecards, source_history

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (reports, profiles, audits, history, deliveries, proposals, scorecards, builds, keyed_tables, source_history, features, models, outcomes, release)


def catalogue() -> dict[str, Job]:
    """Every public job function of ``(spark, source_dir)``, keyed by its name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[: fn.__code__.co_argcount]) if hasattr(fn, "__code__") else []
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def describe(fn: Job) -> str:
    """First line of a job's documentation."""
    return (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
