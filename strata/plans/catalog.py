"""Every report and table by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (bills, incremental, installments, learning, open_debt, parties, people, quality, refresh, row_accounting,
                          sales, star_schema, statement, tracker)
from strata.streaming import jobs

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [tracker, bills, statement, installments, people, sales, quality, learning, open_debt, parties, row_accounting, star_schema]
_EXTRA: dict[str, Query] = {
    "silver_refresh": refresh.silver_refresh,
    "gold_publish": refresh.gold_publish,
    "installments_upsert": incremental.installments_upsert,
    "bills_incremental_merge": incremental.bills_incremental_merge,
    "daily_account_balances": jobs.daily_account_balances,
    "open_amounts_by_account": jobs.open_amounts_by_account,
}


def queries() -> dict[str, Query]:
    """Name -> function of (spark, source folder) for every query the package offers."""
    found: dict[str, Query] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith(("_", "build_", "train_")) and getattr(fn, "__module__", "")
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "source_dir")):
                found[name] = fn
    found.update(_EXTRA)
    return dict(sorted(found.items()))
