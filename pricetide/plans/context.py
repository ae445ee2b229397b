"""Shared inputs of the report jobs: cleaned lookups, facts and rollup days.

Reports also run on a store that a sync or a load keeps. They then read its lookups
and its rollup, which reaches back further than the stored observations, and scan
those only where a report needs single premises.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import rollup as ru
from pricetide.operators import triage
from pricetide.session import apply_job_conf
from pricetide.sources.lookups import clean_items, clean_premises
from pricetide.sources.tables import Tables
from pricetide.sources.warehouse import FACTS, ITEMS, PREMISES, ROLLUP, Warehouse

_UNSET = object()


class PriceData:
    """The tables of one warehouse directory, with the derived inputs every
    report shares. Derived scalars (the latest rollup day) are computed once
    and then used as literal filters, so they reach the Parquet scan."""

    def __init__(self, spark: SparkSession, base_dir: str | None, tables: Tables | None = None):
        self.spark = apply_job_conf(spark)
        self.tables = tables or Tables(spark, base_dir)
        kept = None if tables else Warehouse(spark, base_dir)
        self.store = kept if kept and kept.exists(ROLLUP) else None
        self._last_day = _UNSET

    @cached_property
    def items(self) -> DataFrame:
        return self.store.read(ITEMS) if self.store else clean_items(self.tables.item_lines())

    @cached_property
    def premises(self) -> DataFrame:
        return self.store.read(PREMISES) if self.store else clean_premises(self.tables.premise_lines())

    def facts(self) -> DataFrame:
        return self.store.read(FACTS) if self.store else self.tables.facts()

    def last_day(self) -> dt.date | None:
        """Greatest date of the daily rollup over the stored facts."""
        if self._last_day is _UNSET:
            self._last_day = self._last_stored_day() if self.store else ru.last_rollup_day(self.facts(), self.premises)
        return self._last_day

    def _last_stored_day(self) -> dt.date | None:
        months = self.store.held_months(ROLLUP)
        newest = self.rollup().where(F.col("period") == max(months, default=""))
        return newest.agg(F.max("date").alias("d")).first()["d"]

    def rollup(self) -> DataFrame:
        if self.store:
            return self.store.read(ROLLUP).select(*ru.ROLLUP_COLUMNS)
        return ru.daily_rollup(self.facts(), self.premises)

    def rollup_between(self, first: dt.date | None, last: dt.date | None) -> DataFrame:
        if self.store:
            days = self.rollup()
            return days.where(F.lit(False)) if first is None or last is None else ru.days_between(days, first, last)
        facts = self.facts()
        if first is None or last is None:
            facts = facts.where(F.lit(False))
        else:
            facts = ru.days_between(facts, first, last)
        return ru.daily_rollup(facts, self.premises)

    def day_rows(self, day: dt.date | None = None) -> DataFrame:
        """Rollup rows of one day (default: the latest rollup day)."""
        day = self.last_day() if day is None else day
        return self.rollup_between(day, day)

    def day_facts(self, day: dt.date | None = None) -> DataFrame:
        day = self.last_day() if day is None else day
        if day is None:
            return self.facts().where(F.lit(False))
        return ru.days_between(self.facts(), day, day)

    def window_rows(self, days: int) -> DataFrame:
        """Rollup rows of the last `days` days up to the latest day, inclusive."""
        last = self.last_day()
        first = None if last is None else last - dt.timedelta(days=days)
        return self.rollup_between(first, last)

    def classified(self) -> DataFrame:
        lines = triage.distinct_lines(self.tables.price_lines())
        return triage.classify_lines(lines, self.items, self.premises)
