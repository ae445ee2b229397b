"""Report jobs: each takes a session and a warehouse directory and returns a
DataFrame. They only read; jobs that also update stored tables live in
`pricetide.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.numbers import div_round, from_units, units_to_decimal
from pricetide.operators import accounts as acc
from pricetide.operators import approx, ingest, labels, market, prices, retention, runs, series, triage
from pricetide.operators import watches as wt
from pricetide.operators.rollup import stated_observations
from pricetide.plans.context import PriceData
from pricetide.sources import lookups
from pricetide.sources.tables import Tables

SERIES_DAYS = 90
# Timestamp stamped on watches when no evaluation time is given.
DEFAULT_STAMP = dt.datetime(2026, 8, 1, 7, 15, 0)


# ---- lookups ---------------------------------------------------------------

def cleaned_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return PriceData(spark, base_dir).items


def cleaned_premises(spark: SparkSession, base_dir: str) -> DataFrame:
    return PriceData(spark, base_dir).premises


def lookup_triage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lookups.lookup_triage_counts(t.item_lines(), t.premise_lines())


def state_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.state_list(PriceData(spark, base_dir).premises)


def category_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.category_list(PriceData(spark, base_dir).items)


def display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return labels.display_names(d.items, d.premises)


# ---- triage of raw price lines ----------------------------------------------

def classify_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PriceData(spark, base_dir).classified().select(*triage.CLASSIFIED_COLUMNS)


def quarantine_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return triage.quarantine_reason(PriceData(spark, base_dir).classified())


def triage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return triage.triage_counts(d.classified(), d.tables.staged_files())


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return triage.unknown_codes(PriceData(spark, base_dir).classified())


def approx_distinct_keys_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_keys_per_file(triage.accepted_lines(PriceData(spark, base_dir).classified()))


def plan_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest.plan_files(t.staged_files(), t.runs())


# ---- upsert results (as DataFrames, nothing written) ---------------------------

def _winners(d: PriceData) -> DataFrame:
    return ingest.winning_lines(triage.accepted_lines(d.classified()), d.tables.staged_files())


def upserted_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after applying every staged price line (not written)."""
    d = PriceData(spark, base_dir)
    winners = _winners(d)
    return ingest.upsert(d.facts(), winners, ingest.touched_periods(winners))


def price_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return ingest.price_revisions(d.facts(), _winners(d))


def out_of_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    accepted = triage.accepted_lines(d.classified())
    newest = F.greatest(F.max("date"), F.lit(None).cast("date"))
    stored_last = d.facts().agg(F.max("date").alias("d")).first()["d"]
    new_last = accepted.agg(newest.alias("d")).first()["d"]
    last = max([x for x in (stored_last, new_last) if x is not None], default=None)
    start = None if last is None else last - dt.timedelta(days=retention.DEFAULT_KEEP_DAYS)
    return ingest.out_of_period_lines(accepted, d.tables.staged_files(), start)


# ---- rollup and price reads --------------------------------------------------

def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return PriceData(spark, base_dir).rollup()


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.latest_prices(d.day_rows(), d.items)


def latest_prices_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.latest_prices_by_state(d.day_rows(), d.items)


def search_items(spark: SparkSession, base_dir: str, term: str | None = "ka",
                 category: str | None = None) -> DataFrame:
    return prices.search_items(latest_prices(spark, base_dir), term, category)


def browse_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.browse_pages(latest_prices(spark, base_dir))


def price_series(spark: SparkSession, base_dir: str, days: int = SERIES_DAYS) -> DataFrame:
    prices.check_series_days(days)
    return prices.price_series(PriceData(spark, base_dir).window_rows(days))


def price_series_by_state(spark: SparkSession, base_dir: str, days: int = SERIES_DAYS) -> DataFrame:
    prices.check_series_days(days)
    return prices.price_series_by_state(PriceData(spark, base_dir).window_rows(days))


def national_daily_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.national_daily_average(PriceData(spark, base_dir).rollup())


def observed_prices_all_scopes(spark: SparkSession, base_dir: str,
                               day: str | dt.date | None = None) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.observed_prices_all_scopes(d.day_rows(wt.parse_day(day)))


def state_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.state_breakdown(PriceData(spark, base_dir).day_rows())


def state_bar_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.state_bar_widths(PriceData(spark, base_dir).day_rows())


def cheapest_premises(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.cheapest_premises(d.day_facts(), d.premises, k)


def cheapest_premises_by_state(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.cheapest_premises(d.day_facts(), d.premises, k, by_state=True)


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return prices.coverage_summary(stated_observations(d.facts(), d.premises), d.items, d.premises)


# ---- series metrics ------------------------------------------------------------

def _national_series(d: PriceData) -> DataFrame:
    return prices.price_series(d.window_rows(SERIES_DAYS))


def series_change(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    rows = d.window_rows(SERIES_DAYS)
    national = series.series_change(
        prices.price_series(rows).withColumn("scope", F.lit(None).cast("string")),
        ["item_code", "scope"],
    )
    by_state = series.series_change(
        prices.price_series_by_state(rows).withColumnRenamed("state", "scope"),
        ["item_code", "scope"],
    )
    return national.unionByName(by_state)


def series_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chart_points(_national_series(PriceData(spark, base_dir)))


def series_gridlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chart_gridlines(_national_series(PriceData(spark, base_dir)))


def series_tooltips(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.chart_tooltips(_national_series(PriceData(spark, base_dir)))


def suggested_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return _suggested(d, prices.observed_prices(d.day_rows()))


def _suggested(d: PriceData, observed: DataFrame) -> DataFrame:
    national = observed.where(F.col("scope").isNull()).select(
        "item_code", F.col("price_units").alias("n_units")
    )
    # One row per item and state of the state list, which is a scalar of names.
    states = lookups.state_list(d.premises).agg(F.collect_list("state")).scalar()
    scoped = national.withColumn("scopes", states).select("item_code", "n_units", F.explode("scopes").alias("scope"))
    state_prices = observed.where(F.col("scope").isNotNull()).select(
        "item_code", "scope", F.col("price_units").alias("s_units")
    )
    scoped = scoped.join(state_prices, ["item_code", "scope"], "left")
    ref = F.coalesce(F.col("s_units"), F.col("n_units"))
    rows = scoped.select(
        "item_code", "scope", ref.alias("r"), F.col("s_units").isNull().alias("used_national")
    ).unionByName(national.select(
        "item_code", F.lit(None).cast("string").alias("scope"), F.col("n_units").alias("r"),
        F.lit(True).alias("used_national"),
    ))
    return rows.select(
        "item_code", "scope",
        from_units(F.col("r"), 4).alias("reference"),
        "used_national",
        from_units(div_round(F.col("r") * F.lit(95), F.lit(10_000)), 2).alias("suggested"),
    )


def item_detail_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    day_rows = d.day_rows()
    latest = prices.latest_prices(day_rows, d.items)
    rows = d.window_rows(SERIES_DAYS)
    change = series.series_change(prices.price_series(rows), ["item_code"]).select(
        "item_code", "change_pct"
    )
    cheapest = prices.cheapest_premises(d.day_facts(), d.premises, 1).select(
        "item_code", F.col("premise_code").alias("cheapest_premise_code"),
        F.col("price").alias("cheapest_price"),
    )
    states = day_rows.groupBy("item_code").agg(F.count(F.lit(1)).alias("states"))
    observed = prices.observed_prices(day_rows)
    suggested = _suggested(d, observed).where(F.col("scope").isNull()).select("item_code", "suggested")
    return (
        latest.join(change, "item_code", "left")
        .join(cheapest, "item_code", "left")
        .join(states, "item_code", "left")
        .join(suggested, "item_code", "left")
        .select(
            "item_code", "item", F.col("avg_price").alias("national_avg"), "change_pct",
            "cheapest_premise_code", "cheapest_price",
            F.coalesce("states", F.lit(0)).cast("bigint").alias("states"), "suggested",
        )
    )


def approx_distinct_premises(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_premises(Tables(spark, base_dir).facts())


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return approx.price_quantiles(d.facts(), d.premises)


# ---- watches -------------------------------------------------------------------

def _assessed(d: PriceData, day: dt.date | None):
    day = d.last_day() if day is None else day
    observed = prices.observed_prices(d.day_rows(day))
    return day, wt.assess(d.tables.watches(), observed)


def evaluate_watches(spark: SparkSession, base_dir: str, day: str | dt.date | None = None) -> DataFrame:
    d = PriceData(spark, base_dir)
    e, assessed = _assessed(d, wt.parse_day(day))
    return wt.new_alerts(assessed, d.tables.alerts(), e)


def watch_evaluation_counts(spark: SparkSession, base_dir: str,
                            day: str | dt.date | None = None) -> DataFrame:
    d = PriceData(spark, base_dir)
    e, assessed = _assessed(d, wt.parse_day(day))
    created = wt.new_alerts(assessed, d.tables.alerts(), e)
    return wt.evaluation_counts(assessed, created, e)


def watchlist_view(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    _, assessed = _assessed(d, None)
    return wt.watchlist(assessed, d.items)


def alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    e, assessed = _assessed(d, None)
    created = wt.new_alerts(assessed, d.tables.alerts(), e)
    outbox = wt.alert_outbox(created, d.tables.watches(), d.tables.accounts(), d.items)
    return outbox.select(*wt.OUTBOX_COLUMNS)


def stamp_watch_notifications(spark: SparkSession, base_dir: str,
                              stamped_at: dt.datetime = DEFAULT_STAMP) -> DataFrame:
    d = PriceData(spark, base_dir)
    e, assessed = _assessed(d, None)
    created = wt.new_alerts(assessed, d.tables.alerts(), e)
    return wt.stamp_notifications(d.tables.watches(), created, stamped_at)


def load_watch_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return wt.validate_rules(d.tables.watches(), d.items)


def watch_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return wt.watch_labels(Tables(spark, base_dir).watches())


def user_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wt.user_alert_history(t.watches(), t.alerts())


def evaluate_watches_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """New alerts of every rollup day: the per-day evaluation as one job,
    joining the watches with the observed prices of all days on (item, scope)."""
    d = PriceData(spark, base_dir)
    observed = wt.observed_prices_by_day(d.rollup())
    return wt.new_alerts_by_day(d.tables.watches(), observed, d.tables.alerts())


def cascade_delete_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    accounts = t.accounts()
    out = acc.cascade_delete(accounts, t.watches(), t.alerts(), acc.unverified_accounts(accounts))
    return out["report"]


# ---- retention -----------------------------------------------------------------

def prune_dry_run(spark: SparkSession, base_dir: str, days: int = retention.DEFAULT_KEEP_DAYS,
                  force: bool = False) -> DataFrame:
    days = retention.keep_days(days, force)
    return retention.prune_plan(Tables(spark, base_dir).facts(), days)


def pruned_facts(spark: SparkSession, base_dir: str, days: int = retention.DEFAULT_KEEP_DAYS,
                 force: bool = False) -> DataFrame:
    days = retention.keep_days(days, force)
    facts = Tables(spark, base_dir).facts()
    return retention.retained(facts, retention.cutoff_for(retention.latest_date(facts), days))


def premise_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per premise and month: price level against the national average of the
    same items and days (100 = national)."""
    d = PriceData(spark, base_dir)
    return prices.premise_price_index(d.facts(), prices.national_daily_average(d.rollup()))


def price_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.price_dispersion(PriceData(spark, base_dir).rollup())


def category_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    d = PriceData(spark, base_dir)
    return market.category_index(d.facts(), d.items)


def alert_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wt.delivery_status(t.alerts(), t.notices())


def monthly_storage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: stored fact rows, rollup rows, reduction, items, premises."""
    d = PriceData(spark, base_dir)
    return retention.monthly_storage(d.facts(), d.rollup())


# ---- run log -------------------------------------------------------------------

def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.run_metrics(Tables(spark, base_dir).runs())


def recent_run_totals(spark: SparkSession, base_dir: str, n: int | None = 25) -> DataFrame:
    return runs.recent_run_totals(Tables(spark, base_dir).runs(), n)


def unresolved_codes(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    d = PriceData(spark, base_dir)
    return runs.unresolved_codes(d.tables.runs(), d.items, n)


def rebuilt_rollup_period(spark: SparkSession, base_dir: str, period: str = "2026-07") -> DataFrame:
    """The rollup after applying the staged lines, with only month `period`
    recomputed and merged (nothing written)."""
    from pricetide.operators import rollup as ru

    ru.month_bounds(period)
    d = PriceData(spark, base_dir)
    return ru.rebuild_period(d.rollup(), upserted_facts(spark, base_dir), d.premises, period)
