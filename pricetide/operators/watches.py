"""Price watches: validation, evaluation against a day's prices, alerts.

A watch names an item, a scope (a state, or NULL/'' for the national price),
a threshold and a direction. Evaluation is one join of all watches with the
observed prices of the day on (item_code, scope) using null-safe equality, so
the national scope matches NULL; the breach test compares the exact weighted
numerator with threshold * samples, so no rounding decides a breach.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import div_round, from_units, units, units_to_decimal
from pricetide.functions.text import scope_of

BELOW = "below"
ABOVE = "above"
DIRECTIONS = (BELOW, ABOVE)
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Label of the national scope.
NATIONAL_LABEL = "Malaysia"
# Direction labels shown to users.
DIRECTION_LABELS = {BELOW: "drops to or below", ABOVE: "rises to or above"}


def parse_day(day: str | dt.date | None) -> dt.date | None:
    """An evaluation day given as a date or a yyyy-MM-dd text."""
    if day is None or isinstance(day, dt.date):
        return day
    if not re.match(DAY_PATTERN, day):
        raise ValueError(f"day must look like yyyy-MM-dd, got {day!r}")
    return dt.date.fromisoformat(day)


def with_scope(watches: DataFrame) -> DataFrame:
    return watches.withColumn("scope", scope_of("state"))


def assess(watches: DataFrame, observed: DataFrame) -> DataFrame:
    """Every watch with its observed price of the day (NULL without data) and
    whether it is breached. `observed` comes from prices.observed_prices."""
    w = with_scope(watches)
    o = observed.select(
        F.col("item_code").alias("o_item"), F.col("scope").alias("o_scope"),
        "w_units", "samples", "price_units",
    )
    joined = w.join(o, (w.item_code == o.o_item) & w.scope.eqNullSafe(o.o_scope), "left")
    has = F.col("samples").isNotNull()
    thr = units("threshold_price", 4) * F.col("samples").cast("decimal(38,0)")
    breached = has & (
        ((F.col("direction") == BELOW) & (F.col("w_units") <= thr))
        | ((F.col("direction") == ABOVE) & (F.col("w_units") >= thr))
    )
    return joined.drop("o_item", "o_scope").withColumn("has_data", has).withColumn(
        "breached", F.coalesce(breached, F.lit(False))
    )


def new_alerts(assessed: DataFrame, alerts: DataFrame, day: dt.date) -> DataFrame:
    """Breached watches without an alert for (watch_id, day): the alerts to
    create. Duplicate watches each get their own alert."""
    logged = alerts.where(F.col("observed_on") == F.lit(day)).select("watch_id").distinct()
    fresh = assessed.where(F.col("breached")).join(logged, "watch_id", "left_anti")
    return fresh.select(
        "watch_id",
        F.lit(day).alias("observed_on"),
        units_to_decimal(F.col("price_units"), 4, 10).alias("observed_price"),
        "threshold_price",
    )


def evaluation_counts(assessed: DataFrame, created: DataFrame, day: dt.date) -> DataFrame:
    """One row of evaluation counters for `day`; one aggregate over a union."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = assessed.select(
        one.alias("e"),
        F.when(F.col("has_data"), zero).otherwise(one).alias("wd"),
        F.when(F.col("breached"), one).otherwise(zero).alias("b"),
        zero.alias("n"),
    ).unionByName(created.select(zero.alias("e"), zero.alias("wd"), zero.alias("b"), one.alias("n")))
    sums = parts.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("e", "wd", "b", "n")])
    return sums.select(
        F.lit(day).alias("observed_on"),
        F.col("e").alias("evaluated"),
        F.col("wd").alias("without_data"),
        F.col("b").alias("breached"),
        F.col("n").alias("notified"),
        F.greatest(F.lit(0).cast("bigint"), F.col("b") - F.col("n")).alias("already_notified"),
    )


def watchlist(assessed: DataFrame, items: DataFrame) -> DataFrame:
    """Every watch with item name, location, observed price, breach and distance."""
    names = items.select("item_code", "item")
    observed = from_units(F.col("price_units"), 4)
    distance = from_units(
        F.abs(F.col("price_units") - units("threshold_price", 4)), 4
    )
    return assessed.join(names, "item_code", "left").select(
        "watch_id", "user_id", "item_code", "item",
        F.coalesce(F.col("scope"), F.lit(NATIONAL_LABEL)).alias("location"),
        "threshold_price", "direction",
        observed.alias("observed"),
        F.col("breached"),
        distance.alias("distance"),
    )


def stamp_notifications(watches: DataFrame, created: DataFrame, stamped_at: dt.datetime) -> DataFrame:
    """Every watch with last_notified_at set to `stamped_at` when it got a new alert."""
    fired = created.select("watch_id").distinct().withColumn("_fired", F.lit(True))
    out = watches.join(fired, "watch_id", "left")
    notified = F.coalesce(F.col("_fired"), F.lit(False))
    return out.select(
        "watch_id",
        F.when(notified, F.lit(stamped_at).cast("timestamp"))
        .otherwise(F.col("last_notified_at")).alias("last_notified_at"),
        notified.alias("notified"),
    )


OUTBOX_COLUMNS = [
    "watch_id", "user_id", "email", "item_code", "item", "state", "direction",
    "observed_price", "threshold_price", "subject", "body",
]


def alert_outbox(created: DataFrame, watches: DataFrame, accounts: DataFrame,
                 items: DataFrame) -> DataFrame:
    """One notification record per new alert, addressed to the watch owner
    (OUTBOX_COLUMNS plus the alert day `observed_on`)."""
    w = with_scope(watches).select("watch_id", "user_id", "item_code", "direction",
                                   F.col("scope").alias("state"))
    mails = accounts.select("user_id", "email")
    names = items.select("item_code", "item")
    rows = created.join(w, "watch_id", "inner").join(mails, "user_id", "left").join(
        names, "item_code", "left"
    )
    place = F.coalesce(F.col("state"), F.lit(NATIONAL_LABEL))
    item = F.coalesce(F.col("item"), F.concat(F.lit("item "), F.col("item_code").cast("string")))
    price = F.format_number(F.col("observed_price"), 4)
    subject = F.concat(F.lit("Price alert: "), item, F.lit(" in "), place)
    body = F.concat(
        item, F.lit(" was observed at RM "), price, F.lit(" in "), place, F.lit(" on "),
        F.date_format("observed_on", "yyyy-MM-dd"), F.lit(", which "),
        F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in DIRECTION_LABELS.items() for x in kv]),
                                F.col("direction")), F.lit("crosses")),
        F.lit(" your threshold of RM "), F.format_number(F.col("threshold_price"), 2), F.lit("."),
    )
    return rows.select(
        "watch_id", "user_id", "email", "item_code", "item", "state", "direction",
        "observed_price", "threshold_price",
        subject.alias("subject"), body.alias("body"), "observed_on",
    )


def validate_rules(watches: DataFrame, items: DataFrame) -> DataFrame:
    """Every watch rule with its scope, a validity flag and the first reason
    that rejects it: unknown_item, bad_threshold, bad_direction, duplicate.
    Among valid rules of one (user, item, scope) the smallest watch_id stays."""
    known = items.select("item_code", F.lit(True).alias("_known"))
    w = with_scope(watches).join(known, "item_code", "left")
    first_reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_item"))
        .when(F.col("threshold_price") <= 0, F.lit("bad_threshold"))
        .when(~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), F.lit("bad_direction"))
    )
    w = w.withColumn("_r", first_reason)
    # The first valid rule of every (user, item, scope) by an aggregate with
    # map-side combining, not a window: one user may own a large share of all
    # rules, and a window would sort all of them in one task.
    first_valid = (
        w.where(F.col("_r").isNull())
        .groupBy("user_id", "item_code", "scope")
        .agg(F.min("watch_id").alias("_first"))
    )
    joined = w.join(
        first_valid,
        (w.user_id == first_valid.user_id) & (w.item_code == first_valid.item_code)
        & w.scope.eqNullSafe(first_valid.scope),
        "left",
    ).select(w["*"], first_valid["_first"])
    reason = F.when(F.col("_r").isNotNull(), F.col("_r")).when(
        F.col("watch_id") != F.col("_first"), F.lit("duplicate")
    )
    return joined.select(
        "watch_id", "user_id", "item_code", "scope",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def watch_labels(watches: DataFrame) -> DataFrame:
    """Direction text and location label of every watch."""
    national = F.col("state").isNull() | (F.col("state") == "")
    direction = F.when(F.col("direction") == BELOW, F.lit(DIRECTION_LABELS[BELOW])).when(
        F.col("direction") == ABOVE, F.lit(DIRECTION_LABELS[ABOVE])
    )
    return watches.select(
        "watch_id",
        direction.alias("direction_label"),
        F.when(national, F.lit(NATIONAL_LABEL)).otherwise(F.col("state")).alias("location"),
        national.alias("national"),
    )


def user_alert_history(watches: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every logged alert of an existing watch, with its owner, item and scope."""
    w = with_scope(watches).select("watch_id", "user_id", "item_code", F.col("scope").alias("state"))
    return alerts.join(w, "watch_id", "inner").select(
        "user_id", "watch_id", "observed_on", "item_code", "state",
        "observed_price", "threshold_price",
        F.col("notified_at").isNotNull().alias("notified"),
    )


def _band(amount: F.Column) -> F.Column:
    """Number of the price band: eight for each doubling."""
    return F.floor(F.log2(F.greatest(amount.cast("double"), F.lit(1.0))) * 8).cast("int")


def observed_prices_by_day(rollup_rows: DataFrame) -> DataFrame:
    """Observed prices of every (date, item, scope) of `rollup_rows`: state
    rows and the national row from one pass (grouping sets via rollup)."""
    agg = rollup_rows.rollup("date", "item_code", "state").agg(
        F.sum(units("avg_price", 4) * F.col("sample_count").cast("decimal(38,0)")).alias("w_units"),
        F.sum("sample_count").alias("samples"),
        F.grouping_id().alias("_g"),
    )
    return agg.where((F.col("_g") <= 1) & (F.col("samples") > 0)).select(
        "date", "item_code", F.col("state").alias("scope"), "w_units", "samples",
        div_round(F.col("w_units"), F.col("samples")).alias("price_units"),
    )


def new_alerts_by_day(watches: DataFrame, observed_days: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts to create for every day of `observed_days`: breached watches
    without an alert for (watch_id, day) in `alerts`.

    Thresholds and prices fall into bands. A day's price meets the bands on its side
    of the threshold only, so no watch is paired with days that can't breach it but
    those in the price's own band."""
    # A blank scope is national, so it stands for NULL in the joins.
    place = F.coalesce("scope", F.lit("")).alias("place")
    w = with_scope(watches).where(F.col("direction").isin(*DIRECTIONS))
    w = w.select("watch_id", "item_code", "direction", "threshold_price", place, _band(units("threshold_price", 4)).alias("band"))
    limits = w.groupBy("item_code", "place", "direction").agg(F.min("band").alias("low"), F.max("band").alias("high"))
    o = observed_days.select("item_code", place, "date", "w_units", "samples", "price_units", _band(F.col("price_units")).alias("own"))
    first = F.when(F.col("direction") == BELOW, F.greatest("own", "low")).otherwise(F.col("low"))
    last = F.when(F.col("direction") == ABOVE, F.least("own", "high")).otherwise(F.col("high"))
    o = o.join(limits, ["item_code", "place"]).withColumns({"first": first, "last": last}).where("first <= last")
    o = o.withColumn("band", F.explode(F.sequence("first", "last")))
    joined = w.join(o, ["item_code", "place", "direction", "band"])
    thr = units("threshold_price", 4) * F.col("samples").cast("decimal(38,0)")
    breached = ((F.col("direction") == BELOW) & (F.col("w_units") <= thr)) | (
        (F.col("direction") == ABOVE) & (F.col("w_units") >= thr)
    )
    logged = alerts.select("watch_id", F.col("observed_on").alias("date")).distinct()
    fresh = joined.where(breached).join(logged, ["watch_id", "date"], "left_anti")
    return fresh.select(
        "watch_id", F.col("date").alias("observed_on"),
        units_to_decimal(F.col("price_units"), 4, 10).alias("observed_price"),
        "threshold_price",
    )


def add_watches(existing: DataFrame, requests: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate requested watches (threshold > 0 and <= 999999.99, rounded to
    cents; a known direction and item) and refuse one whose (user, item,
    scope) is already watched or was requested earlier, NULL scopes matching. Returns (watches with the
    accepted requests appended, rejected requests with a reason)."""
    known = items.select("item_code", F.lit(True).alias("_known"))
    req = with_scope(requests).join(known, "item_code", "left")
    taken = with_scope(existing).select(
        F.col("user_id").alias("_u"), F.col("item_code").alias("_i"), F.col("scope").alias("_s")
    ).distinct()
    req = req.join(
        taken, (req.user_id == taken._u) & (req.item_code == taken._i) & req.scope.eqNullSafe(taken._s), "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_item"))
        .when((F.col("threshold_price") <= 0) | (F.col("threshold_price") > 999999.99), F.lit("bad_threshold"))
        .when(~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), F.lit("bad_direction"))
        .when(F.col("_u").isNotNull(), F.lit("duplicate"))
    )
    req = req.withColumn("reason", reason)
    order = [c for c in ("created_at", "watch_id") if c in requests.columns]
    first = req.where("reason is null").groupBy("user_id", "item_code", "scope").agg(F.min(F.struct(*order)).alias("_first"))
    first = first.select(F.col("_first.watch_id").alias("watch_id"), F.lit(True).alias("_earliest"))
    again = F.col("reason").isNull() & F.col("_earliest").isNull()
    req = req.join(first, "watch_id", "left").withColumn("reason", F.when(again, F.lit("duplicate")).otherwise(F.col("reason")))
    assessed = req.withColumn(
        "threshold_price", F.round(F.col("threshold_price"), 2).cast("decimal(8,2)")
    )
    accepted = assessed.where(F.col("reason").isNull()).select(*existing.columns)
    return existing.unionByName(accepted), assessed.where(F.col("reason").isNotNull()).select(
        *requests.columns, "reason"
    )


def remove_watches(existing: DataFrame, requests: DataFrame) -> DataFrame:
    """Watches without those named in `requests` (user_id, watch_id); a user
    only removes their own watches."""
    return existing.join(requests.select("user_id", "watch_id"), ["user_id", "watch_id"], "left_anti")


def delivery_status(alerts: DataFrame, notices: DataFrame) -> DataFrame:
    """Per observed day: alerts logged, notices the mail sender took and those
    still waiting. Every notice counts, also a repeated one or one whose alert
    is gone."""
    none = F.lit(0)
    taken = F.col("taken_at").isNotNull().cast("int")
    rows = alerts.select("observed_on", F.lit(1).alias("a"), none.alias("t"), none.alias("p")).unionByName(
        notices.select("observed_on", none.alias("a"), taken.alias("t"), (F.lit(1) - taken).alias("p"))
    )
    return rows.groupBy("observed_on").agg(
        F.sum("a").alias("alerts"), F.sum("t").alias("taken"), F.sum("p").alias("pending")
    )
