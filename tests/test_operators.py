"""Operator rules on small literal tables, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetide.functions.numbers import mean_units
from pricetide.functions.parse import strict_date, strict_integer, strict_price
from pricetide.functions.text import clean, display_name, optional_text
from pricetide.operators import ingest, prices, retention, rollup, runs, series, triage
from pricetide.operators import watches as wt
from pricetide.session import apply_job_conf
from pricetide.sources import lookups
from pricetide.sources.tables import read_table

D = dt.date
FACT_SCHEMA = "date date, premise_code bigint, item_code bigint, price decimal(8,2), period string"
PREMISE_SCHEMA = ("premise_code bigint, premise string, address string, premise_type string, "
                  "state string, district string")
ITEM_SCHEMA = "item_code bigint, item string, unit string, item_group string, item_category string"
ROLLUP_SCHEMA = ("date date, item_code bigint, state string, min_price decimal(8,2), "
                 "max_price decimal(8,2), avg_price decimal(10,4), sample_count bigint, period string")


def facts(spark, rows):
    return spark.createDataFrame(
        [(d, p, i, Decimal(v), d.strftime("%Y-%m")) for d, p, i, v in rows], FACT_SCHEMA
    )


def premises(spark, rows):
    return spark.createDataFrame([(c, f"P{c}", None, None, s, None) for c, s in rows], PREMISE_SCHEMA)


def rollup_rows(spark, rows):
    return spark.createDataFrame(
        [(d, i, s, Decimal(a), Decimal(a), Decimal(a), n, d.strftime("%Y-%m")) for d, i, s, a, n in rows],
        ROLLUP_SCHEMA,
    )


def test_parsers_follow_publishing_rules(spark):
    texts = ["12", " 12 ", "+5", "-3", "0", "007", "1.0", "1e3", "", None, "\t9\x00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        strict_integer("t").alias("v")).collect()
    assert [r.v for r in got] == [12, 12, 5, -3, 0, None, None, None, None, None, 9]

    price_texts = ["7.90", " 7.90 ", ".5", "5.", "1e1", "12.345", "0.004", "0", "-3.00", "abc",
                   "NaN", "Infinity", "1d", "RM4.50", "4,50", "1000000.00", "999999.99", "", None]
    got = spark.createDataFrame([(t,) for t in price_texts], "t string").select(
        strict_price("t").alias("v")).collect()
    want = ["7.90", "7.90", "0.50", "5.00", "10.00", "12.35", "0.00", None, None, None,
            None, None, None, None, None, None, "999999.99", None, None]
    assert [None if r.v is None else str(r.v) for r in got] == want

    dates = ["2026-08-01", " 2026-08-05", "2026-02-30", "01-08-2026", "2026-8-3", "2026/08/04", None]
    got = spark.createDataFrame([(t,) for t in dates], "t string").select(
        strict_date("t").alias("v")).collect()
    assert [r.v for r in got] == [D(2026, 8, 1), D(2026, 8, 5), None, None, None, None, None]


def test_text_cleaning_and_display_names(spark):
    df = spark.createDataFrame([(" \tPasar Basah \n", "IKAN SEGAR - GRED A/B (BESAR)", "x" * 120)],
                               "a string, b string, c string")
    row = df.select(clean("a").alias("a"), display_name("b").alias("b"),
                    optional_text("c", 100).alias("c"), optional_text(F.lit("   "), 5).alias("d")).first()
    assert row.a == "Pasar Basah"
    assert row.b == "Ikan Segar - Gred A/B (Besar)"
    assert row.c == "x" * 100
    assert row.d is None


def test_item_lookup_cleaning_keeps_last_valid_line(spark):
    lines = spark.createDataFrame([
        (7, 1, "1", "AYAM BERSIH", "1kg", "SEGAR", "AYAM"),
        (7, 2, "-1", "", "", "", ""),          # sentinel line
        (7, 3, "0", "ZERO", None, None, None),
        (7, 4, "abc", "BAD", None, None, None),
        (7, 5, " 2 ", "  telur  ", " ", None, " TELUR "),
        (7, 6, "1", "AYAM BERSIH - STANDARD", "1kg", "SEGAR", "AYAM"),
        (7, 7, "2", "   ", None, None, None),   # blank name never overrides
        (7, 8, "017", "LEADING ZERO", None, None, None),
    ], "file_id bigint, line_no bigint, item_code string, item string, unit string, "
       "item_group string, item_category string")
    got = {r.item_code: r for r in lookups.clean_items(lines).collect()}
    assert set(got) == {1, 2}
    assert got[1].item == "AYAM BERSIH - STANDARD"
    assert got[2].item == "telur" and got[2].unit is None and got[2].item_category == "TELUR"
    counts = lookups.lookup_line_counts(lookups.parse_item_lines(lines), "lookup_item").first()
    assert (counts.rows_read, counts.rows_upserted, counts.rows_quarantined) == (8, 3, 5)


def test_triage_gives_every_line_one_status(spark):
    # Lines made up for the test: two shops, three products, one unknown each.
    good = [(4, n, f"2025-11-{n:02d}", str(31 + n % 2), str(7 + n % 3), f"{n}.35") for n in range(1, 13)]
    bad = [(4, 20, "2025-11-31", "31", "7", "2.5"), (4, 21, "2025-11-03", "31", "7", "two"), (4, 22, "2025-11-03", "", "7", "2.5")]
    lost = [(4, 30, "2025-11-05", "31", "70", "2.5"), (4, 31, "2025-11-05", "35", "7", "2.5"), (4, 32, "2025-12-05", "35", "70", "2.5")]
    lines = spark.createDataFrame(good + bad + lost + good[:4], "file_id bigint, line_no bigint, date string, premise_code string, item_code string, price string")
    items = spark.createDataFrame([(c, f"P{c}", None, None, None) for c in (7, 8, 9)], ITEM_SCHEMA)
    classified = triage.classify_lines(triage.distinct_lines(lines), items, premises(spark, [(31, "North"), (32, "South")]))
    counts = triage.triage_counts(classified, spark.createDataFrame([(4, "2025-11")], "file_id bigint, period string")).first()
    assert (counts.rows_read, counts.rows_upserted, counts.rows_malformed, counts.rows_orphaned) == (18, 12, 3, 3)
    assert counts.quarantine_rate == 33.3333
    codes = triage.unknown_codes(classified).first()
    assert (codes["items"], codes["premises"]) == ([70], [35])
    reasons = {r.line_no: r.reason for r in triage.quarantine_reason(classified).collect()}
    assert reasons == {20: "malformed", 21: "malformed", 22: "malformed", 30: "unknown_item", 31: "unknown_premise", 32: "unknown_item_premise"}


def test_rollup_groups_match_a_plain_recount(spark):
    states = {11: "North", 12: "North", 13: "South", 14: None}
    rows = [(D(2025, 3, d), shop, item, f"{(d * shop + item) % 17 + 1}.{d}0") for d in (4, 5, 6) for shop in states for item in (21, 22)]
    groups = {}
    for day, shop, item, price in rows:
        if states[shop]:
            groups.setdefault((day, item, states[shop]), []).append(Decimal(price))
    f, p = facts(spark, rows), premises(spark, list(states.items()))
    found = {(r.date, r.item_code, r.state): (r.min_price, r.max_price, r.avg_price, r.sample_count) for r in rollup.daily_rollup(f, p).collect()}
    assert found == {k: (min(v), max(v), sum(v) / len(v), len(v)) for k, v in groups.items()}
    assert rollup.last_rollup_day(f, p) == D(2025, 3, 6)
    with pytest.raises(ValueError):
        rollup.month_bounds("March 2025")


def test_half_up_average_is_exact(spark):
    day = D(2026, 1, 1)
    # 1.00 + 1.00 + 1.01 = 3.01 / 3 = 1.003333.. ; 0.01 + 0.02 = 0.015 -> 0.0150
    f = facts(spark, [(day, 1, 5, "0.01"), (day, 2, 5, "0.02"),
                      (day, 1, 6, "0.01"), (day, 2, 6, "0.01"), (day, 3, 6, "0.01"), (day, 4, 6, "0.01"),
                      (day, 5, 6, "0.01"), (day, 6, 6, "0.01"), (day, 7, 6, "0.01"), (day, 8, 6, "0.02")])
    p = premises(spark, [(c, "S") for c in range(1, 9)])
    got = {r.item_code: r.avg_price for r in rollup.daily_rollup(f, p).collect()}
    assert got[5] == Decimal("0.0150")
    assert got[6] == Decimal("0.0113")  # 0.09 / 8 = 0.01125 -> half up


def test_weighted_national_price_and_breach(spark):
    day = D(2026, 8, 1)
    r = rollup_rows(spark, [(day, 1, "Selangor", "10.00", 100), (day, 1, "Perak", "20.00", 900)])
    national = prices.latest_prices(r, spark.createDataFrame([(1, "X", None, None, None)], ITEM_SCHEMA))
    assert national.first().avg_price == 19.0
    observed = prices.observed_prices(r)
    watches = spark.createDataFrame([
        (1, 1, 1, None, Decimal("16.00"), "below", None),
        (2, 1, 1, "", Decimal("19.50"), "below", None),
        (3, 1, 1, "Selangor", Decimal("10.00"), "below", None),
        (4, 1, 1, "Perak", Decimal("20.00"), "above", None),
        (5, 1, 1, "Terengganu", Decimal("99.00"), "below", None),
        (6, 1, 1, None, Decimal("99.00"), "sideways", None),
    ], "watch_id bigint, user_id bigint, item_code bigint, state string, threshold_price decimal(8,2), "
       "direction string, last_notified_at timestamp")
    assessed = {r.watch_id: r for r in wt.assess(watches, observed).collect()}
    assert [assessed[i].breached for i in range(1, 7)] == [False, True, True, True, False, False]
    assert assessed[5].has_data is False
    alerts = spark.createDataFrame([(3, day, Decimal("10.0000"), Decimal("10.00"), None)],
                                   "watch_id bigint, observed_on date, observed_price decimal(10,4), "
                                   "threshold_price decimal(8,2), notified_at timestamp")
    created = wt.new_alerts(wt.assess(watches, observed), alerts, day)
    assert sorted(r.watch_id for r in created.collect()) == [2, 4]
    counts = wt.evaluation_counts(wt.assess(watches, observed), created, day).first()
    assert (counts.evaluated, counts.without_data, counts.breached, counts.notified,
            counts.already_notified) == (6, 1, 3, 2, 1)


def test_breach_includes_the_threshold(spark):
    rows = rollup_rows(spark, [(D(2025, 3, 4), 21, "North", "3.20", 1)])
    limits = [(d, Decimal(cents) / 100) for d in ("below", "above") for cents in range(317, 324)]
    rules = spark.createDataFrame([(k, 1, 21, "North", limit, d, None) for k, (d, limit) in enumerate(limits)],
                                  "watch_id bigint, user_id bigint, item_code bigint, state string, "
                                  "threshold_price decimal(8,2), direction string, last_notified_at timestamp")
    seen = Decimal("3.20")
    for r in wt.assess(rules, prices.observed_prices(rows)).collect():
        direction, limit = limits[r.watch_id]
        assert r.breached is (seen <= limit if direction == "below" else seen >= limit)


def test_a_rule_without_direction_is_rejected(spark):
    rules = spark.createDataFrame([(1, 1, 21, None, Decimal("2.00"), None, None), (2, 2, 21, None, Decimal("2.00"), "above", None)],
                                  "watch_id bigint, user_id bigint, item_code bigint, state string, "
                                  "threshold_price decimal(8,2), direction string, last_notified_at timestamp")
    items = spark.createDataFrame([(21, "P", None, None, None)], ITEM_SCHEMA)
    found = {r.watch_id: r.reason for r in wt.validate_rules(rules, items).collect()}
    assert found == {1: "bad_direction", 2: None}


def test_search_takes_a_backslash_as_itself(spark):
    latest = spark.createDataFrame([("half\\full",), ("half full",)], "item string")
    assert [r.item for r in prices.search_items(latest, "F\\F").collect()] == ["half\\full"]


def test_upsert_keeps_the_last_line_of_each_key(spark):
    # Two files restate one week; the file staged later wins whatever its number.
    day = lambda d: D(2025, 3, d)
    stored = facts(spark, [(day(d), 11, 21, "1.00") for d in range(1, 5)] + [(D(2025, 4, 2), 11, 21, "9.00")])
    lines = [(8, n, day(n), 11, 21, Decimal(n), "2025-03") for n in range(3, 7)] + [(3, n, day(5), 11, 21, Decimal(20 + n), "2025-03") for n in (2, 7)]
    accepted = spark.createDataFrame(lines, "file_id bigint, line_no bigint, date date, premise_code bigint, item_code bigint, price decimal(8,2), period string")
    staged = spark.createDataFrame([(8, dt.datetime(2025, 4, 1)), (3, dt.datetime(2025, 4, 9))], "file_id bigint, staged_at timestamp")
    winners = ingest.winning_lines(accepted, staged)
    once = ingest.upsert(stored, winners, ["2025-03"])
    expected = {day(1): 1, day(2): 1, day(3): 3, day(4): 4, day(5): 27, day(6): 6, D(2025, 4, 2): 9}
    assert {r.date: r.price for r in once.collect()} == expected
    assert {r.date: r.price for r in ingest.upsert(once, winners, ["2025-03"]).collect()} == expected


def test_prune_window_from_latest_observation(spark):
    f = facts(spark, [(D(2026, 1, 1), 1, 1, "1.00"), (D(2026, 6, 1), 1, 1, "1.00"),
                      (D(2026, 8, 1), 1, 1, "1.00"), (D(2026, 8, 31), 1, 1, "1.00")])
    plan = retention.prune_plan(f, 70).first()
    assert plan.cutoff == D(2026, 6, 22)
    assert (plan.rows_to_delete, plan.rows_remaining) == (2, 2)
    kept = retention.retained(f, plan.cutoff)
    assert sorted(r.date for r in kept.collect()) == [D(2026, 8, 1), D(2026, 8, 31)]
    with pytest.raises(ValueError):
        retention.keep_days(30)
    assert retention.keep_days(0, force=True) == 1


def test_series_change_and_chart(spark):
    s = spark.createDataFrame([(1, D(2026, 8, 1), 8.0), (1, D(2026, 8, 2), 10.0),
                               (2, D(2026, 8, 1), 10.0), (2, D(2026, 8, 2), 7.5),
                               (3, D(2026, 8, 1), 5.0)],
                              "item_code bigint, date date, avg_price double")
    ch = {r.item_code: r.change_pct for r in series.series_change(s, ["item_code"]).collect()}
    assert ch == {1: 25.0, 2: -25.0}
    pts = {(r.item_code, r.date): (r.x, r.y) for r in series.chart_points(s).collect()}
    assert pts[(1, D(2026, 8, 1))] == (32.0, 208.0) and pts[(1, D(2026, 8, 2))] == (728.0, 32.0)
    flat = spark.createDataFrame([(4, D(2026, 8, 1), 9.0), (4, D(2026, 8, 2), 9.0)],
                                 "item_code bigint, date date, avg_price double")
    grid = sorted((r.line, r.y, r.value) for r in series.chart_gridlines(flat).collect())
    assert grid == [(0, 32.0, 9.5), (1, 90.67, 9.17), (2, 149.33, 8.83), (3, 208.0, 8.5)]


def test_run_metrics_texts(spark):
    r = spark.createDataFrame([
        (1, "completed", 1_000_000, 16_636, 10, 145_900, 46_137_344),
        (2, "failed", 0, 0, 0, None, None),
        (3, "skipped", 10, 0, 0, 999, 0),
    ], "run_id bigint, status string, rows_read bigint, rows_quarantined bigint, rows_malformed bigint, "
       "duration_ms bigint, peak_memory_bytes bigint")
    got = {x.run_id: x for x in runs.run_metrics(r).collect()}
    assert got[1].quarantine_rate == 1.6636 and got[1].orphaned == 16_626
    assert got[1].duration_text == "145.9 s" and got[1].memory_text == "44.0 MB"
    assert got[2].duration_text == "—" and got[2].throughput is None and got[2].succeeded is False
    assert got[3].duration_text == "999 ms" and got[3].succeeded is True


def test_staged_file_checks(spark, tmp_path):
    import hashlib

    from pricetide.sources.staging import StagedFileError, file_checksums, period_from_name

    full = tmp_path / "prices_2026-07.csv"
    full.write_bytes(b"date,premise_code,item_code,price\n2026-07-01,1,1,1.00\n")
    empty = tmp_path / "prices_2026-09.csv"
    empty.write_bytes(b"")
    row = file_checksums(spark, [str(full)]).first()
    assert row.sha256 == hashlib.sha256(full.read_bytes()).hexdigest() and row.size_bytes == 54
    with pytest.raises(StagedFileError):
        file_checksums(spark, [str(empty)])
    with pytest.raises(StagedFileError):
        file_checksums(spark, [str(tmp_path / "missing.csv")])
    assert period_from_name("prices_2026-07.csv") == "2026-07"
    assert period_from_name("prices_2026-07.ab12cd34.csv") == "2026-07"
    assert period_from_name("lookup_item.csv") is None


def test_add_and_remove_watches(spark):
    schema = ("watch_id bigint, user_id bigint, item_code bigint, state string, "
              "threshold_price decimal(8,2), direction string, last_notified_at timestamp")
    existing = spark.createDataFrame([(1, 7, 1, None, Decimal("5.00"), "below", None)], schema)
    requests = spark.createDataFrame([
        (2, 7, 1, "", Decimal("6.00"), "below", None),        # same national scope: duplicate
        (3, 7, 1, "Perak", Decimal("6.00"), "above", None),
        (4, 7, 9, "Perak", Decimal("6.00"), "above", None),   # unknown item
        (5, 8, 1, None, Decimal("0.00"), "below", None),
        (6, 8, 1, None, Decimal("3.00"), "sideways", None),
    ], schema)
    items = spark.createDataFrame([(1, "A", None, None, None)], ITEM_SCHEMA)
    watches, rejected = wt.add_watches(existing, requests, items)
    assert sorted(r.watch_id for r in watches.collect()) == [1, 3]
    assert {r.watch_id: r.reason for r in rejected.collect()} == {
        2: "duplicate", 4: "unknown_item", 5: "bad_threshold", 6: "bad_direction"}
    removal = spark.createDataFrame([(7, 3), (8, 1)], "user_id bigint, watch_id bigint")
    assert [r.watch_id for r in wt.remove_watches(watches, removal).collect()] == [1]


def test_resolve_periods():
    from pricetide.plans.jobs import resolve_periods

    assert resolve_periods(["2026-08", "2026-07", "2026-08"]) == ["2026-07", "2026-08"]
    assert resolve_periods(last=3, today=D(2026, 2, 10)) == ["2025-12", "2026-01", "2026-02"]
    assert resolve_periods(last=3, today=D(2026, 2, 10), earliest="2026-01") == ["2026-01", "2026-02"]
    with pytest.raises(ValueError):
        resolve_periods(["2026-13"])
    with pytest.raises(ValueError):
        resolve_periods(last=0)


def test_tables_are_read_in_small_splits(spark, tmp_path):
    spark.range(5_000_000).selectExpr("rand(1) as x").coalesce(1).write.parquet(str(tmp_path / "table.parquet"))
    apply_job_conf(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "table").rdd.getNumPartitions() > 1  # 40 MB
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_plain_and_other_prices_follow_the_same_rules(spark):
    texts = ["0.00", "000", "0.01", "007.9", "999999.99", "999999.994", "0.005", "+1.25", "1.2.3", " 3.50\n", "1234567"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_price("t").alias("v")).collect()
    assert [None if r.v is None else str(r.v) for r in got] == [None, None, "0.01", "7.90", "999999.99", None, "0.01", "1.25", None, "3.50", None]


def test_grouped_lines_are_dealt_over_small_tasks(spark):
    apply_job_conf(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        lines = spark.range(5_000_000).select(
            F.lit(1).alias("file_id"), F.xxhash64("id").alias("line_no"), F.sha1(F.col("id").cast("string")).alias("date"),
            F.lit("1").alias("premise_code"), F.lit("2").alias("item_code"), F.lit("3.00").alias("price"))
        dealt = triage.distinct_lines(lines).groupBy(F.spark_partition_id().alias("task")).count()
        assert dealt.agg(F.max("count").alias("n")).first()["n"] < 600_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mean_prices_round_halves_away_from_zero(spark):
    cases = [("0.01", 3, "33"), ("0.01", 8, "13"), ("-0.01", 8, "-13"), ("9999999999999999.99", 10**10, "10000000000"), ("2.00", 3, "6667")]
    rows = spark.createDataFrame([(Decimal(t), n) for t, n, _ in cases], "total decimal(18,2), n bigint")
    got = rows.select(mean_units(F.col("total"), F.col("n")).alias("m")).collect()
    assert [str(r.m) for r in got] == [want for *_, want in cases]
