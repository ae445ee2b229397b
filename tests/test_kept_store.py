"""A store kept over several nights: its run log, options and safety."""

import datetime as dt

from pyspark.sql import functions as F

from compare import duck_connection, spark_rows
from pricetide.plans import jobs, reference_sql, reports
from pricetide.plans.context import PriceData


def expected_runs(tables_dir, nights):
    """The same nights, replayed on plain sets."""
    duck = duck_connection(tables_dir)
    rows = lambda sql: duck.execute(sql).fetchall()
    counts = {r[0]: tuple(r[1:]) for r in rows(f"select file_id, rows_read, rows_upserted, rows_quarantined, rows_malformed from ({reference_sql.TRIAGE_COUNTS_SQL})")}
    counts |= {r[0]: tuple(r[1:]) for r in rows(f"select file_id, rows_read, rows_upserted, rows_quarantined, rows_malformed from ({reference_sql.LOOKUP_TRIAGE_COUNTS_SQL})")}
    accepted = {}
    for file_id, *key in rows(f"select file_id, date, premise_code, item_code from ({reference_sql.CLASSIFY_PRICE_ROWS_SQL}) where status = 'accepted'"):
        accepted.setdefault(file_id, set()).add(tuple(key))
    facts = {tuple(r) for r in rows("select date, premise_code, item_code from price_facts")}
    staged = rows("select dataset, period, file_id, size_bytes, sha256, staged_at at time zone 'UTC' from staged_files")
    done = {(d, p if d == "prices" else None, s) for d, p, s in rows("select dataset, period, source_checksum from ingest_runs where status = 'completed'")}
    out = []
    for night in nights:
        before = night.replace(day=1) - dt.timedelta(days=1)
        wanted = [("lookup_item", None), ("lookup_premise", None), ("prices", f"{before:%Y-%m}"), ("prices", f"{night:%Y-%m}")]
        for dataset, period in wanted:
            files = [f for f in staged if f[:2] == (dataset, period) and f[5].replace(tzinfo=None) <= night]
            if not files:
                out.append((night.date(), dataset, period, None, "failed", 0, 0, 0, 0, len(facts)))
                continue
            _, _, file_id, size, sha, _ = max(files, key=lambda f: (f[5], f[2]))
            status = "failed" if size == 0 else "skipped" if (dataset, period, sha) in done else "completed"
            if status == "completed":
                done.add((dataset, period, sha))
                facts |= accepted.get(file_id, set())
            out.append((night.date(), dataset, period, file_id, status, *(counts.get(file_id, (0,) * 4) if status == "completed" else (0,) * 4), len(facts)))
        cutoff = max(f[0] for f in facts) - dt.timedelta(days=70)
        facts = {f for f in facts if f[0] >= cutoff}
    return out


def test_nights_over_one_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    got = [tuple(r) for r in jobs.nightly_runs(spark, small_dir, store=store).collect()]
    assert got == expected_runs(small_dir, jobs.NIGHTS)
    assert {r[4] for r in got} == {"completed", "skipped", "failed"}
    pw = jobs.PriceWarehouse.opened(spark, small_dir, store)
    past = PriceData(spark, small_dir).tables.runs().count()
    assert pw.current_runs().count() == past + len(got)
    assert pw.current_runs().where("status = 'running'").count() == 0
    text = pw.wh.read(jobs.RUNS).where("unknown_codes is not null").first()["unknown_codes"]
    assert text.startswith('{"items":[')


def test_options(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-options")
    only = jobs.sync_store(pw, ["2026-08"], lookups_only=True)
    assert [o["dataset"] for o in only] == ["lookup_item", "lookup_premise"] and not pw.wh.exists(jobs.OUTBOX)
    assert {o["outcome"] for o in jobs.sync_store(pw, ["2026-08"], lookups_only=True)} == {"skipped"}
    forced = jobs.sync_store(pw, ["2026-08"], lookups_only=True, force=True)
    assert {o["outcome"] for o in forced} == {"completed"}
    prices = jobs.sync_store(pw, ["2026-08"], skip_lookups=True, skip_alerts=True)
    assert [(o["dataset"], o["outcome"]) for o in prices] == [("prices", "completed")] and not pw.wh.exists(jobs.OUTBOX)
    # Only the months of that file's lines were written.
    assert pw.wh.held_months(jobs.ROLLUP) == {"2026-08"} and "2026-05" not in pw.wh.held_months(jobs.FACTS)


def test_failed_lookup_ends_the_imports_and_is_logged(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-lookup")
    outcomes = jobs.sync_store(pw, ["2026-07"], as_of=dt.datetime(2026, 1, 1), skip_aggregate=True)
    assert [(o["dataset"], o["outcome"], o["reached"]) for o in outcomes] == [
        ("lookup_item", "failed", True), ("lookup_premise", "failed", False), ("prices", "failed", False)]
    assert pw.current_runs().where("error = 'a lookup import failed'").count() == 2


def test_store_without_facts_keeps_its_run_log(spark, small_dir, tmp_path):
    """A store that never got a rollup is not taken for a new one."""
    store = str(tmp_path / "store")
    pw = jobs.PriceWarehouse.opened(spark, small_dir, store)
    pw.wh.drop_partitions(jobs.ROLLUP, [r.period for r in pw.rollup().select("period").distinct().collect()])
    jobs.sync_store(pw, ["2026-08"], skip_aggregate=True)
    runs = spark_rows(pw.current_runs())
    again = jobs.PriceWarehouse.opened(spark, small_dir, store)
    assert spark_rows(again.current_runs()) == runs
    assert {o["outcome"] for o in jobs.sync_store(again, ["2026-08"], skip_aggregate=True)} == {"skipped"}


def test_watches_of_a_store_without_prices(spark, small_dir, tmp_path):
    data = PriceData(spark, small_dir)
    for name in ("item_lookup", "premise_lookup", "watch_rules", "alert_log", "accounts", "ingest_runs", "staged_files", "price_rows"):
        data.tables._read(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    data.facts().limit(0).write.parquet(str(tmp_path / "price_facts.parquet"))
    alerts = jobs.evaluate_watches(spark, str(tmp_path))
    assert alerts.columns == ["watch_id", "observed_on", "observed_price", "threshold_price"] and alerts.count() == 0
    assert jobs.alert_outbox(spark, str(tmp_path)).count() == 0
    assert jobs.stamp_watch_notifications(spark, str(tmp_path)).where("notified").count() == 0


def test_reports_read_the_rollup_of_a_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    pw = jobs.PriceWarehouse.opened(spark, small_dir, store)
    jobs.sync_store(pw, [], lookups_only=True, skip_aggregate=True)
    for report in (reports.latest_prices, reports.price_series, reports.observed_prices_all_scopes, reports.series_change,
                   reports.state_list, reports.national_daily_average, reports.suggested_threshold):
        got = report(spark, store)
        assert spark_rows(got) == spark_rows(report(spark, small_dir)), report.__name__
        assert not any("/facts/" in f for f in got.inputFiles()), report.__name__
    assert spark_rows(reports.cheapest_premises(spark, store)) == spark_rows(reports.cheapest_premises(spark, small_dir))
    series = spark_rows(reports.price_series(spark, store))
    pw.prune(1, force=True)
    assert spark_rows(reports.price_series(spark, store)) == series


def expected_alerts(tables_dir, nights):
    """The same nights, watch by watch."""
    duck = duck_connection(tables_dir)
    rows = lambda sql: duck.execute(sql).fetchall()
    staged = rows("select file_id, staged_at at time zone 'UTC' from staged_files where dataset = 'prices'")
    requests = rows("select created_at at time zone 'UTC', watch_id, user_id, item_code, nullif(state, ''), threshold_price, direction from watch_rules order by created_at, watch_id")
    unverified = {u for u, in rows("select user_id from accounts where email_verified_at is null")}
    items = {i for i, in rows(f"select item_code from ({reference_sql.INGEST_ITEM_LOOKUP_SQL})")}
    logged, watches, taken, out = set(rows("select watch_id, observed_on from alert_log")), {}, set(), []
    duck.execute(f"create or replace view all_lines as select * from read_parquet('{tables_dir}/price_rows.parquet')")
    for before, night in zip([dt.datetime.min, *nights], nights):
        files = [i for i, at in staged if at.replace(tzinfo=None) <= night]
        duck.execute(f"create or replace view price_rows as select * from all_lines where file_id in ({', '.join(map(str, files))})")
        observed = {}
        for day, item, state, average, n in rows(f"select date, item_code, state, cast(avg_price * 10000 as hugeint), sample_count from ({reference_sql.STREAM_ROLLUP_SQL}) qualify date = max(date) over ()"):
            for place in (state, None):
                total, count = observed.get((item, place), (0, 0))
                observed[item, place] = total + average * n, count + n
        for at, watch, user, item, place, threshold, direction in requests:
            if before < at.replace(tzinfo=None) <= night and item in items and threshold > 0 and direction in ("below", "above") and (user, item, place) not in taken:
                watches[watch] = user, item, place, threshold, direction
                taken.add((user, item, place))
        if night == nights[-1]:
            logged -= {(w, d) for w, d in logged if w in watches and watches[w][0] in unverified}
            watches = {w: v for w, v in watches.items() if v[0] not in unverified}
        for watch, (_, item, place, threshold, direction) in watches.items():
            total, count = observed.get((item, place), (0, 0))
            limit = int(threshold * 10000) * count
            if count and (watch, day) not in logged and (total <= limit if direction == "below" else total >= limit):
                logged.add((watch, day))
                out.append((night.date(), watch, day, (2 * total + count) // (2 * count), threshold))
    return sorted(out)


def test_watches_over_several_nights(spark, small_dir):
    got = sorted((r.night, r.watch_id, r.observed_on, int(r.observed_price * 10000), r.threshold_price)
                 for r in jobs.nightly_watch_changes(spark, small_dir).collect())
    assert got == expected_alerts(small_dir, jobs.WATCH_NIGHTS)
    assert len({r[0] for r in got}) == 3


def test_users_add_and_remove_their_own_watches(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-watches")
    some = pw.watches().where("direction = 'below' and threshold_price > 0").orderBy("watch_id").first()
    # Made-up requests: one new scope, the same again, and a user who removes another's watch.
    asked = spark.createDataFrame([{**some.asDict(), "watch_id": 900001 + k, "state": "Nowhere"} for k in range(2)], pw.watches().schema)
    assert [(r.watch_id, r.reason) for r in pw.add_watches(asked).collect()] == [(900002, "duplicate")]
    before = pw.watches().count()
    pw.remove_watches(spark.createDataFrame([(some.user_id + 1, 900001)], "user_id long, watch_id long"))
    assert pw.watches().count() == before
    alerted = pw.alerts().join(pw.watches(), "watch_id").select("user_id", "watch_id").first()
    pw.remove_watches(spark.createDataFrame([alerted, (some.user_id, 900001)], "user_id long, watch_id long"))
    assert pw.watches().count() == before - 2 and pw.alerts().where(F.col("watch_id") == alerted.watch_id).count() == 0
