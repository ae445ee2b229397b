"""Jobs that write tables: imports, restarts, retention, CSV reading, streams."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from pricetide.plans import jobs, reports
from pricetide.sources.warehouse import Warehouse


def test_import_is_idempotent_and_matches_the_upsert(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-import")
    first = pw.import_prices()
    assert {o["outcome"] for o in first} == {"completed"}
    after_first = spark_rows(pw.facts())
    assert after_first == spark_rows(reports.upserted_facts(spark, small_dir))
    second = pw.import_prices()
    assert {o["outcome"] for o in second} == {"skipped"}
    assert spark_rows(pw.facts()) == after_first
    completed = pw.current_runs().where("status = 'completed' AND dataset = 'prices'")
    assert completed.where(F.col("finished_at") > F.lit("2026-12-31")).count() == len(first)
    quarantine = pw.wh.read(jobs.QUARANTINE)
    assert spark_rows(quarantine.select(*[c for c in quarantine.columns])) and quarantine.count() == (
        reports.quarantine_price_rows(spark, small_dir).count())


def test_restart_after_stops_reaches_the_same_table(spark, small_dir):
    got = spark_rows(jobs.restart_drill(spark, small_dir, stops=(1, 2, 3)))
    assert got == spark_rows(reports.upserted_facts(spark, small_dir))


def test_prune_drops_old_months_and_keeps_the_rollup(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-prune")
    before = spark_rows(pw.rollup())
    plan = pw.prune(70).first()
    kept = pw.facts()
    assert kept.where(F.col("date") < F.lit(plan.cutoff)).count() == 0
    assert kept.count() == plan.rows_remaining
    assert spark_rows(pw.rollup()) == before
    assert spark_rows(pw.facts()) == spark_rows(reports.pruned_facts(spark, small_dir))


def test_rebuild_period_only_touches_that_month(spark, small_dir):
    got = spark_rows(jobs.rebuild_rollup_period(spark, small_dir, "2026-07"))
    assert got == spark_rows(reports.rebuilt_rollup_period(spark, small_dir, "2026-07"))


def test_sync_reports_one_row_per_dataset_and_month(spark, small_dir):
    result = jobs.sync_report(spark, small_dir, ["2026-08", "2026-07", "2026-09", "2026-07"])
    rows = {(r.dataset, r.period): r for r in result["outcomes"].collect()}
    assert list(rows) == [("lookup_item", None), ("lookup_premise", None),
                          ("prices", "2026-07"), ("prices", "2026-08"), ("prices", "2026-09")]
    assert rows[("prices", "2026-09")].outcome == "failed"
    assert result["failed"] is True
    for r in rows.values():
        if r.outcome == "completed":
            assert r.rows_read == r.rows_upserted + r.rows_quarantined


def test_an_empty_table_stays_readable(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    none = spark.createDataFrame([], "price decimal(8,2), period string")
    assert tables.overwrite("facts", none, partition_by="period").columns == ["price", "period"]
    tables.replace_partitions("facts", tables.read("facts"))
    assert tables.read("facts").count() == 0 and tables.read("facts").schema["period"].dataType.simpleString() == "string"


def test_stopped_import_leaves_failed_runs_and_one_completed_run_per_file(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-stops")
    started = pw.current_runs().agg(F.max("run_id")).first()[0]
    for limit in (2, 3):
        seen = []

        def stop(step, seen=seen, limit=limit):
            seen.append(step)
            if len(seen) >= limit:
                raise jobs.JobStopped(step)

        pw.on_commit = stop
        try:
            jobs.resume_ingest(pw)
        except jobs.JobStopped:
            pass
    pw.on_commit = lambda step: None
    facts = jobs.resume_ingest(pw)
    assert spark_rows(facts) == spark_rows(reports.upserted_facts(spark, small_dir))
    new_runs = pw.current_runs().where(F.col("run_id") > started)
    statuses = sorted(r.status for r in new_runs.collect())
    files = reports.plan_source_files(spark, small_dir).where("dataset = 'prices' AND action = 'ingest'")
    ingested = files.join(pw.data.tables.price_lines().select("file_id").distinct(), "file_id", "left_semi")
    assert statuses.count("completed") == ingested.count()
    assert statuses.count("failed") >= 1 and "running" not in statuses


def test_command_line_prune_dry_run_and_refusal(spark, small_dir):
    import pytest

    from pricetide import cli

    assert cli.main(["prune", small_dir, "--dry-run"]) == 0
    with pytest.raises(ValueError):
        cli.main(["prune", small_dir, "--keep-days", "30", "--dry-run"])


def test_item_lookup_import_returns_the_cleaned_items(spark, small_dir):
    assert spark_rows(jobs.ingest_item_lookup(spark, small_dir)) == spark_rows(reports.cleaned_items(spark, small_dir))


def test_premise_lookup_import_returns_the_cleaned_premises(spark, small_dir):
    assert spark_rows(jobs.ingest_premise_lookup(spark, small_dir)) == spark_rows(reports.cleaned_premises(spark, small_dir))
