"""Approximate reports against exact counts, and the retention backfill
against a step-by-step recomputation with the plain operators."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from pricetide.operators import ingest, retention, triage
from pricetide.operators import rollup as ru
from pricetide.plans import jobs, reports
from pricetide.plans.context import PriceData


def test_distinct_premise_estimates_within_bounds(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    est = reports.approx_distinct_premises(spark, sf)
    exact = PriceData(spark, sf).facts().groupBy("item_code", "period").agg(
        F.countDistinct("premise_code").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, ["item_code", "period"]).collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.premises_est - r.exact) / r.exact for r in rows]
    assert all(e <= 0.2 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.premises_est >= 1 and r.observations == r.n for r in rows)


def test_distinct_key_estimates_within_bounds(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    est = {r.file_id: r for r in reports.approx_distinct_keys_per_file(spark, sf).collect()}
    accepted = triage.accepted_lines(PriceData(spark, sf).classified())
    exact = accepted.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("date", "premise_code", "item_code").alias("keys")).collect()
    assert set(est) == {r.file_id for r in exact}
    for r in exact:
        e = est[r.file_id]
        assert e.lines == r.lines and e.keys_est <= e.lines
        assert abs(e.keys_est - r.keys) <= 0.05 * r.keys


def test_price_quantiles_within_rank_error(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    d = PriceData(spark, sf)
    q = reports.approx_price_quantiles(spark, sf)
    rows = ru.stated_observations(d.facts(), d.premises)
    key = ["item_code", "state", "period"]
    ranked = rows.select(*key, "price", F.row_number().over(Window.partitionBy(*key).orderBy("price"))
                         .alias("pos"), F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("n"))
    for label, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        target = F.ceil(F.col("n") * share)
        joined = ranked.join(q.select(*key, F.col(label).alias("p")), key).where(F.col("price") == F.col("p"))
        ok = joined.groupBy(*key).agg(
            F.min(F.abs(F.col("pos") - target) - (F.col("n") * 0.01 + 1)).alias("slack"))
        assert ok.count() == q.count(), f"{label} is not one of the group's prices"
        assert ok.where(F.col("slack") > 0).count() == 0, f"{label} outside the rank error"


def test_backfill_equals_step_by_step_recomputation(spark, small_dir):
    got = spark_rows(jobs.backfill_with_retention(spark, small_dir))
    d = PriceData(spark, small_dir)
    staged = d.tables.staged_files()
    classified = d.classified()
    facts = d.facts()
    rollup = ru.daily_rollup(facts, d.premises)
    present = d.tables.price_lines().select("file_id").distinct()
    for f in staged.join(present, "file_id", "left_semi").orderBy("staged_at", "file_id").collect():
        accepted = triage.accepted_lines(classified.where(F.col("file_id") == f.file_id))
        winners = ingest.winning_lines(accepted, staged)
        facts = spark.createDataFrame(
            ingest.upsert(facts, winners, ingest.touched_periods(winners)).collect(), facts.schema)
        rollup = spark.createDataFrame(
            ru.rebuild_period(rollup, facts, d.premises, f.period).collect(), rollup.schema)
        cutoff = retention.cutoff_for(retention.latest_date(facts), 70)
        facts = spark.createDataFrame(retention.retained(facts, cutoff).collect(), facts.schema)
    assert got == spark_rows(rollup)
