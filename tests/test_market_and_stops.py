"""Reports on how prices spread and move, and stores that outlive stopped writes."""

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duck_connection, spark_rows
from pricetide.operators import market
from pricetide.operators import rollup as ru
from pricetide.plans import jobs, reference_sql, reports
from pricetide.sources.warehouse import Warehouse


@pytest.mark.parametrize("name, job, keys", [
    ("PRICE_DISPERSION_SQL", reports.price_dispersion, 2),
    ("CATEGORY_PRICE_INDEX_SQL", reports.category_price_index, 2),
    ("ALERT_DELIVERY_STATUS_SQL", reports.alert_delivery_status, 1),
    ("SUSPECT_PRICES_SQL", jobs.suspect_prices, 3),
])
def test_report_equals_its_sql(spark, small_dir, name, job, keys):
    def by_key(rows):
        return {tuple(r[:keys]): [math.nan if v is None else float(v) for v in r[keys:]] for r in rows}

    got = by_key(job(spark, small_dir).collect())
    want = by_key(duck_connection(small_dir).execute(getattr(reference_sql, name)).fetchall())
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-9, nan_ok=True), key


def test_bulletin_compares_with_the_calendar_month_before(spark):
    schema = "item_code long, period string, avg_price decimal(10,4), min_price decimal(8,2), max_price decimal(8,2), sample_count long"
    rollup = spark.createDataFrame([], schema).unionByName(spark.sql("""
        select 1L item_code, p period, cast(a as decimal(10,4)) avg_price, cast(a as decimal(8,2)) min_price,
               cast(a as decimal(8,2)) max_price, n sample_count
        from values ('2025-12', 2, 1L), ('2025-12', 5, 2L), ('2026-01', 6, 1L), ('2026-03', 6, 1L), ('2026-04', 0, 1L), ('2026-05', 1, 1L) t(p, a, n)"""))
    items = spark.createDataFrame([], "item_code long, item string")
    got = {r.period: (r.avg_price, r.ratio, r.samples, r.item) for r in market.monthly_bulletin(rollup, items).collect()}
    assert got == {"2025-12": (4.0, None, 3, None), "2026-01": (6.0, 1.5, 1, None), "2026-03": (6.0, None, 1, None),
                   "2026-04": (0.0, 0.0, 1, None), "2026-05": (1.0, None, 1, None)}


def test_mended_rollup_equals_the_observations(spark, small_dir):
    pw = jobs.PriceWarehouse.seeded(spark, small_dir, "test-mend")
    assert jobs.mend_rollup(pw).count() == 0
    before = spark_rows(pw.rollup())
    day = pw.rollup().agg(F.max("date").alias("d")).first()["d"]
    broken = pw.rollup().where((F.col("period") == day.strftime("%Y-%m")) & (F.col("date") < F.lit(day)))
    lost = len(before) - pw.rollup().where(F.col("date") < F.lit(day)).count()
    pw.wh.replace_partitions(jobs.ROLLUP, broken.withColumn("sample_count", F.col("sample_count") + (F.col("item_code") == 1).cast("int")), merged=True)
    mended = jobs.mend_rollup(pw)
    assert mended.where("old_avg is null").count() == lost > 0
    assert spark_rows(pw.rollup().select(*ru.ROLLUP_COLUMNS)) == spark_rows(reports.daily_rollup(spark, small_dir))
    assert jobs.mend_rollup(pw).count() == 0


def test_stop_inside_a_write_loses_no_row(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="pricetide-stop-")
    wh = Warehouse(spark, root)
    wh.replace_partitions("t", spark.sql("select id, if(id < 5, '2026-01', '2026-02') period from range(10)"))
    merged = wh.read("t").where("period = '2026-01'").unionByName(spark.sql("select 100L id, '2026-01' period"))

    def stopped(name, partition_by):
        shutil.rmtree(os.path.join(root, name, "period=2026-01"))  # Spark deletes first, too
        raise jobs.JobStopped

    monkeypatch.setattr(wh, "_put", stopped)
    with pytest.raises(jobs.JobStopped):
        wh.replace_partitions("t", merged, merged=True)
    again = Warehouse(spark, root)
    assert again.finish_writes() == ["t"]
    assert sorted(r.id for r in again.read("t").collect()) == [*range(10), 100]
    assert again.finish_writes() == []


def test_second_sync_of_a_kept_store_skips_and_logs(spark, small_dir, monkeypatch):
    store = tempfile.mkdtemp(prefix="pricetide-store-")
    take = jobs.PriceWarehouse.import_prices

    def broken(self, file_ids=None, force=False):
        if self.data.tables.staged_files().where(F.col("file_id") == file_ids[0]).first()["period"] == "2026-07":
            raise ValueError("unreadable month")
        return take(self, file_ids, force)

    monkeypatch.setattr(jobs.PriceWarehouse, "import_prices", broken)
    first = jobs.sync_report(spark, small_dir, ["2026-07", "2026-08"], skip_aggregate=True, store=store)
    assert {r.period: r.outcome for r in first["outcomes"].collect() if r.period} == {"2026-07": "failed", "2026-08": "completed"}
    monkeypatch.setattr(jobs.PriceWarehouse, "import_prices", take)
    second = jobs.sync_report(spark, small_dir, ["2026-07", "2026-08", "2031-01"], skip_aggregate=True, store=store)
    assert {r.period: r.outcome for r in second["outcomes"].collect() if r.period} == {
        "2026-07": "completed", "2026-08": "skipped", "2031-01": "failed"}
    logged = second["warehouse"].current_runs().where("started_at > '2026-12-31'")
    assert {(r.period, r.status) for r in logged.where("dataset = 'prices'").collect()} == {
        ("2026-07", "failed"), ("2026-07", "completed"), ("2026-08", "completed"), ("2026-08", "skipped"), ("2031-01", "failed")}
