"""Jobs that update stored tables: lookup and price imports, rollup
rebuilds, watch evaluation, retention and account removal.

A job works on a `Warehouse` (a folder of Parquet tables). Every write is a
Spark write that commits whole partitions, every stored table is read back
after it is written (which also cuts the lineage), and the audit log gets one
row when a file's import starts and one when it ends, so a stopped job leaves
its run marked as not completed and a restart skips files whose import
completed.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.operators import accounts as acc
from pricetide.operators import ingest, market, retention, runs, triage
from pricetide.operators import rollup as ru
from pricetide.operators import watches as wt
from pricetide.operators import prices
from pricetide.plans.context import PriceData
from pricetide.session import apply_job_conf, new_work_dir
from pricetide.sources import lookups
from pricetide.sources.published import PublishedFiles
from pricetide.sources.staging import period_column
from pricetide.sources.warehouse import FACTS, ITEMS, PREMISES, ROLLUP, Warehouse

RUNS = "runs"
QUARANTINE = "quarantine"
CLASSIFIED = "staging_classified"
ALERTS = "alerts"
OUTBOX = "outbox"
WATCHES = "watches"
ACCOUNTS = "accounts"
COUNTERS = "evaluation_counters"

RUN_SCHEMA = (
    "run_id bigint, dataset string, period string, status string, rows_read bigint, "
    "rows_upserted bigint, rows_quarantined bigint, rows_malformed bigint, "
    f"unknown_codes {runs.CODES}, duration_ms bigint, "
    "peak_memory_bytes bigint, source_checksum string, error string, started_at timestamp, "
    "finished_at timestamp, lines_dropped bigint"
)
RUN_COLUMNS = [
    "run_id", "dataset", "period", "status", "rows_read", "rows_upserted", "rows_quarantined",
    "rows_malformed", "unknown_codes", "duration_ms", "peak_memory_bytes", "source_checksum",
    "error", "started_at", "finished_at", "lines_dropped",
]
COUNTS = ["rows_read", "rows_upserted", "rows_quarantined", "rows_malformed"]
LOOKUPS = ("lookup_item", "lookup_premise")
RUNNING = "running"
COMPLETED = "completed"
SKIPPED = "skipped"
FAILED = "failed"


class JobStopped(RuntimeError):
    """Raised by a commit hook to stop a job between two writes."""


def _noop(step: str) -> None:
    return None


class PriceWarehouse:
    """The stored tables of one deployment plus the published inputs."""

    def __init__(self, spark: SparkSession, root: str, data: PriceData,
                 on_commit: Callable[[str], None] | None = None):
        self.spark = apply_job_conf(spark)
        self.wh = Warehouse(spark, root)
        self.data = data
        self.on_commit = on_commit or _noop
        self.changed_months: set[str] = set()  # months of observations that this job has changed

    # -- set-up ---------------------------------------------------------------

    @classmethod
    def seeded(cls, spark: SparkSession, base_dir: str, label: str,
               on_commit: Callable[[str], None] | None = None) -> "PriceWarehouse":
        """A fresh warehouse folder over the stored facts of `base_dir` and their
        rollup: only months that a job changes are written, the others are read
        where they are."""
        data = PriceData(spark, base_dir)
        pw = cls(spark, new_work_dir(spark, label), data, on_commit)
        pw.wh.lay_over(FACTS, data.facts().select(*ingest.FACT_COLUMNS))
        pw.wh.lay_over(ROLLUP, data.rollup().select(*ru.ROLLUP_COLUMNS))
        pw._take_runs()
        return pw

    @classmethod
    def opened(cls, spark: SparkSession, base_dir: str, store: str) -> "PriceWarehouse":
        """The store kept in folder `store`, taken over by this job: what a stopped
        one left half done is finished. An empty folder starts with a copy of the
        stored facts and run log of `base_dir`."""
        pw = cls(spark, store, PriceData(spark, base_dir))
        if not pw.wh.exists(RUNS):  # written last, so a store with a run log is complete
            pw.wh.replace_partitions(FACTS, pw.data.facts().select(*ingest.FACT_COLUMNS))
            pw.wh.replace_partitions(ROLLUP, ru.daily_rollup(pw.facts(), pw.data.premises))
            pw._take_runs()
        pw.mark_interrupted()
        return pw

    def _take_runs(self) -> None:
        past = self.data.tables.runs().withColumn("lines_dropped", F.lit(None).cast("bigint"))
        self.wh.overwrite(RUNS, runs.codes_to_json(past.select(*RUN_COLUMNS)))

    @classmethod
    def for_day(cls, spark: SparkSession, base_dir: str, label: str,
                day: dt.date | None = None) -> "PriceWarehouse":
        """A fresh warehouse holding only the rollup of one day (default the
        latest rollup day) of the stored facts: what a watch evaluation of
        that day reads."""
        data = PriceData(spark, base_dir)
        pw = cls(spark, new_work_dir(spark, label), data)
        pw.wh.replace_partitions(ROLLUP, data.day_rows(day))
        return pw

    def facts(self) -> DataFrame:
        return self.wh.read_or_empty(FACTS, "date date, premise_code bigint, item_code bigint, price decimal(8,2), period string")

    def rollup(self) -> DataFrame:
        return self.wh.read_or_empty(
            ROLLUP, "date date, item_code bigint, state string, min_price decimal(8,2), max_price decimal(8,2), "
                    "avg_price decimal(10,4), sample_count bigint, period string")

    def last_rollup_day(self) -> dt.date | None:
        """Greatest date of the rollup. Months that lie outside the folder aren't
        rolled up for it: their observations tell."""
        held = self.wh.held_months(ROLLUP)
        own = self.rollup().where(F.col("period").isin(*held)) if held else None
        days = [own.agg(F.max("date").alias("d")).first()["d"] if held else None]
        if self.wh.lies_over(ROLLUP):
            facts = self.data.facts()
            days.append(ru.last_rollup_day(facts.where(~F.col("period").isin(*held)) if held else facts, self.data.premises))
        return max((d for d in days if d is not None), default=None)

    def runs(self) -> DataFrame:
        log = self.wh.read_or_empty(RUNS, RUN_SCHEMA.replace(runs.CODES, "string"))
        return runs.codes_from_json(log)

    def items(self) -> DataFrame:
        return self.wh.read(ITEMS) if self.wh.exists(ITEMS) else self.data.items

    def premises(self) -> DataFrame:
        return self.wh.read(PREMISES) if self.wh.exists(PREMISES) else self.data.premises

    def watches(self) -> DataFrame:
        return self.wh.read(WATCHES) if self.wh.exists(WATCHES) else self.data.tables.watches()

    def alerts(self) -> DataFrame:
        return self.wh.read(ALERTS) if self.wh.exists(ALERTS) else self.data.tables.alerts()

    def accounts(self) -> DataFrame:
        return self.wh.read(ACCOUNTS) if self.wh.exists(ACCOUNTS) else self.data.tables.accounts()

    def add_watches(self, requests: DataFrame) -> DataFrame:
        """Add the watches that users ask for, so that the next evaluation meets
        them; returns those refused, with a reason."""
        kept, refused = wt.add_watches(self.watches(), requests, self.items())
        refused = self.wh.overwrite("staging_refused_watches", refused)
        self.wh.overwrite(WATCHES, kept, merged=True)
        return refused

    def remove_watches(self, requests: DataFrame) -> None:
        """Remove the watches named by (user_id, watch_id) with their alerts. A
        user can only remove their own."""
        kept = wt.remove_watches(self.watches(), requests)
        gone = self.wh.overwrite("staging_removed_watches", self.watches().join(kept, "watch_id", "left_anti").select("watch_id"))
        self.wh.overwrite(ALERTS, self.alerts().join(gone, "watch_id", "left_anti"), merged=True)
        self.wh.overwrite(WATCHES, self.watches().join(gone, "watch_id", "left_anti"), merged=True)

    def remove_accounts(self, users: list[int] | None = None) -> DataFrame:
        """Remove accounts (default: those never verified) with their watches and
        alerts; returns what was removed per user."""
        everyone = self.accounts()
        chosen = acc.unverified_accounts(everyone) if users is None else everyone.where(F.col("user_id").isin(*users)).select("user_id")
        out = acc.cascade_delete(everyone, self.watches(), self.alerts(), self.wh.overwrite("staging_removed_accounts", chosen))
        report = self.wh.overwrite("removal_report", out["report"])
        # Accounts go last: until then, a removal cut short can be repeated.
        self.wh.overwrite(ALERTS, out["alerts"], merged=True)
        self.wh.overwrite(WATCHES, out["watches"], merged=True)
        self.wh.overwrite(ACCOUNTS, out["accounts"], merged=True)
        return report

    def _commit(self, step: str) -> None:
        self.on_commit(step)

    # -- audit log ----------------------------------------------------------------

    def current_runs(self) -> DataFrame:
        """One row per run: its terminal row when it has one, else its start row."""
        w = Window.partitionBy("run_id").orderBy(F.col("finished_at").desc_nulls_last())
        return self.runs().withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    def _next_run_id(self) -> int:
        top = self.runs().agg(F.max("run_id").alias("m")).first()["m"]
        return (top or 0) + 1

    def _log(self, rows: list[dict]) -> None:
        if rows:
            full = [{c: r.get(c) for c in RUN_COLUMNS} for r in rows]
            self.wh.append(RUNS, runs.codes_to_json(self.spark.createDataFrame(full, RUN_SCHEMA)))

    def _log_unread(self, dataset: str, period: str | None, file_id: int | None, sha: str | None, status: str,
                    error: str | None = None) -> dict:
        """One run row for a file that was skipped or could not be imported;
        returns its outcome."""
        zeros = dict.fromkeys(COUNTS, 0)
        self._log([{**zeros, "run_id": self._next_run_id(), "dataset": dataset, "period": period, "status": status,
                    "source_checksum": sha, "error": error, "started_at": _now(), "finished_at": _now()}])
        return {"dataset": dataset, "period": period, "file_id": file_id, "outcome": status, **zeros}

    def mark_interrupted(self, error: str = "interrupted before completion") -> int:
        """Finish writes cut short by a stopped job, and give every run that it
        left 'running' a 'failed' end row."""
        self.wh.finish_writes()
        open_runs = self.current_runs().where(F.col("status") == RUNNING).collect()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._log([
            {**r.asDict(recursive=True), "status": FAILED, "error": error,
             "finished_at": now} for r in open_runs
        ])
        return len(open_runs)

    # -- lookups --------------------------------------------------------------------

    def import_lookup(self, dataset: str, file_id: int | None, force: bool = False) -> dict:
        """Import one lookup file (dataset lookup_item or lookup_premise). Unless
        lookups stand alone, the lines of other files count too: of all lines with a
        code the last one wins. Codes keep the time when they were first stored.
        `force` imports a file again whose content is imported already."""
        plan = ingest.plan_files(self.data.tables.staged_files(), self.current_runs())
        if file_id is None:
            return self._log_unread(dataset, None, None, None, FAILED, "no file is staged")
        action = plan.where(F.col("file_id") == file_id).first()["action"]
        sha = self.data.tables.staged_files().where(F.col("file_id") == file_id).first()["sha256"]
        if action == ingest.ERROR:
            return self._log_unread(dataset, None, file_id, sha, FAILED, "the staged file is empty")
        if action == ingest.SKIP and not force:
            return self._log_unread(dataset, None, file_id, sha, SKIPPED)
        started = time.time()
        run_id = self._next_run_id()
        begin = {"run_id": run_id, "dataset": dataset, "status": RUNNING, "rows_read": 0,
                 "rows_upserted": 0, "rows_quarantined": 0, "rows_malformed": 0,
                 "source_checksum": sha, "started_at": _now()}
        self._log([begin])
        if dataset == "lookup_item":
            lines = self.data.tables.item_lines().where(F.col("file_id") == file_id)
            parsed = lookups.parse_item_lines(lines)
            cleaned = lookups.clean_items(lines) if self.data.tables.lookups_stand_alone else self.data.items
            name, key = ITEMS, "item_code"
        else:
            lines = self.data.tables.premise_lines().where(F.col("file_id") == file_id)
            parsed = lookups.parse_premise_lines(lines)
            cleaned = lookups.clean_premises(lines) if self.data.tables.lookups_stand_alone else self.data.premises
            name, key = PREMISES, "premise_code"
        now = F.lit(_now()).cast("timestamp")
        new = cleaned.withColumn("created_at", now).withColumn("updated_at", now)
        if self.wh.exists(name):
            old = self.wh.read(name)
            kept_created = old.select(key, F.col("created_at").alias("_old_created"))
            new = new.join(kept_created, key, "left").withColumn(
                "created_at", F.coalesce("_old_created", "created_at")
            ).drop("_old_created")
            new = new.unionByName(old.join(new.select(key), key, "left_anti"))
        self.wh.overwrite(name, new, merged=True)
        self._commit(f"{name}:{file_id}")
        row = lookups.lookup_line_counts(parsed, dataset).first()
        counts = {c: row[c] if row else 0 for c in COUNTS}
        self._log([{**begin, **counts, "status": COMPLETED, "lines_dropped": self.data.tables.dropped_lines(file_id),
                    "duration_ms": int((time.time() - started) * 1000), "finished_at": _now()}])
        self._commit(f"{RUNS}:{file_id}")
        return {"dataset": dataset, "period": None, "file_id": file_id, "outcome": COMPLETED, **counts}

    # -- prices --------------------------------------------------------------------

    def import_prices(self, file_ids: list[int] | None = None, force: bool = False) -> list[dict]:
        """Apply staged price files to the facts: classify, quarantine, upsert
        (later line wins) and log one run per file. Files whose content was
        already imported for their month are skipped unless forced, empty files fail."""
        if not self.items().limit(1).count() or not self.premises().limit(1).count():
            raise ValueError("refusing to import prices while a cleaned lookup is empty")
        staged = self.data.tables.staged_files()
        plan = ingest.plan_files(staged, self.current_runs()).where(F.col("dataset") == ingest.PRICES)
        if file_ids is not None:
            plan = plan.where(F.col("file_id").isin(file_ids))
        else:
            present = self.data.tables.price_lines().select("file_id").distinct()
            plan = plan.join(present, "file_id", "left_semi")
        plan_rows = {r["file_id"]: r for r in plan.join(staged.select("file_id", "sha256"), "file_id").collect()}
        outcomes = []
        todo = []
        for fid in sorted(plan_rows):
            r = plan_rows[fid]
            if r["action"] == ingest.INGEST or r["action"] == ingest.SKIP and force:
                todo.append(fid)
            else:
                outcome = SKIPPED if r["action"] == ingest.SKIP else FAILED
                outcomes.append(self._log_unread(ingest.PRICES, r["period"], fid, r["sha256"], outcome,
                                                 None if outcome == SKIPPED else "the staged file is empty"))
        if not todo:
            return outcomes
        started = time.time()
        first_id = self._next_run_id()
        # A price file's month comes from its name (the staging log's month
        # when the name carries none).
        shas = {r["file_id"]: (r["sha256"], r["name_period"] or r["period"]) for r in
                staged.where(F.col("file_id").isin(todo))
                .select("file_id", "sha256", "period", period_column("file_name").alias("name_period"))
                .collect()}
        begins = {fid: {"run_id": first_id + i, "dataset": ingest.PRICES, "period": shas[fid][1],
                        "status": RUNNING, "rows_read": 0, "rows_upserted": 0, "rows_quarantined": 0,
                        "rows_malformed": 0, "source_checksum": shas[fid][0], "started_at": _now()}
                  for i, fid in enumerate(todo)}
        self._log(list(begins.values()))

        # Classify once and keep the result as a staging table: the quarantine,
        # the upsert and the unknown codes all read it instead of re-parsing. The
        # lines of each file are counted while they are written.
        lines = triage.distinct_lines(
            self.data.tables.price_lines().where(F.col("file_id").isin(todo))
        )
        classified = triage.classify_lines(lines, self.items(), self.premises())
        seen = Observation()
        classified = self.wh.overwrite(CLASSIFIED, classified.observe(seen, *triage.file_counters(todo)))
        counts = triage.counted_files(seen.get, todo)
        self._commit(CLASSIFIED)

        quarantined = triage.quarantine_reason(classified)
        self.wh.replace_partitions(QUARANTINE, quarantined, partition_by="file_id")
        self._commit(QUARANTINE)

        winners = ingest.winning_lines(triage.accepted_lines(classified), staged)
        periods = ingest.touched_periods(winners)
        if periods:
            stored = self.facts().where(F.col("period").isin(periods))
            self.wh.replace_partitions(FACTS, ingest.merge_facts(stored, winners), merged=True)
        self.changed_months |= set(periods)
        self._commit(FACTS)

        codes = {r["file_id"]: r for r in triage.unknown_codes(classified).collect()}
        elapsed = int((time.time() - started) * 1000)
        ends = []
        for fid in todo:
            u = codes.get(fid)
            payload = None
            if u is not None and (u["items"] is not None or u["premises"] is not None):
                payload = {"items": u["items"] or [], "premises": u["premises"] or []}
            ends.append({**begins[fid], **counts[fid], "status": COMPLETED,
                         "lines_dropped": self.data.tables.dropped_lines(fid),
                         "unknown_codes": payload, "duration_ms": elapsed, "finished_at": _now()})
            outcomes.append({"dataset": ingest.PRICES, "period": shas[fid][1], "file_id": fid,
                             "outcome": COMPLETED, **counts[fid]})
        self._log(ends)
        self._commit(RUNS)
        return outcomes

    # -- rollup -------------------------------------------------------------------

    def rebuild_rollup(self, period: str) -> None:
        """Recompute month `period` from the current facts and merge it into
        the stored rollup, rewriting only that month's partition."""
        ru.month_bounds(period)
        self.rebuild_rollups([period])

    def rebuild_rollups(self, periods: list[str]) -> None:
        """As rebuild_rollup, for several months in one write."""
        if periods:
            months = F.col("period").isin(*periods)
            new = ru.daily_rollup(self.facts().where(months), self.premises())
            self.wh.replace_partitions(ROLLUP, ru.merge_rollup(self.rollup().where(months), new), merged=True)
            self._commit(f"{ROLLUP}:{','.join(sorted(periods))}")

    # -- retention ----------------------------------------------------------------

    def prune(self, days: int = retention.DEFAULT_KEEP_DAYS, force: bool = False,
              dry_run: bool = False) -> DataFrame:
        """Delete facts before the retention cutoff: whole months before the
        cutoff's month are dropped, the month that straddles it rewritten.
        Returns the prune plan; the rollup is checked to be unchanged."""
        days = retention.keep_days(days, force)
        facts = self.facts()
        plan = retention.prune_plan(facts, days)
        row = plan.first()
        # The plan is kept as values: the files it was computed from are
        # about to be replaced.
        plan = self.spark.createDataFrame([row], plan.schema)
        if dry_run or row["cutoff"] is None:
            return plan
        cutoff = row["cutoff"]
        month = retention.periods_before(cutoff)
        held = not self.wh.lies_over(ROLLUP)
        rollup_before = self.rollup().count() if held else None
        old = [r["period"] for r in facts.select("period").distinct().collect() if r["period"] < month]
        straddling = facts.where((F.col("period") == month) & (F.col("date") >= F.lit(cutoff)))
        if facts.where((F.col("period") == month) & (F.col("date") < F.lit(cutoff))).limit(1).count():
            if straddling.limit(1).count():
                self.wh.replace_partitions(FACTS, straddling, merged=True)
            else:
                old.append(month)
        self.wh.drop_partitions(FACTS, old)
        self._commit(f"{FACTS}:prune")
        if held and self.rollup().count() != rollup_before:
            raise RuntimeError("prune changed the rollup")
        return plan


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _latest_files(staged: DataFrame) -> DataFrame:
    """The latest staged file of every (dataset, period)."""
    order = F.struct("staged_at", "file_id")
    return staged.groupBy("dataset", "period").agg(F.max_by("file_id", order).alias("file_id"))


# ---- jobs of (spark, tables_dir) ---------------------------------------------------

def ingest_monthly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every newly staged price file into a warehouse seeded with the
    stored facts; returns the fact table as written."""
    pw = PriceWarehouse.seeded(spark, base_dir, "ingest")
    pw.import_prices()
    return pw.facts().select(*ingest.FACT_COLUMNS)


def resume_ingest(pw: PriceWarehouse) -> DataFrame:
    """Restart an import after a stop: runs left open are marked failed, files
    whose run completed are skipped, the rest applied again."""
    pw.mark_interrupted()
    pw.import_prices()
    return pw.facts().select(*ingest.FACT_COLUMNS)


def daily_rollup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the rollup of the stored facts and write it partitioned by month."""
    return _rollup_warehouse(spark, base_dir, "rollup").rollup().select(*ru.ROLLUP_COLUMNS)


def _rollup_warehouse(spark: SparkSession, base_dir: str, label: str) -> PriceWarehouse:
    """A fresh warehouse holding only the rollup of the stored facts, which are
    read where they are."""
    pw = PriceWarehouse(spark, new_work_dir(spark, label), PriceData(spark, base_dir))
    pw.wh.replace_partitions(ROLLUP, pw.data.rollup())
    return pw


def rebuild_rollup_period(spark: SparkSession, base_dir: str, period: str = "2026-07") -> DataFrame:
    """Import the staged price files, then rebuild one month of the rollup."""
    ru.month_bounds(period)
    pw = PriceWarehouse.seeded(spark, base_dir, "rebuild")
    pw.import_prices()
    pw.rebuild_rollup(period)
    return pw.rollup().select(*ru.ROLLUP_COLUMNS)


def prune_observations(spark: SparkSession, base_dir: str, days: int = retention.DEFAULT_KEEP_DAYS,
                       force: bool = False) -> DataFrame:
    """Prune a warehouse seeded with the stored facts; returns the kept facts."""
    pw = PriceWarehouse.seeded(spark, base_dir, "prune")
    pw.prune(days, force)
    return pw.facts().select(*ingest.FACT_COLUMNS)


def backfill_with_retention(spark: SparkSession, base_dir: str,
                            days: int = retention.DEFAULT_KEEP_DAYS) -> DataFrame:
    """Apply staged price files one at a time in staging order; after each,
    rebuild that file's month of the rollup and prune the facts."""
    return _backfilled(spark, base_dir, days).rollup().select(*ru.ROLLUP_COLUMNS)


def _backfilled(spark: SparkSession, base_dir: str, days: int) -> PriceWarehouse:
    pw = PriceWarehouse.seeded(spark, base_dir, "backfill")
    staged = pw.data.tables.staged_files()
    present = pw.data.tables.price_lines().select("file_id").distinct()
    files = staged.join(present, "file_id", "left_semi").orderBy("staged_at", "file_id").collect()
    for f in files:
        pw.import_prices([f["file_id"]])
        if f["period"]:
            pw.rebuild_rollup(f["period"])
        pw.prune(days)
    return pw


def monthly_price_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and month, the national price and its change from the month
    before, read from the rollup that a backfill with retention leaves."""
    rollup = backfill_with_retention(spark, base_dir)
    return market.monthly_bulletin(rollup, PriceData(spark, base_dir).items)


def suspect_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the staged price files, then list the stored prices that a slipped
    decimal point may explain."""
    return market.suspect_prices(ingest_monthly_prices(spark, base_dir))


def repair_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill with retention, then mend the rollup groups that late lines for
    other months left behind; returns the groups mended."""
    return mend_rollup(_backfilled(spark, base_dir, retention.DEFAULT_KEEP_DAYS))


def mend_rollup(pw: PriceWarehouse) -> DataFrame:
    """Rewrite the rollup groups that differ from the stored observations.
    Groups of pruned days can't be checked and stay."""
    values = ["min_price", "max_price", "avg_price", "sample_count"]
    old = pw.rollup().select(*ru.ROLLUP_KEY, F.struct(*values).alias("old"))
    facts = pw.facts()
    if pw.wh.lies_over(FACTS):  # months that this job hasn't touched agree
        facts = facts.where(F.col("period").isin(*pw.wh.held_months(FACTS), *pw.wh.held_months(ROLLUP)))
    # Pruning leaves no observation before its cutoff.
    new = ru.daily_rollup(facts, pw.premises())
    stale = new.join(old, ru.ROLLUP_KEY, "left").where(~F.col("old").eqNullSafe(F.struct(*values)))
    stale = pw.wh.overwrite("staging_stale_groups", stale)
    periods = [r["period"] for r in stale.select("period").distinct().collect()]
    if periods:
        stored = pw.rollup().where(F.col("period").isin(periods))
        pw.wh.replace_partitions(ROLLUP, ru.merge_rollup(stored, stale), merged=True)
        pw._commit(f"{ROLLUP}:mend")
    return stale.select(
        *ru.ROLLUP_KEY, F.col("old.avg_price").alias("old_avg"), F.col("old.sample_count").alias("old_count"),
        F.col("avg_price").alias("new_avg"), F.col("sample_count").alias("new_count"),
    )


def sync_months(spark: SparkSession, base_dir: str,
                periods: list[str] | None = None, skip_aggregate: bool = False) -> DataFrame:
    """The scheduled entry point: lookups, then each month oldest first, then
    the rollups of imported months, then watch evaluation. One outcome row per
    dataset and month; a month that fails doesn't stop the others."""
    return sync_report(spark, base_dir, periods, skip_aggregate)["outcomes"]


def sync_report(spark: SparkSession, base_dir: str, periods: list[str] | None = None,
                skip_aggregate: bool = False, store: str | None = None, **options) -> dict:
    """As sync_months, with the warehouse and its totals per month. `store` is a
    folder kept between syncs, so that a later one skips what is already imported;
    `options` are those of sync_store."""
    pw = PriceWarehouse.opened(spark, base_dir, store) if store else PriceWarehouse.seeded(spark, base_dir, "sync")
    outcomes = sync_store(pw, periods or ["2026-07", "2026-08", "2026-09"], skip_aggregate=skip_aggregate, **options)
    return {"outcomes": _outcome_rows(pw.spark, outcomes), "failed": any(o["outcome"] == FAILED for o in outcomes),
            "warehouse": pw, "totals": retention.monthly_storage(pw.facts(), pw.rollup())}


def sync_store(pw: PriceWarehouse, periods: list[str], as_of: dt.datetime | None = None, force: bool = False,
               lookups_only: bool = False, skip_lookups: bool = False, skip_aggregate: bool = False,
               skip_alerts: bool = False, count_facts: bool = False) -> list[dict]:
    """Sync a store with the files staged by `as_of` (default: all) and return one
    outcome per dataset and month, each of which has a row in the run log.

    force imports files again whose content is imported already; lookups_only
    leaves the prices, skip_lookups the lookups; skip_aggregate leaves the rollups and,
    since they read them, the watches; skip_alerts only the watches. count_facts
    adds to each outcome the observations stored after it. After a failed lookup nothing
    else is imported, and the later outcomes say that they were not `reached`.
    """
    periods = sorted(set(periods))
    for p in periods:
        ru.month_bounds(p)
    staged = pw.data.tables.staged_files()
    if as_of is not None:
        staged = staged.where(F.col("staged_at") <= F.lit(as_of))
    latest = {(r["dataset"], r["period"]): r["file_id"] for r in _latest_files(staged).collect()}
    wanted = [] if skip_lookups else [(dataset, None) for dataset in LOOKUPS]
    wanted += [] if lookups_only else [(ingest.PRICES, p) for p in periods]
    outcomes, lookup_failed = [], False
    for dataset, period in wanted:
        file_id = latest.get((dataset, period))
        if lookup_failed:
            outcome = {**pw._log_unread(dataset, period, file_id, None, FAILED, "a lookup import failed"), "reached": False}
        elif file_id is None:
            outcome = pw._log_unread(dataset, period, None, None, FAILED, "no file is staged")
        else:
            outcome = _import_one(pw, dataset, period, file_id, force)
        lookup_failed |= dataset in LOOKUPS and outcome["outcome"] == FAILED
        outcomes.append({"reached": True, **outcome, **({"facts": pw.facts().count()} if count_facts else {})})
    if not skip_aggregate:
        pw.rebuild_rollups([o["period"] for o in outcomes if o["dataset"] == ingest.PRICES and o["outcome"] == COMPLETED])
        if not (skip_alerts or lookups_only):
            evaluate_and_record(pw, stamped_at=as_of)
    return outcomes


def _import_one(pw: PriceWarehouse, dataset: str, period: str | None, file_id: int, force: bool) -> dict:
    """Import one file. One that throws is recorded as failed, and the next one still runs."""
    try:
        if dataset in LOOKUPS:
            return pw.import_lookup(dataset, file_id, force)
        return pw.import_prices([file_id], force)[0]
    except JobStopped:
        raise
    except Exception as error:
        if not pw.mark_interrupted(str(error)):
            pw._log_unread(dataset, period, file_id, None, FAILED, str(error))
        return {"dataset": dataset, "period": period, "file_id": file_id, "outcome": FAILED, **dict.fromkeys(COUNTS, 0)}


def _outcome_rows(spark: SparkSession, outcomes: list[dict]) -> DataFrame:
    columns = ["dataset", "period", "file_id", "outcome", *COUNTS]
    schema = "dataset string, period string, file_id bigint, outcome string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return spark.createDataFrame([tuple(o[c] for c in columns) for o in outcomes], schema)


def load_files(spark: SparkSession, paths: list[str], store: str, force: bool = False) -> PriceWarehouse:
    """Load published CSV files into the store, lookups first, then the price files
    in the order given, and roll up the months that changed.

    An empty store is filled from the files alone. Files whose content is loaded
    already are skipped unless forced; a missing or empty one is refused."""
    wh = Warehouse(spark, store)
    wh.finish_writes()
    files = PublishedFiles(wh, paths)
    pw = PriceWarehouse(spark, store, PriceData(spark, None, files))
    pw.mark_interrupted()
    plan = ingest.plan_files(files.staged_files().where(F.col("file_id").isin(*files.paths)), pw.current_runs())
    files.read(sorted(r["file_id"] for r in plan.collect() if force or r["action"] == ingest.INGEST))
    for dataset in LOOKUPS:
        for file_id in (i for i, d in files.datasets.items() if d == dataset):
            pw.import_lookup(dataset, file_id, force)
    prices = [i for i, d in files.datasets.items() if d == ingest.PRICES]
    if prices:
        pw.import_prices(prices, force)
    # Months without a rollup are those of a load that stopped before it.
    pw.rebuild_rollups(sorted(pw.changed_months | pw.wh.held_months(FACTS) - pw.wh.held_months(ROLLUP)))
    return pw


def load_published_files(spark: SparkSession, paths: list[str], store: str | None = None, force: bool = False) -> DataFrame:
    """As load_files; returns the store's daily rollup with item names."""
    pw = load_files(spark, paths, store or new_work_dir(spark, "published"), force)
    return pw.rollup().join(pw.items().select("item_code", "item"), "item_code").select(
        "date", "item_code", "state", "item", "min_price", "max_price", "avg_price", "sample_count", "period")


NIGHTS = (dt.datetime(2026, 8, 22, 12), dt.datetime(2026, 9, 1, 12), dt.datetime(2026, 9, 2, 12))


def nightly_runs(spark: SparkSession, base_dir: str, nights: tuple[dt.datetime, ...] = NIGHTS,
                 store: str | None = None) -> DataFrame:
    """Sync the last and the current month on several nights over one kept store,
    each time with the files staged by then, and prune it after each.

    Every night takes the store over anew, as a later session does. Returns the
    runs of those nights; a failed lookup ends its night."""
    store = store or new_work_dir(spark, "nightly")
    rows = []
    for night in sorted(nights):
        pw = PriceWarehouse.opened(spark, base_dir, store)
        periods = resolve_periods(last=2, today=night.date())
        outcomes = sync_store(pw, periods, as_of=night, count_facts=True)
        pw.prune()
        rows += [(night.date(), *(o[c] for c in ("dataset", "period", "file_id", "outcome", *COUNTS, "facts"))) for o in outcomes if o["reached"]]
    counts = ", ".join(f"{c} bigint" for c in (*COUNTS, "facts"))
    return spark.createDataFrame(rows, f"night date, dataset string, period string, file_id bigint, status string, {counts}")


WATCH_NIGHTS = (dt.datetime(2026, 8, 1, 12), dt.datetime(2026, 8, 21, 12), dt.datetime(2026, 9, 1, 12))


def nightly_watch_changes(spark: SparkSession, base_dir: str, nights: tuple[dt.datetime, ...] = WATCH_NIGHTS,
                          store: str | None = None) -> DataFrame:
    """Evaluate watches on several nights over one kept store, while prices arrive
    and users come and go; returns each night's new alerts.

    The store starts without watches. Every night imports the price files staged by
    then and adds the watches created since the night before; on the last one the
    unverified accounts are removed first. Alerts removed later stay in the result."""
    store = store or new_work_dir(spark, "watch-nights")
    nights = sorted(nights)
    for before, night in zip([None, *nights], nights):
        pw = PriceWarehouse.opened(spark, base_dir, store)
        if not pw.wh.exists(WATCHES):
            pw.wh.overwrite(WATCHES, pw.watches().limit(0))
        staged = pw.data.tables.staged_files().where((F.col("dataset") == ingest.PRICES) & (F.col("staged_at") <= F.lit(night)))
        present = staged.join(pw.data.tables.price_lines(), "file_id", "left_semi")
        if files := [r["file_id"] for r in present.select("file_id").collect()]:
            pw.import_prices(files)
        pw.rebuild_rollups(sorted(pw.changed_months))
        asked = pw.data.tables.watches().where(F.col("created_at") <= F.lit(night))
        pw.add_watches(asked if before is None else asked.where(F.col("created_at") > F.lit(before)))
        if night == nights[-1]:
            pw.remove_accounts()
        new = evaluate_and_record(pw, stamped_at=night)
        alerts = new.select(F.lit(night.date()).alias("night"), "watch_id", "observed_on", "observed_price", "threshold_price")
        pw.wh.append("nightly_alerts", alerts)
    return pw.wh.read("nightly_alerts")


def evaluate_and_record(pw: PriceWarehouse, day: dt.date | None = None,
                        stamped_at: dt.datetime | None = None) -> DataFrame:
    """Evaluate all watches for one day against the stored rollup, append the
    new alerts and their outbox records, and stamp the watches."""
    rollup = pw.rollup()
    stamped_at = stamped_at or _now()
    # A store without a rollup has observed nothing, whatever the day.
    day = day or pw.last_rollup_day() or stamped_at.date()
    watches, alerts = pw.watches(), pw.alerts()
    day_rows = ru.days_between(rollup, day, day)
    assessed = wt.assess(watches, prices.observed_prices(day_rows))
    created = pw.wh.overwrite("staging_created", wt.new_alerts(assessed, alerts, day))
    pw.wh.append(COUNTERS, wt.evaluation_counts(assessed, created, day))
    outbox = wt.alert_outbox(created, watches, pw.accounts(), pw.items())
    if pw.wh.exists(OUTBOX):
        sent = pw.wh.read(OUTBOX).select("watch_id", "observed_on")
        outbox = outbox.join(sent, ["watch_id", "observed_on"], "left_anti")
    # Appending to the outbox is the commit point of an alert; the alert log
    # and the watch stamps are derived from it, so a rerun after a stop
    # neither loses nor repeats a notification.
    pw.wh.append(OUTBOX, outbox)
    pw._commit(OUTBOX)
    sent_today = pw.wh.read(OUTBOX).where(F.col("observed_on") == F.lit(day)).join(watches.select("watch_id"), "watch_id", "left_semi")
    new = sent_today.join(
        alerts.where(F.col("observed_on") == F.lit(day)).select("watch_id"), "watch_id", "left_anti"
    ).select("watch_id", "observed_on", "observed_price", "threshold_price",
             F.lit(stamped_at).cast("timestamp").alias("notified_at"))
    new = pw.wh.overwrite("staging_new_alerts", new)
    if not pw.wh.exists(ALERTS):
        pw.wh.overwrite(ALERTS, alerts)
    pw.wh.append(ALERTS, new.select(*alerts.columns))
    stamps = wt.stamp_notifications(watches, new, stamped_at).select("watch_id", "last_notified_at")
    pw.wh.overwrite(WATCHES, watches.drop("last_notified_at").join(stamps, "watch_id").select(*watches.columns), merged=True)
    pw._commit(ALERTS)
    return new


def restart_drill(spark: SparkSession, base_dir: str, stops: tuple[int, ...] = (1, 3, 4)) -> DataFrame:
    """Recovery drill for the price import: stop it after the given numbers of
    commits (each stop a fresh attempt), restart it until it finishes, and
    return the final fact table. It must equal one uninterrupted import."""
    pw = PriceWarehouse.seeded(spark, base_dir, "restart")
    for limit in stops:
        seen = []

        def stop_after(step: str, seen=seen, limit=limit) -> None:
            seen.append(step)
            if len(seen) >= limit:
                raise JobStopped(f"stopped after {step}")

        pw.on_commit = stop_after
        try:
            resume_ingest(pw)
        except JobStopped:
            pass
    pw.on_commit = _noop
    return resume_ingest(pw)


def _plain_warehouse(spark: SparkSession, base_dir: str, label: str) -> PriceWarehouse:
    """A fresh warehouse holding only the run log of `base_dir`."""
    pw = PriceWarehouse(spark, new_work_dir(spark, label), PriceData(spark, base_dir))
    pw._take_runs()
    return pw


def _import_latest_lookup(spark: SparkSession, base_dir: str, dataset: str) -> PriceWarehouse:
    pw = _plain_warehouse(spark, base_dir, dataset)
    latest = _latest_files(pw.data.tables.staged_files().where(F.col("dataset") == dataset)).first()
    pw.import_lookup(dataset, None if latest is None else latest["file_id"])
    return pw


def ingest_item_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the latest staged item lookup file; returns the items table."""
    return _import_latest_lookup(spark, base_dir, "lookup_item").items().select(*lookups.ITEM_COLUMNS)


def ingest_premise_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the latest staged premise lookup file; returns the premises table."""
    pw = _import_latest_lookup(spark, base_dir, "lookup_premise")
    return pw.premises().select(*lookups.PREMISE_COLUMNS)


def quarantine_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every staged price line and write the rejected ones to the
    quarantine table, partitioned by file; returns the table."""
    data = PriceData(spark, base_dir)
    wh = Warehouse(spark, new_work_dir(spark, "quarantine"))
    wh.replace_partitions(QUARANTINE, triage.quarantine_reason(data.classified()), partition_by="file_id")
    return wh.read(QUARANTINE).select(
        F.col("file_id").cast("bigint").alias("file_id"), "line_no", "date", "premise_code", "item_code", "price", "reason"
    )


def evaluate_watches(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Evaluate every watch on one day (default the latest rollup day) of a
    warehouse seeded with the stored tables; records alerts, outbox, stamps
    and the evaluation counters, returns the alerts created."""
    when = wt.parse_day(day)
    pw = PriceWarehouse.for_day(spark, base_dir, "alerts", when)
    new = evaluate_and_record(pw, when)
    return new.select("watch_id", "observed_on", "observed_price", "threshold_price")


def alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """As evaluate_watches; returns the outbox records it appended."""
    pw = PriceWarehouse.for_day(spark, base_dir, "outbox")
    evaluate_and_record(pw)
    return pw.wh.read(OUTBOX).select(*wt.OUTBOX_COLUMNS)


def stamp_watch_notifications(spark: SparkSession, base_dir: str,
                              stamped_at: dt.datetime = dt.datetime(2026, 8, 1, 7, 15, 0)) -> DataFrame:
    """As evaluate_watches with evaluation time `stamped_at`; returns every
    watch with its (possibly new) last notification time."""
    pw = PriceWarehouse.for_day(spark, base_dir, "stamps")
    new = evaluate_and_record(pw, stamped_at=stamped_at)
    fired = new.select("watch_id").distinct().withColumn("notified", F.lit(True))
    return pw.wh.read(WATCHES).join(fired, "watch_id", "left").select(
        "watch_id", "last_notified_at", F.coalesce("notified", F.lit(False)).alias("notified")
    )


def load_watch_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the stored watch rules, write the valid ones as the watch
    table and the rejected ones with their reason; returns every verdict."""
    data = PriceData(spark, base_dir)
    wh = Warehouse(spark, new_work_dir(spark, "watch-rules"))
    verdicts = wh.overwrite("watch_verdicts", wt.validate_rules(data.tables.watches(), data.items))
    valid = data.tables.watches().join(verdicts.where("valid").select("watch_id"), "watch_id", "left_semi")
    wh.overwrite(WATCHES, valid)
    wh.overwrite("rejected_watches", verdicts.where(~F.col("valid")))
    return verdicts


def cascade_delete_accounts(spark: SparkSession, base_dir: str, users: list[int] | None = None) -> DataFrame:
    """Remove accounts, by default the unverified ones, with their watches and
    alerts, rewriting the three tables; returns what was removed per user."""
    return PriceWarehouse(spark, new_work_dir(spark, "accounts"), PriceData(spark, base_dir)).remove_accounts(users)


def replay_quarantine(pw: PriceWarehouse) -> DataFrame:
    """Retry the quarantined orphan lines against the current lookups.

    Lines that now resolve are upserted (a replayed line only fills a key the
    fact table does not hold yet, so it never overrides a fact written by a
    later line); the quarantine keeps only the lines that still fail.
    Returns the lines that resolved, with `applied` telling whether their key
    was filled."""
    staged = pw.data.tables.staged_files()
    quarantine = pw.wh.read(QUARANTINE)
    orphans = quarantine.where(F.col("reason") != "malformed").select(
        "file_id", "line_no", "date", "premise_code", "item_code", "price"
    )
    classified = pw.wh.overwrite(
        "staging_replay", triage.classify_lines(orphans, pw.items(), pw.premises())
    )
    resolved = triage.accepted_lines(classified)
    winners = ingest.winning_lines(resolved, staged)
    periods = ingest.touched_periods(winners)
    if periods:
        stored = pw.facts().where(F.col("period").isin(periods))
        fresh = winners.join(stored.select(*ingest.FACT_KEY), ingest.FACT_KEY, "left_anti")
        fresh = pw.wh.overwrite("staging_replay_fresh", fresh)
        pw.wh.replace_partitions(FACTS, stored.unionByName(fresh.select(*stored.columns)), merged=True)
        pw._commit(FACTS)
    else:
        fresh = winners.limit(0)
    still = quarantine.join(resolved.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    still = pw.wh.overwrite("staging_replay_still", still)
    emptied = [r["file_id"] for r in quarantine.select("file_id").distinct().join(
        still.select("file_id").distinct(), "file_id", "left_anti").collect()]
    pw.wh.replace_partitions(QUARANTINE, still, partition_by="file_id", merged=True)
    pw.wh.drop_partitions(QUARANTINE, emptied, "file_id")
    # A resolved line is applied when it is its key's winning line and the key
    # was filled.
    ordered = ingest.with_file_order(resolved, staged)
    best = ordered.groupBy(*ingest.FACT_KEY).agg(F.max("line_order").alias("_best"))
    filled = fresh.select(*ingest.FACT_KEY).withColumn("_filled", F.lit(True))
    return ordered.join(best, ingest.FACT_KEY).join(filled, ingest.FACT_KEY, "left").select(
        "file_id", "line_no", "date", "premise_code", "item_code", "price",
        (F.coalesce("_filled", F.lit(False)) & (F.col("line_order") == F.col("_best"))).alias("applied"),
    )


def resolve_periods(months: list[str] | None = None, last: int | None = None,
                    today: dt.date | None = None, earliest: str | None = None) -> list[str]:
    """Months a sync imports: the given months (validated, de-duplicated) or
    the last `last` months up to today's, oldest first; never before
    `earliest` when given."""
    if months:
        for m in months:
            ru.month_bounds(m)
        chosen = sorted(set(months))
    else:
        n = 1 if last is None else last
        if n < 1:
            raise ValueError("at least one month must be synced")
        today = today or dt.date.today()
        y, m = today.year, today.month
        chosen = []
        for _ in range(n):
            chosen.append(f"{y:04d}-{m:02d}")
            y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        chosen.sort()
    if earliest:
        chosen = [m for m in chosen if m >= earliest]
    return chosen


def evaluate_watches_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill: evaluate every watch on every rollup day in one job and
    append the alerts not yet logged; returns the appended alerts."""
    pw = _rollup_warehouse(spark, base_dir, "alerts-all-days")
    alerts = pw.data.tables.alerts()
    pw.wh.overwrite(ALERTS, alerts)
    created = wt.new_alerts_by_day(pw.data.tables.watches(), wt.observed_prices_by_day(pw.rollup()),
                                   pw.wh.read(ALERTS))
    created = pw.wh.overwrite("staging_backfill_alerts", created)
    pw.wh.append(ALERTS, created.withColumn("notified_at", F.lit(None).cast("timestamp"))
                 .select(*alerts.columns))
    pw._commit(ALERTS)
    return created
