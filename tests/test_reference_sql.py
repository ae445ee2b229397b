"""Every report job equals its reference SQL (run by DuckDB) on the small
table set, and a selection of them also on the table set with nulls,
repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from pricetide.plans import reference_sql, reports

CASES = {
    "daily_rollup": reports.daily_rollup,
    "latest_prices": reports.latest_prices,
    "latest_prices_by_state": reports.latest_prices_by_state,
    "search_items": reports.search_items,
    "browse_pages": reports.browse_pages,
    "price_series": reports.price_series,
    "price_series_by_state": reports.price_series_by_state,
    "national_daily_average": reports.national_daily_average,
    "observed_prices_all_scopes": reports.observed_prices_all_scopes,
    "state_breakdown": reports.state_breakdown,
    "state_bar_widths": reports.state_bar_widths,
    "cheapest_premises": reports.cheapest_premises,
    "cheapest_premises_by_state": reports.cheapest_premises_by_state,
    "coverage_summary": reports.coverage_summary,
    "state_list": reports.state_list,
    "category_list": reports.category_list,
    "ingest_item_lookup": reports.cleaned_items,
    "ingest_premise_lookup": reports.cleaned_premises,
    "lookup_triage_counts": reports.lookup_triage_counts,
    "classify_price_rows": reports.classify_price_rows,
    "quarantine_price_rows": reports.quarantine_price_rows,
    "triage_counts": reports.triage_counts,
    "unknown_codes": reports.unknown_codes,
    "plan_source_files": reports.plan_source_files,
    "ingest_monthly_prices": reports.upserted_facts,
    "price_revisions": reports.price_revisions,
    "evaluate_watches": reports.evaluate_watches,
    "watch_evaluation_counts": reports.watch_evaluation_counts,
    "watchlist_view": reports.watchlist_view,
    "load_watch_rules": reports.load_watch_rules,
    "watch_labels": reports.watch_labels,
    "user_alert_history": reports.user_alert_history,
    "cascade_delete_accounts": reports.cascade_delete_accounts,
    "prune_observations": reports.pruned_facts,
    "prune_dry_run": reports.prune_dry_run,
    "run_metrics": reports.run_metrics,
    "recent_run_totals": reports.recent_run_totals,
    "unresolved_codes": reports.unresolved_codes,
    "series_change": reports.series_change,
    "display_names": reports.display_names,
    "monthly_storage_summary": reports.monthly_storage_summary,
    "premise_price_index": reports.premise_price_index,
    "series_chart_points": reports.series_chart_points,
    "series_gridlines": reports.series_gridlines,
    "series_tooltips": reports.series_tooltips,
    "suggested_threshold": reports.suggested_threshold,
    "item_detail_summary": reports.item_detail_summary,
    "out_of_period_rows": reports.out_of_period_rows,
    "evaluate_watches_all_days": reports.evaluate_watches_all_days,
    "stamp_watch_notifications": reports.stamp_watch_notifications,
}


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, small_dir, duck, name):
    got = spark_rows(CASES[name](spark, small_dir))
    want = duck_rows(duck, getattr(reference_sql, f"{name.upper()}_SQL"))
    assert got == want, diff(got, want)


ODD_CASES = [
    "daily_rollup", "latest_prices", "cheapest_premises", "classify_price_rows", "triage_counts",
    "unknown_codes", "ingest_item_lookup", "ingest_premise_lookup", "ingest_monthly_prices",
    "evaluate_watches", "load_watch_rules", "series_chart_points", "run_metrics",
]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


@pytest.mark.parametrize("name", ODD_CASES)
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = spark_rows(CASES[name](spark, odd_dir))
    want = duck_rows(duck_connection(odd_dir), getattr(reference_sql, f"{name.upper()}_SQL"))
    assert got == want, diff(got, want)
