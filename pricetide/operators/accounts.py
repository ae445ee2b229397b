"""Removal of user accounts with everything that hangs off them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unverified_accounts(accounts: DataFrame) -> DataFrame:
    """Default removal set: accounts that never verified their e-mail."""
    return accounts.where(F.col("email_verified_at").isNull()).select("user_id")


def cascade_delete(accounts: DataFrame, watches: DataFrame, alerts: DataFrame,
                   users: DataFrame) -> dict[str, DataFrame]:
    """Remove `users` (a DataFrame of user_id) with their watches and those
    watches' alerts. Returns the remaining tables and a per-user report."""
    doomed_users = users.select("user_id").distinct()
    present = accounts.select("user_id").join(doomed_users, "user_id", "left_semi")
    doomed_watches = watches.join(doomed_users, "user_id", "left_semi").select("watch_id", "user_id")
    alerts_per_watch = alerts.groupBy("watch_id").agg(F.count(F.lit(1)).alias("_alerts"))
    per_user = (
        doomed_watches.join(alerts_per_watch, "watch_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("watches_removed"),
             F.coalesce(F.sum("_alerts"), F.lit(0)).cast("bigint").alias("alerts_removed"))
    )
    report = present.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("watches_removed", F.lit(0)).cast("bigint").alias("watches_removed"),
        F.coalesce("alerts_removed", F.lit(0)).cast("bigint").alias("alerts_removed"),
    )
    return {
        "report": report,
        "accounts": accounts.join(doomed_users, "user_id", "left_anti"),
        "watches": watches.join(doomed_users, "user_id", "left_anti"),
        "alerts": alerts.join(doomed_watches.select("watch_id"), "watch_id", "left_anti"),
    }
