"""How long homes stay on the market, with those still listed taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.dates import snapshot_day, utc_day
from homesift.functions.text import strip_space


def listing_periods(listings_daily: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """(pid, state, started, ended, withdrawn): the times that each property was on the market.

    A period goes from the first snapshot day after the last withdrawal to the next withdrawal. It is open
    if there is none, and ends with the last snapshot. So all snapshots with the same next withdrawal
    make up one period. Snapshots count with or without a price, but need a pid and a day.
    """
    seen = listings_daily.select("pid", snapshot_day(F.col("date")).alias("day"), F.struct("snapshot_id", "state").alias("snapshot")).where(
        "pid is not null and day is not null").groupBy("pid", "day").agg(F.max("snapshot").alias("snapshot"))
    gone = withdrawals.where("pid is not null").select("pid", utc_day(F.col("withdrawn_at")).alias("day"), F.lit(None).alias("snapshot")).distinct()
    from_here = Window.partitionBy("pid").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    placed = seen.union(gone).withColumn("next", F.min(F.when(F.col("snapshot").isNull(), F.col("day"))).over(from_here))
    state = F.upper(strip_space(F.min_by("snapshot", "day")["state"]))
    return placed.where("snapshot is not null").groupBy("pid", "next").agg(
        state.alias("state"), F.min("day").alias("started"), F.max("day").alias("last")).select(
        "pid", "state", "started", F.coalesce("next", "last").alias("ended"), F.col("next").isNotNull().alias("withdrawn"))


def days_on_market(periods: DataFrame) -> DataFrame:
    """(state, days, listed, withdrawn, still_listed) for each length at which homes of a state were withdrawn.

    ``listed`` counts the periods that lasted so long or longer, and ``still_listed`` estimates the share
    of homes that are on the market after so many days (Kaplan and Meier's product). Homes that are still
    listed count for as long as they have been.
    """
    lengths = periods.groupBy("state", F.date_diff("ended", "started").alias("days")).agg(
        F.count("*").alias("ending"), F.count(F.when(F.col("withdrawn"), 1)).alias("withdrawn"))
    by_state = Window.partitionBy("state").orderBy("days")
    listed = F.sum("ending").over(by_state.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("withdrawn") / F.col("listed")).over(by_state.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return lengths.withColumn("listed", listed).where("withdrawn > 0").select(
        "state", "days", "listed", "withdrawn", left.alias("still_listed"))
