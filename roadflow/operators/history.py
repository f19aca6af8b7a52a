"""Congestion over longer times: unbroken episodes, and comparison with what is usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import conditions

WINDOW_SECONDS = 600
CONGESTED = (conditions.CLOSED, conditions.STAND_STILL_UNDERSCORE, conditions.HEAVY)


def _known(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def congestion_episodes(features: DataFrame) -> DataFrame:
    """Longest runs of congested windows of a location, each starting where the one before ends.

    A window is congested when its label is CLOSED, STAND_STILL or HEAVY. Repeated rows count
    once. Within a run, start times rise as fast as their ranks, so their difference names the
    run; no join is needed, and both steps share one shuffle by location. The lowest mean
    congestion ratio and the highest mean delay leave out nulls and NaN."""
    label = conditions.window_condition(F.col("avg_congestion_10min"), F.col("road_closure_flag"))
    congested = features.withColumn("label", label).where(F.col("label").isin(*CONGESTED))
    number = F.floor(F.unix_seconds("window_start") / WINDOW_SECONDS)
    rank = F.dense_rank().over(Window.partitionBy("point").orderBy("window_start"))
    length = F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
    first, last = F.min("window_start"), F.max("window_start")
    return (congested.withColumn("run", number - rank).groupBy("point", "run")
            .agg(first.alias("episode_start"), (last + length).alias("episode_end"),
                 F.floor((F.unix_seconds(last) - F.unix_seconds(first)) / WINDOW_SECONDS + 1).alias("windows"),
                 F.min(_known("avg_congestion_10min")).alias("lowest_congestion"),
                 F.max(_known("avg_delay_10min")).alias("highest_delay_seconds"),
                 F.max(F.col("label") == conditions.CLOSED).alias("had_closure")).drop("run"))


def _hour() -> Column:
    """Hour of day in UTC, whatever the session's time zone."""
    return F.floor(F.pmod(F.unix_seconds("window_start"), F.lit(86400)) / 3600).alias("hour")


def usual_congestion(features: DataFrame) -> DataFrame:
    """The mean congestion ratio of each location's windows in each hour of day, with their
    number. Repeated rows count once, rows without a ratio not at all."""
    once = (features.select("point", "window_start", _known("avg_congestion_10min").alias("ratio"))
            .where("ratio IS NOT NULL").dropDuplicates(["point", "window_start"]))
    return once.groupBy("point", _hour()).agg(F.avg("ratio").alias("usual_congestion"),
                                              F.count("*").alias("usual_windows"))


def congestion_vs_usual(windows: DataFrame, usual: DataFrame) -> DataFrame:
    """Each window's congestion ratio beside the usual one of its location and hour of day.
    relative_congestion is below 1 where traffic is slower than usual. Windows without
    history stay, with usual_windows 0."""
    known = windows.select("point", "window_start", "avg_congestion_10min", _hour()).join(usual, ["point", "hour"], "left")
    return known.select("point", "window_start", "avg_congestion_10min", "usual_congestion",
                        F.coalesce("usual_windows", F.lit(0)).alias("usual_windows"),
                        F.try_divide("avg_congestion_10min", "usual_congestion").alias("relative_congestion"))


def travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Mean and 95th percentile of travel time over free-flow time, for each location, each
    road class and all readings together.

    readings are rows of the feature path with partition and offset. Those without travel time
    or on closed roads are left out; copies of a record count once. The percentile is the
    least index that 95 % of the readings do not exceed. Readings are first counted by index:
    both times are whole seconds, so even the group of all readings has few distinct ones."""
    index = F.col("currentTravelTime") / F.col("freeFlowTravelTime")
    counted = (readings.where("currentTravelTime > 0 AND NOT roadClosure")
               .select("partition", "offset", "point", "frc", index.alias("index"))
               .dropDuplicates(["partition", "offset"]).groupBy("point", "frc", "index").agg(F.count("*").alias("n")))
    groups = F.array(*(F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in
                       (("location", F.col("point")), ("class", F.col("frc")), ("all", F.lit("all")))))
    sums = (counted.select(F.inline(groups), "index", "n").groupBy("level", "name", "index")
            .agg(F.sum("n").alias("n")))
    group = Window.partitionBy("level", "name")
    ranked = (sums.withColumn("up_to", F.sum("n").over(group.orderBy("index")))
              .withColumn("readings", F.sum("n").over(group)))
    return (ranked.groupBy("level", "name").agg(
                F.sum("n").alias("readings"), (F.sum(F.col("index") * F.col("n")) / F.sum("n")).alias("mean_index"),
                F.min(F.when(F.col("up_to") * 100 >= F.col("readings") * 95, F.col("index"))).alias("planning_index"))
            .withColumn("buffer_ratio", F.col("planning_index") / F.col("mean_index")))
