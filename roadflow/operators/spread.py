"""How congestion passes from one road to the road behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = "INTERVAL 10 MINUTES"
CONGESTED_BELOW = 0.75


def congestion_spread(features: DataFrame, roads: DataFrame) -> DataFrame:
    """For each road and each one that it leads into, how often the road behind becomes
    congested ten minutes after a window in which it was free: separately for windows in
    which the road ahead was congested (spread) and free (started).

    features are window features, roads the segments with point, srcKey and dstKey. A window
    is congested if the road was closed or its mean speed ratio is below 0.75. The next window
    is looked up within each location's own rows, so only the road ahead needs a join; its
    keys hold the window, which spreads a busy junction over many tasks."""
    congested = (F.col("road_closure_flag") == 1) | (F.round("avg_congestion_10min", 9) < CONGESTED_BELOW)
    windows = features.select("point", "window_start", congested.alias("congested"))
    following = Window.partitionBy("point").orderBy("window_start")
    free = (windows.withColumn("next", F.lead(F.struct("window_start", "congested")).over(following))
            .where(f"NOT congested AND next.window_start = window_start + {STEP}")
            .select(F.col("point").alias("behind_point"), "window_start", F.col("next.congested").alias("reached")))
    behind = roads.select(F.col("point").alias("behind_point"), F.col("dstKey").alias("junction"))
    ahead = roads.select(F.col("point").alias("ahead_point"), F.col("srcKey").alias("junction"))
    pairs = behind.join(ahead, "junction").where("behind_point <> ahead_point").drop("junction")
    met = free.join(pairs, "behind_point").join(
        windows.withColumnsRenamed({"point": "ahead_point", "congested": "jam"}), ["ahead_point", "window_start"])

    return (met.groupBy("behind_point", "ahead_point")
            .agg(F.count_if("jam").alias("ahead_congested"), F.count_if(F.expr("jam AND reached")).alias("spread"),
                 F.count_if(F.expr("NOT jam")).alias("ahead_free"),
                 F.count_if(F.expr("NOT jam AND reached")).alias("started"))
            .select("behind_point", "ahead_point", "ahead_congested", "spread",
                    F.expr("spread / nullif(ahead_congested, 0)").alias("spread_rate"), "ahead_free", "started",
                    F.expr("started / nullif(ahead_free, 0)").alias("usual_rate")))
