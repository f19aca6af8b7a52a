"""Travel times over the road network.

Every segment is a one-way link between two junctions, its first and last coordinate. Links
are kept with the others of their area, a cell of a fixed grid, so one task can hold an area
and find all shortest routes within it. What leaves an area is passed on to its neighbours,
which then go on from there. So the number of steps grows with the areas along a route, not
with its junctions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.vertex import vertex_key
from roadflow.session import ensure_checkpoint_dir

AREA_DEGREES = 0.5   # about 50 km; even a large city's area has few enough segments for one task

REACHED = "vertexKey string, area string, travelSeconds long, fresh boolean"


def _area(coordinate: Column) -> Column:
    def cell(part: str) -> Column:
        return F.floor(coordinate[part] / AREA_DEGREES)
    return F.concat_ws(",", cell("latitude"), cell("longitude"))


def latest_segments(observations: DataFrame) -> DataFrame:
    """The road segments with their latest travel time, closed ones included.

    observations are parsed geometry records with partition, offset and timestamp. Usable
    ones have a point, a positive travel time and known coordinates at both ends. The latest
    usable record of a location (after trimming its name) counts, the highest partition and
    offset among equal times.
    Returns point, closed, srcKey, srcArea, dstKey, dstArea and seconds."""
    first, last = F.element_at("coordinates", 1), F.element_at("coordinates", -1)
    usable = (observations.where("point IS NOT NULL AND size(coordinates) >= 2 AND currentTravelTime > 0")
              .select(F.trim("point").alias("point"), "timestamp", "partition", "offset", "roadClosure",
                      first.alias("first"), last.alias("last"), F.col("currentTravelTime").cast("long").alias("seconds"))
              .where(" AND ".join(f"{end}.{part} IS NOT NULL" for end in ("first", "last")
                                  for part in ("latitude", "longitude"))))
    latest = usable.groupBy("point").agg(F.max_by(F.struct("roadClosure", "first", "last", "seconds"),
                                                  F.struct("timestamp", "partition", "offset")).alias("latest"))
    return (latest.select("point", "latest.*")
            .select("point", F.coalesce("roadClosure", F.lit(False)).alias("closed"),
                    vertex_key(F.col("first.latitude"), F.col("first.longitude")).alias("srcKey"),
                    _area(F.col("first")).alias("srcArea"),
                    vertex_key(F.col("last.latitude"), F.col("last.longitude")).alias("dstKey"),
                    _area(F.col("last")).alias("dstArea"), "seconds"))


def travel_links(observations: DataFrame) -> DataFrame:
    """The open road segments as links: srcKey, srcArea, dstKey, dstArea and seconds, from
    records as latest_segments takes them. Links may run in parallel."""
    return latest_segments(observations).where("NOT closed").drop("point", "closed")


def _explore(links: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
    """Continues the routes that have just entered an area, until no time in it improves.
    Returns the improved times, fresh for junctions of other areas."""
    onward, area_of = defaultdict(list), dict(zip(reached.vertexKey, reached.area, strict=True))
    for src, area, dst, dst_area, seconds in links.itertuples(index=False):
        onward[src].append((dst, seconds))
        area_of[src], area_of[dst] = area, dst_area
    best = dict(zip(reached.vertexKey, reached.travelSeconds, strict=True))
    entered = reached[reached.fresh]
    here = reached.area.iloc[0] if len(reached) else None
    waiting = list(zip(entered.travelSeconds, entered.vertexKey, strict=True))
    improved = dict.fromkeys(entered.vertexKey)
    heapq.heapify(waiting)
    while waiting:
        seconds, vertex = heapq.heappop(waiting)
        if seconds > best[vertex]:
            continue
        for dst, more in onward[vertex]:
            if seconds + more < best.get(dst, seconds + more + 1):
                best[dst] = seconds + more
                improved[dst] = None
                if area_of[dst] == here:
                    heapq.heappush(waiting, (seconds + more, dst))
    return pd.DataFrame({"vertexKey": list(improved), "area": [area_of[vertex] for vertex in improved],
                         "travelSeconds": [best[vertex] for vertex in improved],
                         "fresh": [area_of[vertex] != here for vertex in improved]})


def travel_times(links: DataFrame, start: str | None = None) -> DataFrame:
    """The shortest time from start to each junction in reach, start included with 0.

    links is as travel_links returns it; start is a vertex key, by default the junction where
    most links begin. Returns startKey, vertexKey and travelSeconds; no rows if start is null
    and there are no links. Only areas that a route has newly entered are searched again."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.groupBy("srcKey", "srcArea", "dstKey", "dstArea").agg(
        F.min("seconds").alias("seconds"), F.count(F.lit(1)).alias("parallel")).checkpoint()
    if start is None:
        best = links.groupBy("srcKey").agg(F.sum("parallel").alias("n")).orderBy(F.desc("n"), "srcKey").first()
        start = best.srcKey if best else None
    links = links.drop("parallel")
    degrees = F.transform(F.split(F.lit(start), ","), lambda part: F.floor(part.cast("double") / AREA_DEGREES))
    reached = links.sparkSession.range(1 if start is not None else 0).select(
        F.lit(start).alias("vertexKey"), F.concat_ws(",", degrees.cast("array<string>")).alias("area"),
        F.lit(0).cast("long").alias("travelSeconds"), F.lit(True).alias("fresh"))
    while not (entered := reached.where("fresh").select("area").distinct()).isEmpty():
        nearby = links.join(entered.withColumnRenamed("area", "srcArea"), "srcArea", "left_semi").select(links.columns)
        known = reached.join(entered, "area", "left_semi").select(reached.columns)
        explored = nearby.groupBy("srcArea").cogroup(known.groupBy("area")).applyInPandas(_explore, REACHED)
        # A time that came from another area is news only if it beats all that is known.
        old = F.min(F.when(~F.col("fresh"), F.col("travelSeconds")))
        new = F.min(F.when(F.col("fresh"), F.col("travelSeconds")))
        reached = (reached.withColumn("fresh", F.lit(False)).unionByName(explored)
                   .groupBy("vertexKey", "area").agg(F.least(old, new).alias("travelSeconds"),
                                                     F.coalesce(new < old, old.isNull()).alias("fresh"))
                   .checkpoint())
    return reached.select(F.lit(start).alias("startKey"), "vertexKey", "travelSeconds")
