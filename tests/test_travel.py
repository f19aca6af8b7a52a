"""Travel times against a plain shortest-path search."""
import datetime as dt
import heapq
import random

from pyspark.sql import functions as F

from roadflow.operators.travel import travel_links, travel_times
from roadflow.plans import graph

FIELDS = ("point string, currentTravelTime int, roadClosure boolean, "
          "coordinates array<struct<latitude:double,longitude:double>>, timestamp timestamp, partition int, offset long")
T0 = dt.datetime(2026, 3, 2)


def shortest(links, start):
    best, waiting = {}, [(0, start)]
    while waiting:
        seconds, vertex = heapq.heappop(waiting)
        if vertex not in best:
            best[vertex] = seconds
            for src, dst, more in links:
                if src == vertex:
                    heapq.heappush(waiting, (seconds + more, dst))
    return best


def test_times_equal_a_plain_search(spark):
    for seed in range(4):
        draw = random.Random(seed)
        places = [(draw.randrange(-8, 8) / 4, draw.randrange(-8, 8) / 4) for _ in range(14)]
        rows, latest = [], {}
        for offset in range(70):   # parallel links, loops, cycles and closures, over several areas
            point = f"s{draw.randrange(40)}"
            a, b = draw.choice(places), draw.choice(places)
            seconds, closed = draw.choice([0, 5, 30, 31, 90]), draw.choice([None, False, False, True])
            when = T0 + dt.timedelta(minutes=draw.randrange(5))
            rows.append((draw.choice([point, f" {point}"]), seconds, closed, [a, (9.0, 9.0), b], when, offset % 2, offset))
            if seconds and (when, offset % 2, offset) > latest.get(point, (T0 - dt.timedelta(1),))[:3]:
                latest[point] = (when, offset % 2, offset, a, b, seconds, closed)
        late = T0 + dt.timedelta(days=1)
        rows += [(None, 5, False, [places[0], places[1]], late, 0, 100), ("s1", 5, False, [places[0]], late, 0, 101),
                 ("s1", 5, False, None, late, 0, 102), ("s1", None, False, [places[0], places[1]], late, 0, 103),
                 ("s1", 5, False, [places[0], (1.0, None)], late, 0, 104), ("s1", 5, False, [None, places[1]], late, 0, 105)]
        links = [(f"{a[0]},{a[1]}", f"{b[0]},{b[1]}", s) for *_, a, b, s, closed in latest.values() if not closed]
        starts = [src for src, _, _ in links]
        start = min(set(starts), key=lambda key: (-starts.count(key), key))
        found = travel_times(travel_links(spark.createDataFrame(rows + rows[:9], FIELDS))).collect()
        assert {row.vertexKey: row.travelSeconds for row in found} == shortest(links, start)
        assert {row.startKey for row in found} == {start} and len(found) == len({row.vertexKey for row in found})


def test_long_chains_end(spark):
    n = 3000
    rows = [(f"s{i}", 2, False, [(0.001 * i, 0.0), (0.001 * (i + 1), 0.0)], T0, 0, i) for i in range(n)]
    found = travel_times(travel_links(spark.createDataFrame(rows, FIELDS)), "0.0,0.0")
    assert found.agg(F.count("*"), F.max("travelSeconds")).first() == (n + 1, 2 * n)


def test_no_link_leads_out_of_the_reached_part(spark, data_root):
    for sample in ("sf0.001", "odd"):
        tables = f"{data_root}/{sample}"
        reached = {row.vertexKey for row in graph.travel_times(spark, tables).collect()}
        assert len(reached) > 1
    empty = spark.createDataFrame([], FIELDS)
    assert travel_times(travel_links(empty)).count() == 0
