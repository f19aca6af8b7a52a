"""Congestion episodes and usual congestion against plain loops over random windows with
gaps, repeats, nulls and NaN."""
import datetime as dt
import math
import random

from roadflow import schemas
from roadflow.operators.history import congestion_episodes, congestion_vs_usual, usual_congestion

T0, STEP = dt.datetime(2026, 3, 2), dt.timedelta(minutes=10)


def windows(spark, seed):
    draw, rows = random.Random(seed), []
    for point in ("A", "a", "", "B"):
        for number in range(400):
            if draw.random() < 0.85:
                start = T0 + number * STEP
                ratio = draw.choice([0.3, 0.6, 0.7, 0.9, None, math.nan])
                row = (point, start, draw.choice([start + STEP, None]), 1.0, draw.choice([None, math.nan, 5.0, -3.0, 9.0]),
                       ratio, 1.0, 1.0, 3, draw.choice([0, 0, 0, None, 1]))
                rows += [row] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, schemas.FEATURES)


def known(values):
    return [value for value in values if value is not None and not math.isnan(value)]


def test_episodes_equal_those_of_a_plain_loop(spark):
    rows, features = windows(spark, 1)
    expected = []
    for row in sorted(set(rows), key=lambda row: row[:2]):
        point, start, delay, ratio, closed = row[0], row[1], row[4], row[5], row[9] == 1
        if not closed and (ratio is None or not ratio < 0.75):
            continue
        if not expected or expected[-1][:2] != [point, start]:
            expected.append([point, start, start, 0, [], [], False])
        run = expected[-1]
        run[1], run[3], run[6] = start + STEP, run[3] + 1, run[6] or closed
        run[4].append(ratio)
        run[5].append(delay)
    expected = {(point, first, end, n, min(known(ratios), default=None), max(known(delays), default=None), closed)
                for point, end, first, n, ratios, delays, closed in expected}
    found = congestion_episodes(features).select("point", "episode_start", "episode_end", "windows", "lowest_congestion",
                                                 "highest_delay_seconds", "had_closure").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 50


def test_windows_without_history_stay(spark):
    past, features = windows(spark, 2)
    present = spark.createDataFrame([("A", T0 + dt.timedelta(days=9, minutes=50), 0.5), ("new", T0, 0.5), ("A", T0, None)],
                                    "point string, window_start timestamp, avg_congestion_10min double")
    found = {(row.point, row.window_start): row for row in congestion_vs_usual(present, usual_congestion(features)).collect()}
    ratios = known([row[5] for row in set(past) if row[0] == "A" and row[1].hour == 0])
    row = found["A", T0 + dt.timedelta(days=9, minutes=50)]
    assert row.usual_windows == len(ratios) and math.isclose(row.usual_congestion, sum(ratios) / len(ratios))
    assert math.isclose(row.relative_congestion, 0.5 / row.usual_congestion)
    assert tuple(found["new", T0])[3:] == (None, 0, None)
    assert found["A", T0].usual_windows == len(ratios) and found["A", T0].relative_congestion is None
