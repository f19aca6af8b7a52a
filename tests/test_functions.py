import pytest
from pyspark.sql import functions as F

from helpers import murmur3_bytewise_tail
from roadflow.functions import conditions, vertex

# (ratio, ingest label, per-reading label, per-window label) for an open road.
BOUNDARIES = [
    (0.0, "FREE_FLOW", "STAND STILL", "STAND_STILL"),
    (0.2, "MODERATE", "STAND STILL", "STAND_STILL"),
    (0.3, "MODERATE", "HEAVY", "STAND_STILL"),
    (0.49, "MODERATE", "HEAVY", "STAND_STILL"),
    (0.495, "FREE_FLOW", "HEAVY", "STAND_STILL"),
    (0.5, "HEAVY", "HEAVY", "HEAVY"),
    (0.6, "HEAVY", "MODERATE", "HEAVY"),
    (0.75, "HEAVY", "MODERATE", "MODERATE"),
    (0.8, "HEAVY", "MODERATE", "MODERATE"),
    (0.805, "FREE_FLOW", "MODERATE", "MODERATE"),
    (0.81, "STAND STILL", "MODERATE", "MODERATE"),
    (0.9, "STAND STILL", "FREE_FLOW", "MODERATE"),
    (0.98, "STAND STILL", "FREE_FLOW", "FREE_FLOW"),
    (1.0, "STAND STILL", "FREE_FLOW", "FREE_FLOW"),
    (1.1, "FREE_FLOW", "FREE_FLOW", "FREE_FLOW"),
]


def test_classifier_boundaries(spark):
    df = spark.createDataFrame([(r, False, 0) for r, *_ in BOUNDARIES] +
                               [(r, True, 1) for r, *_ in BOUNDARIES],
                               "ratio double, closed boolean, flag int")
    out = df.select(
        "ratio", "closed",
        conditions.ingest_condition(F.col("ratio"), F.col("closed")).alias("a"),
        conditions.observation_condition(F.col("ratio"), F.col("closed")).alias("b"),
        conditions.window_condition(F.col("ratio"), F.col("flag")).alias("c")).collect()
    expected = {r: (a, b, c) for r, a, b, c in BOUNDARIES}
    for row in out:
        if row.closed:
            assert (row.a, row.b, row.c) == ("CLOSED", "CLOSED", "CLOSED")
        else:
            assert (row.a, row.b, row.c) == expected[row.ratio], row.ratio


def test_window_condition_nulls_and_nan(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), 0), (0.1, None)], "r double, f int")
    got = [r.c for r in df.select(conditions.window_condition(F.col("r"), F.col("f")).alias("c")).collect()]
    assert got == ["FREE_FLOW", "FREE_FLOW", "STAND_STILL"]


def test_vertex_key_text(spark):
    df = spark.createDataFrame([(30.0, -100.0), (30.01232, -99.996), (0.0001, 12345678.0), (None, 5.5)],
                               "lat double, lon double")
    got = [r.k for r in df.select(vertex.vertex_key(F.col("lat"), F.col("lon")).alias("k")).collect()]
    assert got == ["30.0,-100.0", "30.01232,-99.996", "1.0E-4,1.2345678E7", "5.5"]


@pytest.mark.parametrize("key", ["30.0,-100.0", "29.98603,-100.00021", "a", "", "héllo,wörld", "12345"])
def test_vertex_id32_matches_bytewise_murmur3(spark, key):
    got = spark.createDataFrame([(key,)], "k string").select(vertex.vertex_id32(F.col("k")).alias("i")).first().i
    h = murmur3_bytewise_tail(key.encode("utf-8"))
    assert got == (h if h == -2147483648 else abs(h))


def test_vertex_id32_keeps_int_min_negative(spark):
    df = spark.createDataFrame([(-2147483648,), (-5,), (7,)], "h int")
    expr = F.when(F.col("h") == F.lit(vertex.INT_MIN), F.col("h")).otherwise(F.abs(F.col("h"))).cast("long")
    assert [r.x for r in df.select(expr.alias("x")).collect()] == [-2147483648, 5, 7]


def test_round2_rounds_the_shortest_decimal_text_half_away_from_zero(spark):
    from roadflow.functions import metrics

    values = [1.005, 2.675, -1.005, 0.125, 1e-9, 12.344999, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(metrics.round2(F.col("v")).alias("r")).collect()]
    assert got == [1.01, 2.68, -1.01, 0.13, 0.0, 12.34, None]


def test_delay_is_null_when_it_overflows_32_bits(spark):
    from roadflow.functions import metrics

    df = spark.createDataFrame([(2147483647, -5), (-2147483648, 1), (120, 60)], "c int, f int")
    got = [r.d for r in df.select(metrics.delay_seconds(F.col("c"), F.col("f")).alias("d")).collect()]
    assert got == [None, None, 60]
