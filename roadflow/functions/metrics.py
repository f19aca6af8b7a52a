"""Per-reading traffic metrics as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def congestion_ratio(current_speed: Column, free_flow_speed: Column) -> Column:
    """current / free-flow speed, unclamped; null when free-flow speed is 0."""
    return F.try_divide(current_speed.cast("double"), free_flow_speed.cast("double"))


def delay_seconds(current_time: Column, free_flow_time: Column) -> Column:
    """current minus free-flow travel time as a 32-bit int; null on overflow."""
    return F.try_subtract(current_time.cast("int"), free_flow_time.cast("int"))


def edge_ratio(current_speed: Column, free_flow_speed: Column) -> Column:
    """Graph-edge ratio: current / free-flow when free-flow speed > 0, else 0.0.

    A null free-flow speed also gives 0.0; a null current speed with a
    positive free-flow speed gives null.
    """
    return (F.when(free_flow_speed > 0, current_speed / free_flow_speed)
            .otherwise(F.lit(0.0)))


def round2(value: Column) -> Column:
    """Round to 2 decimals, halves away from zero, on the shortest decimal text
    of the double (so 1.005 gives 1.01)."""
    return F.round(value, 2)
