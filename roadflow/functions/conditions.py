"""Traffic-condition labels.

Three labelers exist because the ingest stream, the per-reading feature path
and the per-window report each use their own bands. In all of them a closure
wins first, and ``ratio`` is current speed over free-flow speed, so a LOWER
ratio means slower traffic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label spellings as they appear in reports.
CLOSED = "CLOSED"
STAND_STILL_SPACE = "STAND STILL"
STAND_STILL_UNDERSCORE = "STAND_STILL"
HEAVY = "HEAVY"
MODERATE = "MODERATE"
FREE_FLOW = "FREE_FLOW"


def ingest_condition(ratio: Column, closed: Column) -> Column:
    """Label used by the clean-ingest stream.

    Closed bands, checked in order: MODERATE for 0.20..0.49, HEAVY for
    0.50..0.80, STAND STILL for 0.81..1.00, FREE_FLOW otherwise. These bands
    read the ratio as if higher were worse and leave gaps (0.495, 0.805), so a
    stopped road (ratio 0) is FREE_FLOW and a road at full speed is
    STAND STILL. They are kept as published for compatibility with existing
    consumers; use :func:`observation_condition` for a monotone label.
    """
    return (F.when(closed, F.lit(CLOSED))
            .when(ratio.between(0.20, 0.49), F.lit(MODERATE))
            .when(ratio.between(0.50, 0.80), F.lit(HEAVY))
            .when(ratio.between(0.81, 1.00), F.lit(STAND_STILL_SPACE))
            .otherwise(F.lit(FREE_FLOW)))


def observation_condition(ratio: Column, closed: Column) -> Column:
    """Per-reading label of the feature path: cut-offs 0.3 / 0.6 / 0.9."""
    return (F.when(closed, F.lit(CLOSED))
            .when(ratio < 0.3, F.lit(STAND_STILL_SPACE))
            .when(ratio < 0.6, F.lit(HEAVY))
            .when(ratio < 0.9, F.lit(MODERATE))
            .otherwise(F.lit(FREE_FLOW)))


def window_condition(avg_ratio: Column, closure_flag: Column) -> Column:
    """Per-window label from the closure flag and the unrounded mean ratio.

    Cut-offs 0.5 / 0.75 / 0.98. A null flag is not a closure; a null mean
    matches no band and NaN compares above every number, so both give
    FREE_FLOW.
    """
    return (F.when(closure_flag == 1, F.lit(CLOSED))
            .when(avg_ratio < 0.5, F.lit(STAND_STILL_UNDERSCORE))
            .when(avg_ratio < 0.75, F.lit(HEAVY))
            .when(avg_ratio < 0.98, F.lit(MODERATE))
            .otherwise(F.lit(FREE_FLOW)))
