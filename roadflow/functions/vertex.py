"""Road-graph vertex keys and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648


def vertex_key(latitude: Column, longitude: Column) -> Column:
    """"lat,lon" text of a coordinate, each part the shortest decimal that
    reads back to the same double (Spark's double-to-text cast). A null part
    is left out."""
    return F.concat_ws(",", latitude.cast("string"), longitude.cast("string"))


def vertex_id(key: Column) -> Column:
    """64-bit vertex id: xxHash64 of the key text. Distinct coordinates keep
    distinct ids in practice (no 31-bit merging)."""
    return F.xxhash64(key)


def vertex_id32(key: Column) -> Column:
    """Legacy 31-bit id: absolute value of the 32-bit Murmur3 hash (seed 42)
    of the key, in 32-bit arithmetic so the smallest int stays negative,
    widened to 64 bits. Distinct keys may share an id."""
    h = F.hash(key)
    return F.when(h == F.lit(INT_MIN), h).otherwise(F.abs(h)).cast("long")
