"""Strictly typed field access on parsed JSON (Spark VARIANT values).

``try_variant_get`` converts between types (the text "30" becomes 30.0, 1
becomes true). Producers of the traffic topic must instead treat a field of
the wrong JSON type as missing, so every getter here checks the JSON type of
the value first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTIONAL = ("FLOAT", "DOUBLE")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL, *_FRACTIONAL) | t.startswith("DECIMAL")


def json_double(v: Column, path: str) -> Column:
    """Any JSON number as a double; null otherwise."""
    return F.when(_is_number(_type_of(v, path)), F.try_variant_get(v, path, "double"))


def json_int(v: Column, path: str) -> Column:
    """A JSON number with no fractional part that fits 32 bits; null otherwise."""
    d = json_double(v, path)
    whole = (d == F.floor(d)) & d.between(-2147483648.0, 2147483647.0)
    return F.when(whole, d.cast("int"))


def json_boolean(v: Column, path: str) -> Column:
    """JSON true or false; null for anything else (0/1 and "true" included)."""
    return F.when(_type_of(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def json_string(v: Column, path: str) -> Column:
    """A JSON string as is; null for any other JSON type."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_is_object(v: Column, path: str = "$") -> Column:
    return _type_of(v, path).startswith("OBJECT")


def is_one_value(text: Column) -> Column:
    """Whether the text is one whole JSON value and nothing else.

    Spark's readers accept text behind a value, and cut-off objects. As an element of an
    array a value may have neither; a second array with one more element tells a bracket
    in the text that closes the array early."""
    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    return (elements("]") == 1) & (elements(",0]") == 2)
