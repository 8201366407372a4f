"""JSON payload expressions built on Spark's VARIANT type.

A payload is parsed once with ``try_parse_json``: broken text (a truncated
body, say) gives NULL instead of failing the job.  Fields are then read with
``try_variant_get`` and checked with ``schema_of_variant``, which tells a
number from a number sent as text - something a typed ``from_json`` would
silently coerce or null out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant element types that count as JSON numbers (VOID is a JSON null).
NUMERIC_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\)|VOID)>$"
_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))$"
_INTEGER = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


# Follows the text in a list, to tell whether the text was one whole value.
_END = "end of the document"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse(text: Column | str) -> Column:
    """Text to VARIANT; NULL when the text is NULL or not valid JSON.

    Spark's parser stops after the first complete value and refuses an object
    that repeats a name.  So the text is parsed as the first of two list
    elements, which only one whole value can be, and repeated names are
    allowed in the session: the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{_END}"]'))), "$", "array<variant>")
    whole = lambda e: (F.size(e) == 2) & (F.try_variant_get(F.get(e, F.lit(1)), "$", "string") == _END)
    return _let(listed, lambda e: F.when(whole(e), F.get(e, F.lit(0))))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """Field at a JSON path cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """Type description of a variant value, e.g. ``ARRAY<DOUBLE>`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY<"), F.lit(False))


def is_numeric_array(v: Column) -> Column:
    """True when every element is a JSON number or null."""
    return F.coalesce(kind(v).rlike(NUMERIC_ARRAY), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMBER), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_INTEGER), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_non_empty_object(v: Column) -> Column:
    return F.coalesce(F.size(get(v, "$", "map<string,variant>")) > 0, F.lit(False))


def number_or_null(v: Column, path: str) -> Column:
    """Numeric field as double, NULL when missing or of another JSON type."""
    field = get(v, path)
    return F.when(is_number(field), get(field, "$", "double"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
