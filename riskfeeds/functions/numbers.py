"""Numeric expressions that never fail a whole batch on one bad value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Decimal numbers only: casts also take suffixes (``12d``) and hexadecimal text.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_double(col: Column) -> Column:
    """Text or number as a double; NULL when it is not a decimal number, NaN or infinite."""
    value = F.when(col.cast("string").rlike(_DECIMAL), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def nan_to_null(col: Column) -> Column:
    """A double column with NaN and infinities turned into NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) != float("inf")), col)


def whole_long(col: Column) -> Column:
    """Text or number as a bigint; NULL unless it is a whole finite number."""
    value = finite_double(col)
    exact = col.try_cast("long")
    return F.coalesce(exact, F.when(value == F.floor(value), value.try_cast("long")))


def whole_int(col: Column) -> Column:
    return whole_long(col).try_cast("int")
