"""Date and time expressions. None depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd_to_date(col: Column) -> Column:
    """Integer or text yyyymmdd as a date; NULL when it is not a real calendar date."""
    return F.try_to_date(col.cast("string"), "yyyyMMdd")


def yyyymmddhhmmss_to_date(col: Column) -> Column:
    """Date part of an integer yyyymmddhhmmss stamp."""
    return F.try_to_date(F.substring(col.cast("string"), 1, 8), "yyyyMMdd")


def iso_to_date(col: Column) -> Column:
    return F.try_to_date(col, "yyyy-MM-dd")


def compact_date(col: Column) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(col, "yyyyMMdd")


def epoch_ms_to_iso(col: Column) -> Column:
    """Epoch milliseconds as UTC yyyy-MM-ddTHH:mm:ss, with six fraction digits when the
    milliseconds are not zero. Built on a zone-free timestamp so the session zone does
    not matter."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    stamp = F.timestamp_add("MILLISECOND", col, epoch).cast("string")
    text = F.regexp_replace(stamp, " ", "T")
    return F.when(F.instr(text, ".") > 0, F.rpad(text, 26, "0")).otherwise(text)


def day_start_ms(col: Column) -> Column:
    """Epoch milliseconds of a date's UTC midnight."""
    return F.unix_date(col).cast("long") * F.lit(86_400_000)
