"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (Java's Unicode character classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A word run: letters, digits and apostrophes.
_WORD = r"\p{L}\p{N}'"
# Marker put before a word that follows punctuation, so that initcap sees a word start
# (a private-use character and a space).
_MARK = "\ue000 "


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def upper_strip(col: Column) -> Column:
    return F.upper(strip_unicode(col))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or NULL when it is missing, empty or blank."""
    trimmed = strip_unicode(col)
    return F.when(trimmed != "", trimmed)


def title_case(col: Column) -> Column:
    """Title-case by runs: each run of letters, digits and apostrophes, and each run of
    other characters, gets its first character upper case and the rest lower case.

    Spark's initcap starts words after spaces only, so a marker and a space are put
    before every word that follows another separator, and removed afterwards.
    """
    marked = F.regexp_replace(col, rf"([^{_WORD}])(?=[{_WORD}])", "$1" + _MARK)
    return F.regexp_replace(F.initcap(marked), _MARK, "")


def url_host(col: Column) -> Column:
    """Lower-cased text between '://' and the next '/', or the end."""
    start = F.instr(col, "://")
    return F.when(start > 0, F.lower(F.substring_index(F.substr(col, start + 3), "/", 1)))


# The same helpers as SQL text over a column name, for SQL views.


def strip_unicode_sql(column: str) -> str:
    return f"regexp_replace({column}, '(?U)^\\\\s+|\\\\s+$', '')"


def upper_strip_sql(column: str) -> str:
    return f"upper({strip_unicode_sql(column)})"


def title_case_sql(column: str) -> str:
    word = "\\\\p{L}\\\\p{N}\\'"
    marked = f"regexp_replace({column}, '([^{word}])(?=[{word}])', '$1\\ue000 ')"
    return f"regexp_replace(initcap({marked}), '\\ue000 ', '')"
