"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at the edges: space, tab, line feed, carriage return,
# form feed and vertical tab.  Spark's one-argument trim() only removes spaces.
_EDGE_SPACE = " \t\n\r\f\x0b"

# Click times are delivered as 'yyyy-MM-dd HH:mm:ss' text.
_CLICK_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def strip_edges(col: Column) -> Column:
    """Remove edge white space, tabs included; null stays null."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def split_tokens(col: Column) -> Column:
    """Split comma-separated text into stripped, non-empty tokens in text order.

    Null or empty text gives an empty array; repeats are kept.
    """
    parts = F.split(F.coalesce(col, F.lit("")), ",")
    return F.filter(F.transform(parts, strip_edges), lambda t: t != F.lit(""))


def click_flag(col: Column) -> Column:
    """True exactly when the text lower-cased equals 'true'; '1', 'yes', empty and null are false."""
    return F.coalesce(F.lower(col) == F.lit("true"), F.lit(False))


def parse_click_time(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; any other text becomes null."""
    return F.when(col.rlike(_CLICK_TIME_SHAPE), col.try_cast("timestamp_ntz"))
