"""Parsing of free-text campaign targeting such as 'Age 18-35, Gaming, USA'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adspark.functions.text import split_tokens

# Countries recognised in targeting text, in match priority order.
TARGET_COUNTRIES = ["USA", "UK", "Germany", "India", "Australia"]

# First 'Age <digits>-<digits>' in the text; case-sensitive.
_AGE_RANGE = r"Age (\d+)-(\d+)"


def target_age_min(text: Column) -> Column:
    """Lower bound of the first age range, null without one."""
    return F.regexp_extract(text, _AGE_RANGE, 1).try_cast("int")


def target_age_max(text: Column) -> Column:
    """Upper bound of the first age range, null without one."""
    return F.regexp_extract(text, _AGE_RANGE, 2).try_cast("int")


def target_country(text: Column, countries: list[str] = TARGET_COUNTRIES) -> Column:
    """First listed country occurring anywhere in the text as a case-sensitive substring.

    List order decides, not text order: 'UKULELE' gives UK and 'Gaming, India, UK' gives UK.
    """
    return F.coalesce(*[F.when(text.contains(c), F.lit(c)) for c in countries])


def target_interests(text: Column, countries: list[str] = TARGET_COUNTRIES) -> Column:
    """Comma tokens that are neither a listed country nor start with 'Age'.

    Tokens are stripped of edge white space and empty ones dropped; text order
    and repeats are kept.  Null text gives an empty list.
    """
    listed = F.array(*[F.lit(c) for c in countries])
    return F.filter(
        split_tokens(text),
        lambda t: ~F.array_contains(listed, t) & ~t.startswith("Age"),
    )
