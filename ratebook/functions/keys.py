"""Policy keys and integer conversions of text codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def policy_id(pol_sql_key: Column | str) -> Column:
    """The 11-character policy id: characters 4-14 of the policy term key."""
    return F.substring(col(pol_sql_key), 4, 11)


def policy_symbol(policy_number: Column | str) -> Column:
    """The three-character policy symbol at the front of the stored policy number."""
    return F.substring(col(policy_number), 1, 3)


def is_test_policy(number: Column | str) -> Column:
    """True when characters 4-7 are ``9999`` (test policies); NULL for a NULL number."""
    return F.substring(col(number), 4, 4) == F.lit("9999")


def int_or_zero(text: Column | str) -> Column:
    """Integer value of digit text, with a blank (empty or all spaces) read as 0.

    Text that is not a whole number gives NULL instead of failing the job.
    """
    c = col(text)
    return F.when(F.trim(c) == "", F.lit(0)).otherwise(F.trim(c).try_cast("int"))


def zip5(zipcode: Column | str) -> Column:
    """First five characters of a ZIP code as an integer; ``''`` gives 0, NULL stays NULL."""
    return int_or_zero(F.substring(col(zipcode), 1, 5))


def number_text_key(text: Column | str) -> Column:
    """Numeric value of digit text, ignoring surrounding blanks and leading zeros.

    Used to match the factor tables' text keys with the review list's numbers.
    """
    return F.trim(col(text)).try_cast("decimal(38,0)")
