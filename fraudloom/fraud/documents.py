"""Document rules: expired or blacklisted passports and expired account contracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, collect_set, lit

from fraudloom.functions.banking import null_to_false
from fraudloom.functions.times import day_of, is_expired
from fraudloom.operators.skew import join_dimension


def with_blacklist_dates(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add each passport's blacklist `entry_dates` and the earliest as `blacklisted_from`; null if not blacklisted.

    A passport has at most one entry per day, which bounds the array size. Denormalizing the entries onto the
    owner row avoids shuffling transactions by passport.
    """
    blacklist_dates = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("blacklisted_from"),
        collect_set("entry_dt").alias("entry_dates"),
    )
    return join_dimension(owners, blacklist_dates, "passport_num", spread_by="card_num")


def count_effective_entries() -> Column:
    """Count the passport's blacklist entries dated on or before the transaction date."""
    return coalesce(
        array_size(F.filter("entry_dates", lambda entry_dt: entry_dt <= day_of())),
        lit(0),
    )


def has_invalid_passport(day: Column) -> Column:
    """Check whether the passport is expired or blacklisted as of `day`. The blacklist entry date is inclusive."""
    return is_expired("passport_valid_to", day) | null_to_false(
        col("blacklisted_from") <= day
    )


def has_expired_contract(day: Column) -> Column:
    """Check whether the account contract ended before `day`."""
    return is_expired("account_valid_to", day)
