"""Column expressions for the banking domain."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, when

from fraudloom.schemas import MONEY_TOTAL

# Result codes written by the processing system. Any other value is neither a success nor a rejection.
SUCCESS = "SUCCESS"
REJECT = "REJECT"


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def succeeded(result_col: str = "oper_result") -> Column:
    """Check whether a transaction succeeded; never null."""
    return col(result_col).eqNullSafe(SUCCESS)


def rejected(result_col: str = "oper_result") -> Column:
    """Check whether a transaction was declined; never null."""
    return col(result_col).eqNullSafe(REJECT)


def total_amount(condition: Column | None = None, amount_col: str = "amt") -> Column:
    """Sum the amounts of rows matching `condition` as exact decimals, returning 0 if there are none."""
    amount = col(amount_col) if condition is None else when(condition, col(amount_col))
    return coalesce(F.sum(amount.cast(MONEY_TOTAL)), lit(0).cast(MONEY_TOTAL))


def full_name() -> Column:
    """Concatenate last name, first name and patronymic with spaces; null if any part is null."""
    return concat("last_name", lit(" "), "first_name", lit(" "), "patronymic")


def passport_digits(passport_col: str) -> Column:
    """Strip non-digit characters from a passport number."""
    return regexp_replace(passport_col, "[^0-9]", "")
