"""Column expressions for monetary amounts and their ratios.

Money is stored as a decimal and summed in integer cents. Each derived metric is a single floating-point
division of exact integers, so it rounds as the exact value would, regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def is_plain_decimal(text: Column) -> Column:
    """Check for digits with an optional sign and decimal point, and no currency symbol, separator or exponent."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def parse_amount(text: Column) -> Column:
    """Trim and parse a plain decimal, rounding to cents. Return null for any other text."""
    trimmed = F.trim(text)
    return F.when(is_plain_decimal(trimmed), trimmed.try_cast(MONEY))


def is_unparseable_amount(text: Column) -> Column:
    """Check whether a non-blank amount fails to parse and would be treated as zero."""
    return (F.trim(text) != "") & parse_amount(text).isNull()


def signed_amount(debit: Column, credit: Column) -> Column:
    """Compute credit minus debit from string columns, so expenses are negative. Unparseable values count as zero."""
    return (
        F.zeroifnull(parse_amount(credit)) - F.zeroifnull(parse_amount(debit))
    ).cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def sum_amounts(amount: Column) -> Column:
    """Return an aggregate expression that sums decimal amounts exactly and yields a double."""
    return F.sum(to_cents(amount)) / 100


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half-even to two decimal places and normalizing negative zero."""
    return F.rint(numerator * 100.0 / denominator) / 100 + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or 0 when the denominator is 0."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def budget_utilization(spend_cents: Column, budget_cents: Column) -> Column:
    """Return the ratio of absolute net spend to budget. A zero budget is treated as 1.00."""
    return rounded_ratio(
        F.abs(spend_cents), F.when(budget_cents == 0, 100).otherwise(budget_cents)
    )


def overspend_percent(spend: Column, budget: Column, divide=F.try_divide) -> Column:
    """Return the percentage by which absolute spend exceeds the budget, or 100 for nonzero spend on a zero budget.

    Pass cents and ``divide=rounded_ratio`` to round the result to two decimal places.
    """
    return (
        F.when(budget != 0, divide((F.abs(spend) - budget) * 100.0, budget))
        .when(spend != 0, 100.0)
        .otherwise(0.0)
    )
