"""Money arithmetic. Input amounts are doubles; totals are decimals, so they never depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, when
from pyspark.sql.types import DecimalType, DoubleType

from ledgersift.schemas import MONEY

# A double has 15 decimal digits of precision, two of which are needed for cents.
_CENT_PRECISION_LIMIT = 1e13
# Lower precision than totals, so a few corrupt amounts cannot overflow a sum and fail the job.
_AMOUNT_TYPE = DecimalType(32, 2)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities in a double column with null, and normalize negative zero to zero."""
    return expr(
        f"CASE WHEN abs(`{col_name}`) < double('Infinity') THEN `{col_name}` + 0D END"
    )


def round_to_cents(amount: Column | str) -> Column:
    """Return the amount as an exact decimal, rounded half up to cents; null if it has over 30 integer digits."""
    return (
        (col(amount) if isinstance(amount, str) else amount)
        .try_cast(_AMOUNT_TYPE)
        .cast(MONEY)
    )


def is_too_large_to_sum(amount: str) -> Column:
    """Check whether an amount overflows ``round_to_cents`` and is therefore excluded from totals."""
    return F.abs(amount) >= 10.0 ** (_AMOUNT_TYPE.precision - _AMOUNT_TYPE.scale)


def to_exact_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, or return null if the conversion is not exact."""
    cents = rint(amount * 100)
    return when(
        (F.abs(amount) < _CENT_PRECISION_LIMIT) & (cents / 100 == amount),
        cents.try_cast("long"),
    )


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as exact decimals, returning 0 if all are null."""
    return coalesce(F.sum(round_to_cents(amount)), lit(0))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Apply ``finite_or_null`` to every double column.

    Spark orders NaN above all numbers, so it must be removed before any rule is evaluated.
    """
    return df.withColumns(
        {name: finite_or_null(name) for name in _columns_of_type(df, DoubleType)}
    )


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Use only after all comparisons and ranking."""
    return df.withColumns(
        {name: col(name).cast("double") for name in _columns_of_type(df, DecimalType)}
    )


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
