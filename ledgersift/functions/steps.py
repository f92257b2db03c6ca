"""Tumbling windows over integer time steps, where one step is one hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, try_add, try_subtract


def window_start(step: Column | str, length: Column | int) -> Column:
    """Return the start of a step's grouping window, truncating toward zero to a multiple of ``length``."""
    step = _to_column(step)
    return step - step % length


def window_end(start: Column | str, length: Column | int) -> Column:
    """Return the last step of the window that begins at ``start``."""
    return try_add(start, lit(length - 1))


def enclosing_window_start(step: Column | str, length: Column | int) -> Column:
    """Return the start of the window containing a step, rounding down to a multiple of ``length``.

    Using it as a join key avoids a range join on ``step BETWEEN start AND end``. It differs from
    ``window_start`` only for negative steps.
    """
    step = _to_column(step)
    return try_subtract(step, pmod(step, lit(length)))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
