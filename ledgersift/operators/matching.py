"""Match each payment to an earlier one of a similar amount, avoiding a quadratic join on high-volume accounts."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from ledgersift.functions.steps import enclosing_window_start
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.ranking import first_per_group

# Floating-point tolerance, so that rounding does not exclude a ratio exactly on a bound.
_EPSILON = 1e-12


def with_earlier_match(
    payments: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    ratio_bounds: tuple[float, float],
    max_delay: int,
) -> DataFrame:
    """Return the payments that match a candidate with the same keys, adding the match as the struct ``earlier``.

    Both inputs must have ``tx_rowid``, ``step`` and a positive ``amount``. A candidate is eligible if the ratio of
    payment to candidate amount is within ``ratio_bounds`` and the payment follows it by at most ``max_delay`` steps.
    Row ids define the order within a step. The match is the first eligible candidate in the latest step that has one.

    Amounts are bucketed into log-scale bands slightly narrower than the eligible range, so the range covers the top
    or bottom of every band it overlaps. Each band's minimum and maximum per step identify the steps to probe, and a
    running minimum ordered by amount finds the match. The cost is linear however many candidates are eligible.
    """
    min_ratio = ratio_bounds[0] * (1 - _EPSILON)
    max_ratio = ratio_bounds[1] * (1 + _EPSILON)
    band_width = max(0.9 * math.log(max_ratio / min_ratio), _EPSILON)
    min_amount = col("amount") / max_ratio
    max_amount = least(col("amount") / min_ratio, lit(sys.float_info.max))

    def band_index(amount: Column | str) -> Column:
        return floor(log(amount) / band_width)

    def may_contain_match(step_stats: Column) -> Column:
        within_delay = try_subtract("step", step_stats["step"]).between(0, max_delay)
        return (
            within_delay
            & (step_stats["largest"] >= min_amount)
            & (step_stats["smallest"] <= max_amount)
        )

    banded = candidates.select(
        *keys,
        "step",
        "amount",
        band_index("amount").alias("band"),
        _struct_with_id_first(candidates).alias("earlier"),
    )
    probes = (
        payments.filter(min_amount <= max_amount)
        .withColumn(
            "band", explode(sequence(band_index(min_amount), band_index(max_amount)))
        )
        .withColumn("window", enclosing_window_start("step", max_delay + 1))
        .join(
            _collect_band_extremes(banded, keys, max_delay + 1),
            [*keys, "band", "window"],
        )
        # Probe two steps: the latest may be the payment's own, where row id order can exclude every candidate.
        .withColumn(
            "hour", explode(F.slice(F.filter("hours", may_contain_match)["step"], 1, 2))
        )
        .withColumn("upward", col("band") == band_index(max_amount))
        .select(
            *keys,
            "band",
            "hour",
            "upward",
            _rank(max_amount, min_amount),
            struct(payments.columns).alias("payment"),
        )
    )
    candidates_by_direction = banded.withColumn(
        "upward", explode(lit([True, False]))
    ).select(
        *keys,
        "band",
        col("step").alias("hour"),
        "upward",
        _rank(col("amount"), col("amount")),
        "earlier",
    )
    running_window = Window.partitionBy(*keys, "band", "hour", "upward").orderBy("rank")
    matches = (
        union_by_name([probes, candidates_by_direction])
        .select("payment.*", F.min("earlier").over(running_window).alias("earlier"))
        .filter(struct("earlier.step", "earlier.tx_rowid") < struct("step", "tx_rowid"))
    )
    return first_per_group(
        matches, ["tx_rowid"], [desc("earlier.step"), "earlier.tx_rowid"]
    )


def _struct_with_id_first(candidates: DataFrame) -> Column:
    return struct("tx_rowid", *candidates.drop("tx_rowid").columns)


def _rank(ascending_value: Column, descending_value: Column) -> Column:
    return (
        when(col("upward"), ascending_value).otherwise(-descending_value).alias("rank")
    )


def _collect_band_extremes(
    banded: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Collect each band's min and max amount per step, latest first, for each ``span``-step window that needs them."""
    current_window = enclosing_window_start("step", span)
    return (
        banded.groupBy(*keys, "band", "step")
        .agg(F.min("amount").alias("smallest"), F.max("amount").alias("largest"))
        .withColumn(
            "window", explode(array(current_window, try_add(current_window, lit(span))))
        )
        .groupBy(*keys, "band", "window")
        .agg(
            sort_array(
                collect_list(struct("step", "smallest", "largest")), asc=False
            ).alias("hours")
        )
    )
