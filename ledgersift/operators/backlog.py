"""Review scheduling where cases over the daily cap carry over to later days.

Each day has ``top_k`` review slots. Processing the backlog day by day is equivalent to assigning each case, in
descending severity, to the first free slot on or after its own day. The slots occupied by more severe cases
depend only on their counts per day. Cases are therefore split into slices by severity, and each slice is scheduled
independently from those counts. This avoids both a driver loop over days and a single task holding all cases.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import all_not_null
from ledgersift.operators.queue import CASE_KEY, CASE_MEASURES, score_cases
from ledgersift.operators.ranking import with_row_number
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

CASES_PER_SLICE = 20_000

_SLOT_OFFSETS_SCHEMA = (
    "subject_entity_id string, day_start_step long, seats_passed long"
)


def queue_backlog_carry_over(
    cases: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    cases_per_slice: int = CASES_PER_SLICE,
) -> DataFrame:
    """Compute the review day, rank on that day and wait in days for each case with a non-null day.

    All three are null for cases still in the backlog after the last day that has any case.
    """
    day_steps = settings.day_steps
    top_k = settings.top_k
    dated_cases = scratch.checkpoint(
        score_cases(cases, settings)
        .where(all_not_null("day_start_step"))
        .select(*CASE_KEY, *CASE_MEASURES),
        last_day=F.max("day_start_step"),
    )
    sort_order = [
        *rules.severity_order(),
        asc("day_start_step"),
        asc_nulls_last("subject_entity_id"),
    ]
    sliced_df = with_row_number(dated_cases.rows, [], sort_order, "turn").select(
        *CASE_KEY, "turn", expr(f"(turn - 1) div {cases_per_slice}").alias("slice")
    )
    prior_counts_df = _count_cases_ahead(
        sliced_df, last_slice=(dated_cases.row_count - 1) // cases_per_slice
    )
    scheduled_df = (
        sliced_df.groupBy("slice")
        .cogroup(prior_counts_df.groupBy("later_slice"))
        .applyInPandas(
            lambda left, right: _assign_review_slots(left, right, day_steps, top_k),
            _SLOT_OFFSETS_SCHEMA,
        )
    )
    wait_days = expr(f"seats_passed div {top_k}")
    review_day = col("day_start_step") + wait_days * day_steps
    review_cols = {
        "review_day_step": review_day,
        "review_rank": col("seats_passed") % top_k + 1,
        "wait_days": wait_days,
    }
    is_reviewed = review_day <= lit(dated_cases.metrics["last_day"])
    return scheduled_df.select(
        *CASE_KEY,
        *[when(is_reviewed, value).alias(name) for name, value in review_cols.items()],
    )


def _count_cases_ahead(sliced_df: DataFrame, last_slice: int) -> DataFrame:
    """For each slice and day, count that day's cases in all preceding slices."""
    day_window = Window.partitionBy("day").orderBy("slice")
    return (
        sliced_df.groupBy(col("day_start_step").alias("day"), "slice")
        .count()
        .withColumns(
            {
                "cases": F.sum("count").over(day_window),
                "until": lead("slice", 1, last_slice).over(day_window),
            }
        )
        .where(col("slice") < last_slice)
        .select(
            explode(sequence(col("slice") + 1, "until")).alias("later_slice"),
            "day",
            "cases",
        )
    )


def _assign_review_slots(
    slice_pdf: pd.DataFrame, prior_counts_pdf: pd.DataFrame, day_steps: int, top_k: int
) -> pd.DataFrame:
    """Compute the review slot of each case in a slice, as an offset from the first slot of the case's day.

    ``queue_position`` counts the case itself plus the more severe cases still waiting. A case is assigned a
    slot the first time the available capacity covers that position.
    """
    slice_pdf = slice_pdf.sort_values("turn")
    case_days = slice_pdf["day_start_step"].to_numpy() // day_steps
    prior_counts_by_day = dict(
        zip(
            prior_counts_pdf["day"] // day_steps, prior_counts_pdf["cases"], strict=True
        )
    )
    days = sorted({int(day) for day in (*prior_counts_by_day, *np.unique(case_days))})
    queue_position = np.zeros(len(slice_pdf), dtype=np.int64)
    slot_offsets = np.full(len(slice_pdf), -1, dtype=np.int64)
    for day, next_day in zip(days, [*days[1:], math.inf], strict=True):
        queue_position = (
            queue_position
            + prior_counts_by_day.get(day, 0)
            + np.cumsum(case_days == day)
        )
        capacity = min((next_day - day) * top_k, int(queue_position.max()))
        is_assigned = (
            (slot_offsets < 0) & (case_days <= day) & (queue_position <= capacity)
        )
        slot_offsets[is_assigned] = (
            (day - case_days[is_assigned]) * top_k + queue_position[is_assigned] - 1
        )
        queue_position = np.maximum(queue_position - capacity, 0)
    return slice_pdf[CASE_KEY].assign(seats_passed=slot_offsets)
