"""Joins between a large, possibly skewed table and a lookup table whose size is only known at runtime.

The lookup table is checkpointed and measured. If it is small it is broadcast, so the large table is never
shuffled. Otherwise both sides get a new shuffle, which lets adaptive query execution (AQE) split skewed keys.
"""

from __future__ import annotations

import copy
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    try_add,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ledgersift import scratch
from ledgersift.functions.steps import enclosing_window_start

BROADCAST_LIMIT_CONF = "spark.ledgersift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
# A broadcast relation is a hash table, in which even a row of two numbers takes about 100 bytes.
_MAX_BROADCAST_ROWS = 100_000
# Without this, Spark skips skew join optimisation if it adds a shuffle. An explicit session value is not overridden.
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


class Lookup:
    """A materialised join input of known size. With ``match_nulls``, joins use null-safe equality.

    Attributes:
        rows: the checkpointed DataFrame, which has ``row_count`` rows.
        metrics: the values of the aggregates passed as keyword arguments, computed in the same pass.
        is_small: whether the estimated size, including variable-length data, is within the broadcast limit.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        match_nulls: bool = False,
        **metrics: Column,
    ) -> None:
        limit_bytes = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.rows, self.row_count, self.metrics = self._save(
            rows, size=F.sum(_estimate_row_bytes(rows)), **metrics
        )
        self.is_small = self._fits(self.metrics.pop("size") or 0, limit_bytes)
        self._keys = list(keys)
        self._match_nulls = match_nulls
        if (
            not self.is_small
            and rows.sparkSession.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None
        ):
            rows.sparkSession.conf.set(_FORCE_SKEW_JOIN_CONF, "true")

    def select(self, *columns: Column | str) -> Lookup:
        """Return a copy of this lookup with only its join keys and the given columns."""
        projected = copy.copy(self)
        projected.rows = self.rows.select(*self._keys, *columns)
        return projected

    def renamed(self, **new_names: str) -> Lookup:
        """Return a copy of this lookup with renamed columns, so it can be reused on another join key."""
        renamed_lookup = copy.copy(self)
        renamed_lookup.rows = self.rows.select(
            *[col(name).alias(new_names.get(name, name)) for name in self.rows.columns]
        )
        renamed_lookup._keys = [new_names.get(key, key) for key in self._keys]
        return renamed_lookup

    def join(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``large_df``, as the left side, with this lookup."""
        return self._on_keys(
            large_df, broadcast(self.rows) if self.is_small else self.rows, how
        )

    def narrow(self, large_df: DataFrame) -> DataFrame:
        """Prefilter ``large_df`` with a semi join, but only if this lookup is small enough to broadcast.

        Use it before an aggregation whose result is joined with this lookup anyway: a small lookup removes most
        of the aggregation's input, and a large one is joined only after skewed keys have been aggregated.
        """
        return self.join(large_df, "left_semi") if self.is_small else large_df

    def missing_from(self, large_df: DataFrame) -> DataFrame:
        """Return the lookup rows that have no matching key in ``large_df`` (anti join)."""
        return self._on_keys(
            self.rows, self.narrow(large_df.select(self._keys)), "left_anti"
        )

    def _save(self, rows: DataFrame, **metrics: Column) -> scratch.MaterializedResult:
        return scratch.checkpoint(rows, **metrics)

    def _fits(self, size_bytes: int, limit_bytes: int) -> bool:
        return size_bytes <= limit_bytes

    def _on_keys(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if not self._match_nulls:
            return left.join(right, self._keys, how)
        aliases = {key: f"_right_{key}" for key in self._keys}
        condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
        return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


class BoundedLookup(Lookup):
    """A lookup for repeated joins with many narrow rows, whose broadcasts would accumulate in one process.

    It is broadcast only if it is within both the row and byte limits. Otherwise a sort-merge join is forced,
    because the planner relies on estimates and compressed sizes and could broadcast either side regardless.
    """

    def join(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``large_df``, as the left side, with this lookup: broadcast if small, otherwise sort-merge."""
        return (
            super().join(large_df, how)
            if self.is_small
            else self._on_keys(large_df, self.rows.hint("merge"), how)
        )

    def _fits(self, size_bytes: int, limit_bytes: int) -> bool:
        return self.row_count <= _MAX_BROADCAST_ROWS and super()._fits(
            size_bytes, limit_bytes
        )


class SpooledLookup(Lookup):
    """A lookup materialised with ``scratch.spool``, for loop state that is self-joined on every iteration."""

    def _save(self, rows: DataFrame, **metrics: Column) -> scratch.MaterializedResult:
        return scratch.spool(rows, **metrics)


class StoredLookup(Lookup):
    """A lookup backed by a stored table, which is measured in place instead of being checkpointed."""

    def _save(self, rows: DataFrame, **metrics: Column) -> scratch.MaterializedResult:
        return scratch.collect_metrics(rows, **metrics)


class IdRangeLookup(Lookup):
    """A lookup on one id column that prefilters the other side to its id range, whether or not it is broadcast.

    Ids increase over time, so Parquet min/max statistics let the scan skip older files.
    """

    def __init__(self, rows: DataFrame, key: str, **metrics: Column) -> None:
        super().__init__(rows, [key], lowest=F.min(key), highest=F.max(key), **metrics)
        self._in_range = col(key).between(
            self.metrics.pop("lowest"), self.metrics.pop("highest")
        )

    def within_range(self, large_df: DataFrame) -> DataFrame:
        """Filter ``large_df`` to ids between this lookup's minimum and maximum, inclusive."""
        return large_df.filter(self._in_range)

    def narrow(self, large_df: DataFrame) -> DataFrame:
        """Apply the id range filter, then a semi join if this lookup is small enough to broadcast."""
        return super().narrow(self.within_range(large_df))


class ShardedJoinInput:
    """The large side of a many-to-many join. Its rows are deduplicated before joining.

    AQE detects skew from the size of a task's input, so it misses hot keys whose join output explodes. When the
    other side is too large to broadcast, those keys are salted into shards of about ``rows_per_shard`` rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_shard: int
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._rows_per_shard = rows_per_shard

    def join(self, lookup: Lookup) -> DataFrame:
        """Return the inner join with ``lookup``."""
        deduplicated = lookup.narrow(self._rows).distinct()
        if lookup.is_small:
            return lookup.join(deduplicated)
        salted = self._with_shard(
            deduplicated, pmod(xxhash64(*deduplicated.columns), "_shards")
        )
        replicated = self._with_shard(
            lookup.rows, explode(sequence(lit(0), col("_shards") - 1))
        )
        return salted.join(replicated, [*self._keys, "_shard"]).drop("_shard")

    @functools.cached_property
    def _busy_keys(self) -> Lookup:
        shard_counts = self._rows.groupBy(self._keys).agg(
            ceil(count("*") / self._rows_per_shard).alias("_shards")
        )
        return Lookup(shard_counts.filter(col("_shards") > 1), self._keys)

    def _with_shard(self, rows: DataFrame, shard: Column) -> DataFrame:
        return (
            self._busy_keys.join(rows, "left")
            .fillna(1, "_shards")
            .withColumn("_shard", shard)
            .drop("_shards")
        )


def lookup_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``large_df`` with ``lookup_df``, which must have few rows per key."""
    return Lookup(lookup_df, keys, match_nulls).join(large_df, how)


def join_latest_event(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    step_col: str,
    event_step_col: str,
    span: int,
) -> DataFrame:
    """As-of join: match each row to its key's latest event in the ``span`` steps ending at the row's step.

    ``events`` must have at most one row per key and step. An event is valid until it expires or is superseded,
    so it overlaps at most two windows of ``span`` steps. Joining on key and window compares a row with fewer
    than ``2 * span`` events and matches at most one, regardless of skew. ``rows`` may be a streaming DataFrame.
    """
    next_event_step = lead(event_step_col).over(
        Window.partitionBy(*key).orderBy(event_step_col)
    )
    event_intervals = events.withColumn(
        "_until", least(try_add(event_step_col, lit(span)), next_event_step) - 1
    )
    windows = array_distinct(
        array(
            enclosing_window_start(event_step_col, span),
            enclosing_window_start("_until", span),
        )
    )
    candidates = lookup_join(
        rows.withColumn("_window", enclosing_window_start(step_col, span)),
        event_intervals.withColumn("_window", explode(windows)),
        [*key, "_window"],
    )
    return candidates.filter(
        col(step_col).between(col(event_step_col), col("_until"))
    ).drop("_window", "_until")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_bytes = lit(_BYTES_PER_FIELD * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size_bytes
