"""Data quality checks for transaction log defects that cause missed or inflated rule results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.money import round_to_cents, to_exact_cents
from ledgersift.functions.nulls import coalesce_false, all_not_null
from ledgersift.functions.steps import enclosing_window_start, window_start
from ledgersift.functions.text import normalize_account_name
from ledgersift.operators.joins import Lookup
from ledgersift.operators.queue import CASE_KEY
from ledgersift.operators.sequences import CHUNK_BITS, with_previous_row
from ledgersift.settings import (
    CASH_IN,
    DEFAULT_SETTINGS,
    KNOWN_TYPES,
    STEPS_PER_DAY,
    TRANSFER,
    RuleSettings,
)

_CONTENT_COLUMNS = ["step", "type", "amount", "nameorig", "namedest"]


def profile_transaction_quality(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily counts of rows with an unknown type and outgoing rows the balance rule cannot evaluate."""
    is_outgoing = rules.is_outgoing(settings)
    checks = {
        "missing_sender": col("nameorig").isNull() | (col("nameorig") == ""),
        "missing_amount": col("amount").isNull(),
        "nonpositive_amount": col("amount") <= 0,
        "missing_old_balance": col("oldbalanceorg").isNull(),
        "negative_old_balance": col("oldbalanceorg") < 0,
    }
    return transactions.groupBy(
        window_start("step", settings.day_steps).alias("day_start_step")
    ).agg(
        count("*").alias("tx_rows"),
        count_if(~coalesce_false(col("type").isin(*KNOWN_TYPES))).alias("unknown_type"),
        count_if(is_outgoing).alias("out_rows"),
        *[
            count_if(is_outgoing & condition).alias(name)
            for name, condition in checks.items()
        ],
    )


def find_duplicate_transactions(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find transactions loaded more than once, matching on the content columns and the sender's balances."""
    groups = transactions.groupBy(
        *_CONTENT_COLUMNS, "oldbalanceorg", "newbalanceorig"
    ).agg(
        F.min("tx_rowid").alias("first_tx_rowid"),
        F.max("tx_rowid").alias("last_tx_rowid"),
        count("*").alias("copies"),
    )
    return groups.filter(col("copies") > 1).select(
        "first_tx_rowid",
        "last_tx_rowid",
        "copies",
        *_CONTENT_COLUMNS,
        rules.is_signal(settings).alias("is_signal"),
    )


def find_balance_mismatches(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find transactions whose new balance does not reconcile to the cent with the old balance and the amount."""
    old_balance = col("oldbalanceorg")
    new_balance = col("newbalanceorig")
    delta = when(col("type") == CASH_IN, col("amount")).otherwise(-col("amount"))
    # Prefilter with integer arithmetic, which eliminates nearly all rows far more cheaply than decimals.
    is_exact_match = coalesce_false(
        to_exact_cents(old_balance) + to_exact_cents(delta)
        == to_exact_cents(new_balance)
    )
    candidates = transactions.filter(
        col("type").isin(*KNOWN_TYPES)
        & all_not_null("amount", "oldbalanceorg", "newbalanceorig")
        & ~is_exact_match
    )
    expected_balance = round_to_cents(old_balance) + round_to_cents(delta)
    is_new_balance_zero = col("new_balance") == 0
    mismatch_kind = (
        when(is_new_balance_zero & (round_to_cents(old_balance) == 0), "BOTH_ZERO")
        .when(is_new_balance_zero & (col("expected_balance") < 0), "STOPPED_AT_ZERO")
        .otherwise("OTHER")
    )
    return (
        candidates.withColumns(
            {
                "expected_balance": expected_balance,
                "new_balance": round_to_cents(new_balance),
            }
        )
        .filter(col("new_balance") != col("expected_balance"))
        .select(
            "tx_rowid",
            "step",
            "type",
            col("nameorig").alias("subject_entity_id"),
            "expected_balance",
            (col("new_balance") - col("expected_balance")).alias("difference"),
            mismatch_kind.alias("mismatch_kind"),
            rules.is_signal(settings).alias("is_signal"),
        )
    )


def balance_continuity_breaks(
    transactions: DataFrame, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Find postings whose opening balance differs from the account's previous closing balance.

    Every transaction creates a posting for its sender. Transfers also create one for the receiver.
    """
    posting_structs = array(
        _posting_struct(False, col("nameorig"), "oldbalanceorg", "newbalanceorig"),
        _posting_struct(
            True,
            when(col("type") == TRANSFER, col("namedest")),
            "oldbalancedest",
            "newbalancedest",
        ),
    )
    postings = transactions.select("tx_rowid", "step", inline(posting_structs)).filter(
        all_not_null("account_id", "step", "opening_balance", "closing")
    )
    lagged = with_previous_row(
        postings, "account_id", ["is_receiver"], ["tx_rowid", "closing"], chunk_bits
    )
    opening = col("opening_balance")
    prev_closing = col("previous.closing")
    return lagged.filter(
        (opening != prev_closing)
        & (round_to_cents(opening) != round_to_cents(prev_closing))
    ).select(
        "tx_rowid",
        when(col("is_receiver"), "RECEIVER").otherwise("SENDER").alias("side"),
        "account_id",
        "step",
        opening,
        col("previous.tx_rowid").alias("previous_tx_rowid"),
        prev_closing.alias("previous_closing"),
        (round_to_cents(opening) - round_to_cents(prev_closing)).alias("difference"),
    )


def compute_signal_rate_drift(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    baseline_steps: int = 7 * STEPS_PER_DAY,
    min_signals: int = 10,
    surge_factor: int = 2,
) -> DataFrame:
    """Compare each hour's zero-balance signal rate with the pooled rate over a trailing baseline window.

    A surge across all accounts indicates a broken balance source rather than fraud.
    """
    hourly_counts = (
        transactions.filter(rules.is_outgoing(settings) & all_not_null("step"))
        .groupBy("step")
        .agg(
            count("*").alias("out_rows"),
            count_if(rules.is_zero_balance_payment()).alias("impossible_rows"),
        )
    )
    # Replicate each hour into the next period so every window partition contains the full baseline for its hours.
    period_start = enclosing_window_start("step", baseline_steps)
    baseline_window = (
        Window.partitionBy("period").orderBy("step").rangeBetween(-baseline_steps, -1)
    )
    with_baseline = (
        hourly_counts.withColumn(
            "period", explode(array(period_start, period_start + baseline_steps))
        )
        .withColumn("baseline_rows", F.sum("out_rows").over(baseline_window))
        .withColumn("baseline_signals", F.sum("impossible_rows").over(baseline_window))
        .filter(col("period") == period_start)
    )
    has_surge_rate = (
        _safe_multiply("impossible_rows", "baseline_rows")
        >= _safe_multiply("baseline_signals", "out_rows") * surge_factor
    )
    return with_baseline.select(
        "step",
        "out_rows",
        "impossible_rows",
        (col("impossible_rows") / col("out_rows")).alias("impossible_rate"),
        (col("baseline_signals") / col("baseline_rows")).alias("baseline_rate"),
        coalesce_false((col("impossible_rows") >= min_signals) & has_surge_rate).alias(
            "is_surge"
        ),
    )


def find_zero_balance_accounts(
    transactions: DataFrame,
    queue: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_days: int = 3,
) -> DataFrame:
    """Find senders that raise signals on at least ``min_days`` days and never report a nonzero balance.

    The source does not supply balances for these accounts, so ``queued_days`` counts false positives in the queue.
    """
    daily_counts = (
        transactions.withColumnRenamed("nameorig", "subject_entity_id")
        .filter(all_not_null("subject_entity_id", "step"))
        .groupBy(
            "subject_entity_id",
            window_start("step", settings.day_steps).alias("day_start_step"),
        )
        .agg(
            count_if(rules.is_signal(settings)).alias("signals"),
            count_if((col("oldbalanceorg") != 0) | (col("newbalanceorig") != 0)).alias(
                "balances"
            ),
        )
    )
    return (
        daily_counts.join(queue.select(*CASE_KEY, "day_rank"), CASE_KEY, "left")
        .groupBy("subject_entity_id")
        .agg(
            F.sum("signals").alias("signal_count"),
            count_if(col("signals") > 0).alias("signal_days"),
            count("day_rank").alias("queued_days"),
            F.min("day_rank").alias("best_day_rank"),
            F.sum("balances").alias("balances"),
        )
        .filter((col("balances") == 0) & (col("signal_days") >= min_days))
        .drop("balances")
    )


def _posting_struct(
    is_receiver: bool, account: Column, opening_col: str, closing_col: str
) -> Column:
    return struct(
        lit(is_receiver).alias("is_receiver"),
        account.alias("account_id"),
        col(opening_col).alias("opening_balance"),
        col(closing_col).alias("closing"),
    )


def _safe_multiply(left: str, right: str) -> Column:
    """Multiply two counts without overflow, for comparing fractions exactly."""
    return col(left).cast("decimal(19,0)") * col(right)


def find_account_name_variants(transactions: DataFrame) -> DataFrame:
    """List padded, lowercase and full-width variants of account names with their normalized ``account_id``.

    The rules match names exactly, so a variant splits an account's daily activity and can keep it below every
    threshold. ``mentions`` counts the variant's occurrences as sender or receiver, and ``standard_mentions``
    counts those of the normalized name.
    """
    spellings = transactions.select(
        explode(array("nameorig", "namedest")).alias("spelling")
    )
    spelling_counts = scratch.spool(
        spellings.groupBy("spelling").agg(count("*").alias("mentions"))
    ).rows
    normalized = spelling_counts.withColumn(
        "account_id", normalize_account_name("spelling")
    )
    variants = Lookup(
        normalized.filter(col("spelling") != col("account_id")), ["account_id"]
    )
    canonical_counts = variants.narrow(
        spelling_counts.toDF("account_id", "standard_mentions")
    )
    return variants.rows.join(canonical_counts, "account_id", "left").fillna(
        0, "standard_mentions"
    )
