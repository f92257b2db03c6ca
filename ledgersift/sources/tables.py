"""Table definitions and storage layouts. Day partitions, sorted files and Bloom filters enable data skipping."""

from pyspark.sql.types import StructType

from ledgersift import schemas
from ledgersift.sources.warehouse import Table

_SUBJECT_COLUMN = "subject_entity_id"


def _define_queue_table(
    name: str, schema: StructType, file_format: str = "parquet"
) -> Table:
    """Define a table with a bounded number of cases per day, optimized for lookups by day and rank or by subject."""
    return Table(
        name,
        schema,
        "day_start_step",
        ("day_start_step", "day_rank"),
        _SUBJECT_COLUMN,
        file_format,
    )


# Batch pipeline
TRANSACTIONS = Table(
    "transactions", schemas.STORED_TRANSACTIONS, "step", ("type", "nameorig", "step")
)
REJECTED_LINES = Table(
    "rejected_lines", schemas.REJECTED_LINES, sort_by=("file_name", "line_no")
)
VELOCITY_ALERTS = Table(
    "velocity_alerts",
    schemas.VELOCITY_ALERTS,
    "start_step",
    (_SUBJECT_COLUMN, "start_step"),
)
SIGNALS = Table("balance_signals", schemas.SIGNALS, "step", (_SUBJECT_COLUMN, "step"))
CASES = Table("balance_cases", schemas.CASES, "start_step", (_SUBJECT_COLUMN,))
QUEUE = _define_queue_table("daily_queue", schemas.QUEUE)
ENRICHED_QUEUE = _define_queue_table("enriched_queue", schemas.ENRICHED_QUEUE)
ARCHIVE = Table(
    "archived_transactions", schemas.STORED_TRANSACTIONS, "step", ("nameorig", "step")
)

# Corrections
VERSIONS = Table(
    "transaction_versions", schemas.VERSIONS, "step", ("tx_rowid", "version_no")
)
APPLIED_CHANGES = Table(
    "applied_changes", schemas.APPLIED_CHANGES, sort_by=("tx_rowid",)
)
APPLIED_SIGNAL_CHANGES = Table(
    "applied_signal_changes", schemas.APPLIED_CHANGES, sort_by=("tx_rowid",)
)
INVALID_CHANGES = Table("invalid_changes", schemas.CORRECTIONS, sort_by=("change_id",))

# Additional rules, profiles and models
NOVELTY_SIGNALS = Table(
    "novelty_signals", schemas.NOVELTY_SIGNALS, "step", (_SUBJECT_COLUMN, "step")
)
MASTER_QUEUE = _define_queue_table("master_queue", schemas.MASTER_QUEUE)
ACCOUNT_DAYS = Table(
    "account_day_profile", schemas.ACCOUNT_DAYS, "day_start_step", ("account_id",)
)
FLAGGED_ACCOUNT_SKETCHES = Table(
    "flagged_account_sketches", schemas.FLAGGED_ACCOUNT_SKETCHES, "day_start_step"
)
FRAUD_SCORE_MODEL = Table("fraud_score_model", schemas.CLASSIFIER)
CASE_RANK_MODEL = Table("case_rank_model", schemas.CLASSIFIER)
PEER_GROUP_MODEL = Table("peer_group_model", schemas.PEER_GROUP_MODEL)
OUTLIER_MODEL = Table("outlier_model", schemas.OUTLIER_MODEL)

# Streaming job outputs
LANDED_TRANSACTIONS = Table(
    "landed_transactions",
    schemas.LANDED_TRANSACTIONS,
    "step",
    ("type", "nameorig", "step"),
)
LANDED_REJECTED_LINES = Table(
    "landed_rejected_lines", schemas.REJECTED_LINES, sort_by=("file_name", "line_no")
)
FEED_HEALTH = Table(
    "feed_health", schemas.FEED_HEALTH, "arrival_step", ("arrival_step",)
)
LIVE_SIGNALS = Table(
    "live_balance_signals", schemas.LIVE_SIGNALS, "arrival_step", ("tx_rowid",)
)
LIVE_VELOCITY_ALERTS = Table(
    "live_velocity_alerts", schemas.VELOCITY_ALERTS, "start_step", (_SUBJECT_COLUMN,)
)
UNTIMELY_FOR_VELOCITY = Table(
    "live_velocity_untimely", schemas.FEED, "arrival_step", ("tx_rowid",)
)
LIVE_CASES = Table(
    "live_balance_cases", schemas.LIVE_CASES, "start_step", (_SUBJECT_COLUMN,)
)
UNTIMELY_FOR_CASES = Table(
    "live_balance_untimely", schemas.FEED, "arrival_step", ("tx_rowid",)
)
CASE_NOTICES = Table(
    "case_notices", schemas.CASE_NOTICES, "day_start_step", (_SUBJECT_COLUMN,)
)
LIVE_BURSTS = Table("live_bursts", schemas.BURSTS, "last_step", (_SUBJECT_COLUMN,))
LIVE_CASH_OUTS = Table(
    "live_cash_outs", schemas.CASH_OUTS, "cash_step", (_SUBJECT_COLUMN,)
)
LIVE_NOVELTY_SIGNALS = Table(
    "live_novelty_signals",
    schemas.LIVE_NOVELTY_SIGNALS,
    "arrival_step",
    (_SUBJECT_COLUMN, "namedest"),
)
WATCH_MATCHES = Table(
    "watch_matches", schemas.WATCH_MATCHES, "step", (_SUBJECT_COLUMN,)
)

# Streaming state persisted between micro-batches
LANDED_EXPORTS = Table("landed_exports", schemas.LANDED_EXPORTS, sort_by=("export",))
FEED_IDS = Table("feed_ids", schemas.FEED_IDS, "arrival_step", ("tx_rowid",))
VELOCITY_IDS = Table(
    "live_velocity_ids", schemas.FEED_IDS, "arrival_step", ("tx_rowid",)
)
VELOCITY_AGGREGATES = Table(
    "live_velocity_tallies", schemas.VELOCITY_COUNTS, "start_step", (_SUBJECT_COLUMN,)
)
CASE_IDS = Table("live_balance_ids", schemas.FEED_IDS, "arrival_step", ("tx_rowid",))
CASE_AGGREGATES = Table(
    "live_balance_tallies", schemas.LIVE_CASES, "start_step", (_SUBJECT_COLUMN,)
)
NOTICE_SIGNALS = Table(
    "case_notice_signals", schemas.LIVE_SIGNALS, "step", ("tx_rowid",)
)
BURST_IDS = Table("live_burst_ids", schemas.FEED_IDS, "arrival_step", ("tx_rowid",))
BURST_SEGMENTS = Table("live_burst_pieces", schemas.PARTIAL_BURSTS, "last_step")
CASH_OUT_ROWS = Table(
    "live_cash_out_rows", schemas.FEED_PAYMENTS, "step", ("type", "tx_rowid")
)
LOGGED_PAIRS = Table("logged_pairs", schemas.PAIRS)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}

# Published for review tools; not tracked in the warehouse commit log
DOSSIERS = _define_queue_table("case_dossiers", schemas.DOSSIERS, "json")
