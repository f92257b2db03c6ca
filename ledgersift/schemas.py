"""Schemas for all inputs and stored tables. None is inferred, so malformed data cannot change a column type."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
MONEY = DecimalType(38, 2)


def _build_schema(*parts: StructType, **columns: DataType) -> StructType:
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for part in (*parts, extra_fields) for field in part])


def _select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


# Inputs

TRANSACTION_FIELDS: dict[str, DataType] = {
    "step": LONG,
    "type": TEXT,
    "amount": DOUBLE,
    "nameorig": TEXT,
    "oldbalanceorg": DOUBLE,
    "newbalanceorig": DOUBLE,
    "namedest": TEXT,
    "oldbalancedest": DOUBLE,
    "newbalancedest": DOUBLE,
    "isfraud": INT,
    "memo": TEXT,
}
TRANSACTIONS = _build_schema(tx_rowid=LONG, **TRANSACTION_FIELDS)
FEED = _drop_fields(
    _build_schema(tx_rowid=LONG, arrival_step=LONG, **TRANSACTION_FIELDS), "isfraud"
)
CORRECTIONS = _build_schema(
    change_id=LONG, tx_rowid=LONG, change_kind=TEXT, **TRANSACTION_FIELDS
)
EXPORT_LINES = _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
CASE_REQUESTS = _build_schema(
    request_id=LONG,
    requested_at=TimestampType(),
    investigator=TEXT,
    subject_text=TEXT,
    day_text=TEXT,
)
RULE_SETTINGS = _build_schema(
    setting_id=LONG,
    setting_name=TEXT,
    outgoing_types=ArrayType(TEXT),
    velocity_window=INT,
    velocity_min_tx=INT,
    drain_ratio=DOUBLE,
    min_large_amount=DOUBLE,
    day_steps=INT,
    top_k=INT,
)

# Transaction log and maintenance tables

STORED_TRANSACTIONS = _build_schema(
    TRANSACTIONS, extra_columns=MapType(TEXT, TEXT), last_change_id=LONG
)
LANDED_TRANSACTIONS = _build_schema(
    file_name=TEXT, **TRANSACTION_FIELDS, extra_columns=MapType(TEXT, TEXT)
)
LANDED_EXPORTS = _build_schema(export=TEXT)
REJECTED_LINES = _build_schema(
    file_name=TEXT, line_no=LONG, reason=TEXT, bad_column=TEXT, line_text=TEXT
)
APPLIED_CHANGES = _select_fields(CORRECTIONS, "tx_rowid", "change_id")
VERSIONS = _build_schema(
    tx_rowid=LONG,
    version_no=LONG,
    change_id=LONG,
    change_kind=TEXT,
    next_change_id=LONG,
    **TRANSACTION_FIELDS,
    changed_columns=ArrayType(TEXT),
    reason_code=TEXT,
)

# Signals, cases and the review queue

VELOCITY_ALERTS = _build_schema(
    subject_entity_id=TEXT, start_step=LONG, end_step=LONG, out_tx_count=LONG
)
SIGNALS = _build_schema(
    tx_rowid=LONG,
    step=LONG,
    type=TEXT,
    amount=DOUBLE,
    subject_entity_id=TEXT,
    namedest=TEXT,
    oldbalanceorg=DOUBLE,
    newbalanceorig=DOUBLE,
    reason_code=TEXT,
    drain_ratio=DOUBLE,
)
CASES = _build_schema(
    subject_entity_id=TEXT,
    start_step=LONG,
    end_step=LONG,
    signal_count=LONG,
    total_amount=MONEY,
    max_drain_ratio=DOUBLE,
    impossible_count=LONG,
    drain_count=LONG,
)
_CASE_KEY = _build_schema(subject_entity_id=TEXT, day_start_step=LONG)
_CASE_MEASURES = _select_fields(
    CASES, "signal_count", "total_amount", "impossible_count", "drain_count"
)
QUEUE = _build_schema(
    _build_schema(_CASE_KEY, day_end_step=LONG),
    _CASE_MEASURES,
    priority_score=MONEY,
    day_rank=LONG,
)
ENRICHED_QUEUE = _build_schema(
    _CASE_KEY,
    _select_fields(QUEUE, "day_end_step", "day_rank", "priority_score"),
    _CASE_MEASURES,
    evidence_step=LONG,
    evidence_type=TEXT,
    evidence_amount=DOUBLE,
    evidence_namedest=TEXT,
    evidence_reason_code=TEXT,
    evidence_drain_ratio=DOUBLE,
    primary_reason_text=TEXT,
)
DOSSIERS = _build_schema(
    _CASE_KEY,
    _select_fields(
        ENRICHED_QUEUE,
        "day_rank",
        "priority_score",
        "total_amount",
        "primary_reason_text",
    ),
    evidence=ArrayType(_drop_fields(SIGNALS, "subject_entity_id")),
    context=ArrayType(
        _drop_fields(SIGNALS, "subject_entity_id", "reason_code", "drain_ratio")
    ),
    evidence_cut=BooleanType(),
    context_cut=BooleanType(),
)

# Additional rules, profiles and models

NOVELTY_SIGNALS = _build_schema(
    _select_fields(
        SIGNALS, "tx_rowid", "subject_entity_id", "namedest", "step", "type", "amount"
    ),
    known_receivers=LONG,
)
MASTER_QUEUE = _build_schema(
    _CASE_KEY,
    day_rank=LONG,
    rules_fired=ArrayType(TEXT),
    balance_score=MONEY,
    velocity_tx=LONG,
    novel_amount=MONEY,
)
ACCOUNT_DAYS = _build_schema(
    account_id=TEXT,
    day_start_step=LONG,
    sent_count=LONG,
    received_count=LONG,
    out_count=LONG,
    out_amount=MONEY,
    receivers=LONG,
    in_amount=MONEY,
    signal_count=LONG,
    closing_balance=DOUBLE,
)
FLAGGED_ACCOUNT_SKETCHES = _build_schema(
    day_start_step=LONG, signal_count=LONG, accounts=BinaryType()
)
CLASSIFIER = _build_schema(intercept=DOUBLE, weights=MapType(TEXT, DOUBLE))
PEER_GROUP_MODEL = _build_schema(
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)
OUTLIER_MODEL = _build_schema(
    account_days=LONG, mean=ArrayType(DOUBLE), covariance=ArrayType(ArrayType(DOUBLE))
)

# Streaming state and sink tables

FEED_IDS = _select_fields(FEED, "tx_rowid", "arrival_step", "step")
FEED_PAYMENTS = _select_fields(
    FEED, "tx_rowid", "step", "type", "amount", "nameorig", "namedest"
)
FEED_HEALTH = _build_schema(
    arrival_step=LONG,
    deliveries=LONG,
    tx_count=LONG,
    on_time=LONG,
    too_late=LONG,
    too_early=LONG,
    no_step=LONG,
    max_delay=LONG,
)
LIVE_SIGNALS = _build_schema(SIGNALS, arrival_step=LONG)
VELOCITY_COUNTS = _drop_fields(VELOCITY_ALERTS, "end_step")
LIVE_CASES = _build_schema(CASES, last_arrival_step=LONG)
CASE_NOTICES = _build_schema(
    _CASE_KEY,
    opened_step=LONG,
    signal_count=LONG,
    impossible_count=LONG,
    total_amount=MONEY,
    detection_delay=LONG,
)
BURSTS = _build_schema(
    subject_entity_id=TEXT,
    first_step=LONG,
    last_step=LONG,
    out_tx_count=LONG,
    total_amount=MONEY,
    receivers=LONG,
)
PARTIAL_BURSTS = _build_schema(_drop_fields(BURSTS, "receivers"), namedest=TEXT)
CASH_OUTS = _build_schema(
    cash_tx_rowid=LONG,
    subject_entity_id=TEXT,
    cash_step=LONG,
    cash_amount=DOUBLE,
    transfer_tx_rowid=LONG,
    source_account=TEXT,
    transfer_step=LONG,
    transfer_amount=DOUBLE,
    cash_ratio=DOUBLE,
)
PAIRS = _build_schema(subject_entity_id=TEXT, namedest=TEXT)
LIVE_NOVELTY_SIGNALS = _build_schema(
    PAIRS, _select_fields(FEED, "tx_rowid", "arrival_step", "step", "type", "amount")
)
WATCH_MATCHES = _build_schema(
    _select_fields(
        SIGNALS, "tx_rowid", "subject_entity_id", "step", "type", "amount", "namedest"
    ),
    case_day_start_step=LONG,
    case_day_rank=LONG,
    case_total_amount=MONEY,
)
