"""Optional stages and models that run on the stored tables, separately from the daily pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift import scratch
from ledgersift.models import (
    HOLDOUT_START_STEP,
    case_rank,
    fraud_score,
    outliers,
    peer_groups,
)
from ledgersift.operators import master, patterns, profiles, sketches
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.plans.full_run import Stage
from ledgersift.plans.stages import Counts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Table, Update, Warehouse

Operator = Callable[[DataFrame, RuleSettings], DataFrame]

MODEL_NAMES = ("fraud", "cases", "outliers", "peers")


def _build_derived_stage(
    name: str, source: Table, operator: Operator, target: Table
) -> Stage:
    def rebuild_target(update: Update, settings: RuleSettings) -> Counts:
        return {
            target.name: update.replace(
                target, operator(update.read(source), settings)
            ).row_count
        }

    return Stage(name, rebuild_target, (source, target), tuple(vars(DEFAULT_SETTINGS)))


EXTRA_STAGES = (
    _build_derived_stage(
        "novelty",
        tables.TRANSACTIONS,
        patterns.counterparty_novelty_signals,
        tables.NOVELTY_SIGNALS,
    ),
    _build_derived_stage(
        "master", tables.TRANSACTIONS, master.master_queue, tables.MASTER_QUEUE
    ),
    _build_derived_stage(
        "profiles",
        tables.TRANSACTIONS,
        profiles.account_day_profile,
        tables.ACCOUNT_DAYS,
    ),
    _build_derived_stage(
        "sketches",
        tables.SIGNALS,
        sketches.flagged_account_sketches,
        tables.FLAGGED_ACCOUNT_SKETCHES,
    ),
)


def train_models(
    warehouse: Warehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
    until: int = HOLDOUT_START_STEP,
) -> dict[str, dict[str, float | None]]:
    """Train and save all four models, and evaluate the supervised ones on the holdout starting at step ``until``."""
    transactions = warehouse.read(tables.TRANSACTIONS)
    case_features = case_rank.build_case_features(transactions, settings)
    fraud_score.train(warehouse, transactions, settings, until)
    case_rank.train(warehouse, case_features, until)
    outliers.train(
        warehouse, profiles.account_day_profile(transactions, settings), until
    )
    peer_groups.train(
        warehouse,
        scratch.checkpoint(
            profiles.compute_account_totals(transactions, settings)
        ).rows,
    )
    return {
        "areas_under_roc": fraud_score.compute_roc_auc(
            fraud_score.score(warehouse, transactions, settings, until)
        ),
        "hit_rates": case_rank.compute_precision_at_k(
            case_rank.rank(warehouse, case_features, until)
        ),
    }


def apply_model(
    warehouse: Warehouse,
    name: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    since: int = HOLDOUT_START_STEP,
) -> DataFrame:
    """Apply a saved model in ``MODEL_NAMES`` to transactions from step ``since`` on. Peer groups use all steps."""
    transactions = warehouse.read(tables.TRANSACTIONS)
    recent_transactions = transactions.filter(col("step") >= since)
    match name:
        case "fraud":
            return fraud_score.score(warehouse, transactions, settings, since)
        case "cases":
            return case_rank.rank(
                warehouse,
                case_rank.build_case_features(recent_transactions, settings),
                since,
            )
        case "outliers":
            cases = balance_cases(
                balance_signals(recent_transactions, settings), settings
            )
            return outliers.score(
                warehouse,
                profiles.account_day_profile(recent_transactions, settings),
                cases,
                since,
            )
        case "peers":
            return peer_groups.assign(
                warehouse, profiles.compute_account_totals(transactions, settings)
            )
    raise ValueError(f"There is no model '{name}'; choose one of {MODEL_NAMES}.")
