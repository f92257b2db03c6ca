"""Thresholds, weights and limits for the triage rules."""

from __future__ import annotations

import math
from dataclasses import dataclass

STEPS_PER_DAY = 24

PAYMENT = "PAYMENT"
CASH_OUT = "CASH_OUT"
CASH_IN = "CASH_IN"
TRANSFER = "TRANSFER"
DEBIT = "DEBIT"
KNOWN_TYPES = (PAYMENT, CASH_OUT, CASH_IN, TRANSFER, DEBIT)

_POSITIVE_SETTINGS = (
    "velocity_window",
    "velocity_min_tx",
    "drain_ratio",
    "min_impossible",
    "min_drains",
    "day_steps",
    "top_k",
    "evidence_limit",
    "context_limit",
)


class InvalidSettingError(ValueError):
    """Raised when a rule parameter has an invalid value."""


@dataclass(frozen=True)
class RuleSettings:
    """A complete set of rule parameters. Durations are in steps; a step is one hour.

    Attributes:
        outgoing_types: transaction types that move funds out of an account.
        velocity_window: duration of the velocity rule's tumbling window.
        velocity_min_tx: minimum number of outgoing transactions in one window to raise an alert.
        drain_ratio: minimum amount-to-balance ratio for a transaction to count as a drain.
        min_large_amount: minimum amount that counts as large.
        min_impossible: minimum number of zero-balance signals to open a case, regardless of amount.
        min_drains: minimum number of drain signals to open a case when the total amount is large.
        day_steps: duration of the daily window that a case covers.
        top_k: maximum number of cases queued per day.
        impossible_bonus: score added to a case that has a zero-balance signal.
        signal_weight: score added for each signal in a case.
        evidence_limit: maximum number of signals shown per case.
        context_limit: maximum number of outgoing transactions shown per case.
    """

    outgoing_types: tuple[str, ...] = (TRANSFER, CASH_OUT)
    velocity_window: int = 12
    velocity_min_tx: int = 6
    drain_ratio: float = 0.9
    min_large_amount: float = 200_000.0
    min_impossible: int = 2
    min_drains: int = 2
    day_steps: int = STEPS_PER_DAY
    top_k: int = 200
    impossible_bonus: int = 1_000_000_000
    signal_weight: int = 1_000
    evidence_limit: int = 30
    context_limit: int = 20

    def __post_init__(self) -> None:
        if isinstance(self.outgoing_types, str):
            raise InvalidSettingError(
                "outgoing_types must be a sequence of types, not one string"
            )
        object.__setattr__(self, "outgoing_types", tuple(self.outgoing_types))
        for name in _POSITIVE_SETTINGS:
            if not 0 < getattr(self, name) < math.inf:
                raise InvalidSettingError(
                    f"{name} must be a finite number above 0, got {getattr(self, name)!r}"
                )
        if not math.isfinite(self.min_large_amount):
            raise InvalidSettingError(
                f"min_large_amount must be finite, got {self.min_large_amount!r}"
            )


DEFAULT_SETTINGS = RuleSettings()
