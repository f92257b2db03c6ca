"""Case lookups and drill-downs over the stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from ledgersift import scratch
from ledgersift.functions.text import strip
from ledgersift.operators import investigate
from ledgersift.operators.frames import create_single_row_df
from ledgersift.plans.edits import expand_days_to_windows
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.published import PublishedTables
from ledgersift.sources.warehouse import Warehouse


class TypedCase(NamedTuple):
    """Raw investigator input identifying a case: the account and the first step of the day."""

    subject_text: str
    day_text: str


class Investigation:
    """A drill-down for a single case request or a DataFrame of requests.

    Reads are pruned to the day partitions of the matched cases and the range of requested accounts. A single
    case reads only a few pages of one partition.

    Attributes:
        answers: one row per request, with its status and case header.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        requests: DataFrame | TypedCase,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._snapshot = warehouse.snapshot()
        self._settings = settings
        queue = self._snapshot.read(tables.QUEUE)
        if isinstance(requests, TypedCase):
            queue = queue.filter(
                col("subject_entity_id") == strip(lit(requests.subject_text))
            )
            requests = create_single_row_df(
                warehouse.spark, request_id=1, **requests._asdict()
            )
        self.answers, _, self._asked = scratch.checkpoint(
            investigate.lookup_cases(requests, queue),
            days=collect_set(
                when(col("status") == investigate.FOUND, tables.QUEUE.day())
            ),
            first_account=F.min("subject_entity_id"),
            last_account=F.max("subject_entity_id"),
        )
        self._days = expand_days_to_windows(self._asked["days"], settings.day_steps)

    def evidence(self) -> DataFrame:
        """Return the signals for each matched case, and warn if a case has none."""
        signals = self._asked_accounts(
            self._snapshot.read(tables.SIGNALS, self._days), "subject_entity_id"
        )
        return investigate.get_case_evidence(self.answers, signals, self._settings)

    def context(self) -> DataFrame:
        """Return the largest outgoing transactions for each matched case."""
        transactions = self._asked_accounts(
            self._snapshot.read(tables.TRANSACTIONS, self._days), "nameorig"
        )
        return investigate.case_context(self.answers, transactions, self._settings)

    def account_history(self) -> DataFrame:
        """Return the daily history of every requested account, whether or not it is queued."""
        transactions = self._asked_accounts(
            self._snapshot.read(tables.TRANSACTIONS), "nameorig"
        )
        queue = self._asked_accounts(
            self._snapshot.read(tables.QUEUE), "subject_entity_id"
        )
        return investigate.account_history(
            self.answers, transactions, queue, self._settings
        )

    def _asked_accounts(self, df: DataFrame, account_column: str) -> DataFrame:
        return df.filter(
            col(account_column).between(
                self._asked["first_account"], self._asked["last_account"]
            )
        )


def export_dossiers(
    warehouse: Warehouse,
    target: PublishedTables,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> list[str]:
    """Overwrite the JSON Lines export of queued cases and return its day partition paths."""
    snapshot = warehouse.snapshot()
    days = expand_days_to_windows(snapshot.days(tables.QUEUE), settings.day_steps)
    inputs = [
        snapshot.read(table, days)
        for table in (tables.QUEUE, tables.SIGNALS, tables.TRANSACTIONS)
    ]
    target.publish([(tables.DOSSIERS, investigate.case_dossiers(*inputs, settings))])
    return target.day_folders(tables.DOSSIERS)
