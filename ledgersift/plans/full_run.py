"""The resumable end-to-end pipeline, from a folder of CSV exports to the enriched queue.

Each stage commits independently and records its state in a warehouse note. A later run skips stages whose
inputs, parameters and outputs still match the recorded state, and reruns all others.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from ledgersift.plans import stages
from ledgersift.plans.stages import Counts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.exports import fingerprint_exports
from ledgersift.sources.warehouse import Table, Update, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, with its input and output tables and the settings it depends on."""

    name: str
    work: Callable[[Update, RuleSettings], Counts]
    tables: tuple[Table, ...]
    parameters: tuple[str, ...] = ()
    source: str | None = None

    @property
    def note_name(self) -> str:
        """The key of the warehouse note that records this stage's last run."""
        return f"stage:{self.name}"

    def run(
        self,
        warehouse: Warehouse,
        settings: RuleSettings = DEFAULT_SETTINGS,
        force: bool = False,
    ) -> Counts:
        """Run the stage if it is out of date and return its counts. ``force`` reruns it even if it is up to date."""
        with warehouse.update() as update:
            last_run = update.notes.get(self.note_name)
            if (
                not force
                and last_run
                and last_run["state"] == self._state(update, settings)
            ):
                log.info("%s: up to date, %s", self.name, last_run["counts"])
                return last_run["counts"]
            counts = self.work(update, settings)
            update.notes[self.note_name] = {
                "state": self._state(update, settings),
                "counts": counts,
            }
        return counts

    def _state(self, update: Update, settings: RuleSettings) -> dict[str, object]:
        return {
            "source": self.source,
            "tables": {table.name: update.revision(table) for table in self.tables},
            "parameters": {
                name: json.dumps(getattr(settings, name)) for name in self.parameters
            },
        }


def build_load_stage(
    warehouse: Warehouse, export_folder: str, allow_empty: bool = False
) -> Stage:
    """Build the stage that loads the exports currently in ``export_folder``."""
    return Stage(
        "load",
        lambda update, _: stages.load_exports(update, export_folder, allow_empty),
        (tables.TRANSACTIONS, tables.REJECTED_LINES),
        source=fingerprint_exports(warehouse.spark, export_folder),
    )


RULE_STAGES = (
    Stage(
        "velocity",
        lambda update, settings: stages.store_velocity_alerts(
            update, update.read(tables.TRANSACTIONS), settings
        ),
        (tables.TRANSACTIONS, tables.VELOCITY_ALERTS),
        ("outgoing_types", "velocity_window", "velocity_min_tx"),
    ),
    Stage(
        "signals",
        lambda update, settings: stages.store_signals(
            update, update.read(tables.TRANSACTIONS), settings
        ),
        (tables.TRANSACTIONS, tables.SIGNALS),
        ("outgoing_types", "drain_ratio"),
    ),
    Stage(
        "cases",
        stages.store_cases,
        (tables.SIGNALS, tables.CASES),
        ("day_steps", "min_large_amount", "min_impossible", "min_drains"),
    ),
    Stage(
        "queue",
        stages.store_queue,
        (tables.CASES, tables.QUEUE),
        ("top_k", "impossible_bonus", "signal_weight"),
    ),
    Stage(
        "enrich",
        stages.store_enriched_queue,
        (tables.QUEUE, tables.SIGNALS, tables.ENRICHED_QUEUE),
        ("day_steps",),
    ),
)


def read_last_settings(warehouse: Warehouse) -> RuleSettings:
    """Return the settings used to build the stored tables. Incremental jobs must use the same settings."""
    notes = warehouse.snapshot().notes
    stage_params = [
        notes[stage.note_name]["state"]["parameters"]
        for stage in RULE_STAGES
        if stage.note_name in notes
    ]
    return RuleSettings(
        **{
            name: json.loads(value)
            for params in stage_params
            for name, value in params.items()
        }
    )


def run_rules(
    warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Counts:
    """Run the rule stages to refresh the tables derived from the stored transactions."""
    counts: Counts = {}
    for stage in RULE_STAGES:
        counts |= stage.run(warehouse, settings)
    return counts


def run_from_exports(
    warehouse: Warehouse,
    export_folder: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    allow_empty: bool = False,
) -> Counts:
    """Load the exports, run all rule stages and return the row counts of every stage."""
    return build_load_stage(warehouse, export_folder, allow_empty).run(
        warehouse
    ) | run_rules(warehouse, settings)
