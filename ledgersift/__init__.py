"""Spark pipeline that builds a ranked daily review queue for financial-crime investigators from a payment log."""

from ledgersift.settings import RuleSettings
from ledgersift.sources.warehouse import Warehouse

__all__ = ["RuleSettings", "Warehouse"]
