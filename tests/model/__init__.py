"""Brute-force reference implementations of the plans that process small tables row by row, without Spark."""

from tests.model import files, live, reports, scans, sinks, transfers
from tests.model.common import MODELS, Tables

__all__ = [
    "MODELS",
    "Tables",
    "files",
    "live",
    "reports",
    "scans",
    "sinks",
    "transfers",
]
