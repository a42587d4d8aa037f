"""Airtally: validation, enrichment and audience analytics for TV viewing data, on Spark."""

from airtally.errors import GateFailure, InputError, JobError
from airtally.policy import LEGACY, STANDARD, WAREHOUSE, Policy

__all__ = [
    "LEGACY",
    "STANDARD",
    "WAREHOUSE",
    "GateFailure",
    "InputError",
    "JobError",
    "Policy",
]
