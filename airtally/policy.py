"""Business rules for validating events and computing their metrics."""

from dataclasses import dataclass, fields
from typing import Literal, get_args, get_origin

# The countries in which the platform operates.
TENANTS = ("swe", "fin", "nor")

SlotBounds = Literal["closed", "half_open"]
VersionBounds = Literal["through_day", "closed", "half_open"]
VersionFilter = Literal["plausible", "plausible_and_ended", "all"]
TimeComparison = Literal["parsed", "raw"]
RateBasis = Literal["rounded", "exact"]


@dataclass(frozen=True)
class Policy:
    """A consistent set of business rules. Derive variants with `dataclasses.replace`.

    Attributes:
        tenants: The allowed tenants.
        zone: The source time zone for converting raw event and slot times to UTC. None keeps
            them as wall-clock times.
        slot_bounds: Whether an event that starts exactly at a slot's end matches the slot.
        share_match_by_id: Whether one row's schedule match applies to all rows with its event ID.
        require_schedule_match: Whether a linear event without a matching slot is invalid.
        compare: Whether end time validation compares parsed timestamps or raw strings.
        versions: Which program versions events may be joined to.
        version_bounds: Where a version's validity ends: after its last day (`through_day`), or at
            midnight at the start of that day, inclusive (`closed`) or exclusive (`half_open`).
        rate_basis: Whether the completion rate is computed from rounded or exact minutes.
        unknown_rate: The fallback when a completion rate cannot be computed; see `completion_rate`.
    """

    tenants: tuple[str, ...] = TENANTS
    zone: str | None = None
    slot_bounds: SlotBounds = "closed"
    share_match_by_id: bool = False
    require_schedule_match: bool = True
    compare: TimeComparison = "parsed"
    versions: VersionFilter = "plausible"
    version_bounds: VersionBounds = "through_day"
    rate_basis: RateBasis = "rounded"
    unknown_rate: float | None = None

    def __post_init__(self):
        for field in fields(self):
            value = getattr(self, field.name)
            choices = get_args(field.type)
            if get_origin(field.type) is Literal and value not in choices:
                raise ValueError(
                    f"{field.name} must be one of {choices}, not {value!r}"
                )


STANDARD = Policy()

# Reproduces the legacy ingest script, bugs included, to compare a migration with old outputs.
# It drops open-ended versions and treats plays with an unknown completion rate as fully watched.
LEGACY = Policy(
    share_match_by_id=True,
    compare="raw",
    versions="plausible_and_ended",
    version_bounds="closed",
    unknown_rate=100.0,
)

# The rules for the warehouse fact table.
WAREHOUSE = Policy(
    zone="Europe/Vilnius",
    slot_bounds="half_open",
    share_match_by_id=True,
    require_schedule_match=False,
    versions="all",
    version_bounds="half_open",
    rate_basis="exact",
    unknown_rate=100.0,
)

POLICIES = {"standard": STANDARD, "legacy": LEGACY, "warehouse": WAREHOUSE}
