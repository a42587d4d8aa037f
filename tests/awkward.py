"""Generate small random raw tables with a high rate of edge cases.

All data is synthetic, including the deliberately malformed timestamps, CSV and JSON. IDs and times
come from small pools, so ties, duplicates, shared boundaries and heavy overlaps are frequent.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from airtally import schemas
from tests.support import to_arrow_table

# The third is the night DST starts; the last is one 1024-hour wraparound after the first.
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 22),
    datetime(2025, 3, 10, 22),
    datetime(2025, 3, 29, 23),
    datetime(2025, 4, 1, 22),
    datetime(2025, 3, 9, 22) + timedelta(hours=1024),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "n/a",
    "2025-02-30",
    "0000-01-01",
    "2025-03-10 24:00:00",
    "2025-03-10 20:00",
    "2025-03-10 20:00:00Z",
    "2025-03-10 20:00:00\n",
    "2025-3-10",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59",
]
_EDGE_CASE_STRINGS = ["Fjord", "fjord", "Fjord ", " ", 'a,"b"', "back\\slash\\"]
_EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf", "é", "😀"]
_EDGE_CASE_DURATIONS = [
    "40",
    "40",
    "40.9",
    " 8",
    "+16",
    "1",
    "0",
    "-8",
    "1h30",
    "99999999999",
    "",
    None,
]
_PROGRAMS = ["p1", "p1", "p1", "p2", "p3", "p10", "P1", "p～", "p😀"]
_EVENT_TYPES = ["linear"] * 4 + ["catchup", "startover", "Linear"]
_TENANTS = ["swe"] * 8 + ["fin"] * 3 + ["nor", "SWE", "dnk"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, value):
        return self.pick([None, ""]) if self.chance(0.05) else value

    def moment(self) -> datetime:
        offset = timedelta(minutes=5 * self.random.randrange(72))
        return (
            self.pick(_BASE_TIMESTAMPS)
            + offset
            + timedelta(seconds=self.pick([0, 0, 0, 0, 1, -1]))
        )

    def spelled(self, ts: datetime) -> str | None:
        if self.chance(0.06):
            return self.pick(_EDGE_CASE_TIMESTAMPS)
        return self.pick([str(ts)] * 5 + [ts.isoformat(), f" {ts} ", f"{ts}.987"])

    def span(self, durations: list[int]) -> tuple[str | None, str | None]:
        start = self.moment()
        seconds = (
            self.pick([86400 * 3, 86400 * 1100])
            if self.chance(0.01)
            else self.pick(durations)
        )
        return self.spelled(start), self.spelled(start + timedelta(seconds=seconds))

    def load_date(self) -> date:
        return date(2025, 3, 9) + timedelta(
            days=self.pick([0, 1, 2, 6, 7, 21, 22, 28, 29])
        )

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.random.choices(records, k=len(records) // 8)

    def event(self) -> dict:
        start, end = self.span(
            [0, 1, 3, 10, 299, 300, 600, 600, 1799, 1800, 3600, -300]
        )
        return {
            "event_id": self.mostly(f"e{self.random.randrange(900)}"),
            "user_id": self.mostly(
                "u0" if self.chance(0.3) else f"u{self.random.randrange(40)}"
            ),
            "content_id": self.mostly(self.pick([*_PROGRAMS, "unaired"])),
            "tenant": self.mostly(self.pick(_TENANTS)),
            "event_type": self.mostly(self.pick(_EVENT_TYPES)),
            "start_time": start,
            "end_time": end,
            "device_type": self.mostly(
                self.pick(["tv", "tv", self.pick(_EDGE_CASE_STRINGS)])
            ),
            "load_date": self.load_date(),
        }

    def slot(self) -> dict:
        start, end = self.span([0, 1, 300, 300, 600, 601, 900, 1500, 1800, 7200, -300])
        return {
            "schedule_id": self.mostly(f"s{self.random.randrange(150)}"),
            "tenant": self.mostly(self.pick(_TENANTS)),
            "channel_id": self.mostly(self.pick(["c1", "c1", "c2", "c10"])),
            "program_id": self.mostly(self.pick(_PROGRAMS)),
            "broadcast_start": start,
            "broadcast_end": end,
            "load_date": self.load_date(),
        }

    def version(self) -> dict:
        dates = [
            "2025-01-01",
            "2025-03-09",
            "2025-03-10",
            "2025-03-11 08:00:00",
            "2025-03-30",
        ]
        edge_case_dates = ["1899-12-31", "2100-01-01", "2100-01-02", "never", None]
        return {
            "program_id": self.mostly(self.pick([*_PROGRAMS[2:], "q1", "q2"])),
            "title": self.mostly(self.pick(_EDGE_CASE_STRINGS)),
            "genre": self.mostly(self.pick(["Quiz", "quiz", "Nature"])),
            "duration_minutes": self.pick(_EDGE_CASE_DURATIONS),
            "production_year": self.mostly("2024"),
            "valid_from": self.pick(dates * 3 + edge_case_dates),
            "valid_to": self.pick(dates * 2 + edge_case_dates + ["9999-12-31"] * 4),
        }

    def snapshot(self) -> dict:
        day = self.pick([date(2025, 1, 13), date(2025, 3, 7), date(2025, 3, 28)])
        day += timedelta(days=self.random.randrange(5))
        return {
            "program_id": self.mostly(self.pick([*_PROGRAMS, "q1"])),
            "program_title": self.mostly(
                self.pick(_EDGE_CASE_STRINGS) if self.chance(0.15) else "Fjord"
            ),
            "genre": self.mostly("Quiz"),
            "program_duration_minutes": (
                self.pick(_EDGE_CASE_DURATIONS) if self.chance(0.2) else "40"
            ),
            "snapshot_date": (
                self.pick(_EDGE_CASE_TIMESTAMPS) if self.chance(0.05) else str(day)
            ),
            "load_date": day + timedelta(days=self.pick([1, 1, 1, 3, 14, 70])),
        }

    def csv_line(self) -> str:
        event = self.event()
        values = [
            (event[name] or "").replace("\n", "")
            for name in schemas.VIEWING_EVENTS.names
        ]
        fields = [
            '"' + v.replace('"', '""') + '"' if self.chance(0.2) else v for v in values
        ]
        line = ",".join(fields)
        malformed = ["", "  ", f"{line},", f'"{line}', ",".join(fields[:7])]
        malformed += [f'"x"{line}', f'x"{line}']
        return self.pick(malformed) if self.chance(0.2) else line

    def csv_file(self, index: int) -> list[dict]:
        header = ",".join(schemas.VIEWING_EVENTS.names)
        lines = [self.pick([header] * 6 + [header.upper(), f"{header} "])]
        lines += [self.csv_line() for _ in range(self.random.randrange(60))]
        metadata = {
            "file_name": f"f{index}.csv",
            "delivered_at": self.pick(_BASE_TIMESTAMPS),
        }
        records = [
            {**metadata, "line_no": n, "line_text": text}
            for n, text in enumerate(lines, 1)
        ]
        return records[1:] if self.chance(0.1) else records

    def archived(self, index: int) -> dict:
        def maybe_null(value):
            return None if self.chance(0.1) else value

        start = self.moment()
        durations = [0, 0.3, -0.3, 3, 480, -300]
        decimals = [
            Decimal(text)
            for text in ("0", "0.01", "0.05", "0.13", "8", "40", "100", "-5")
        ]
        codes = [
            "MISSING_END_TIME",
            "NEGATIVE_DURATION",
            "INVALID_TENANT",
            "NO_SCHEDULE_MATCH",
        ]
        return {
            "event_id": f"a{index}",
            "tenant": maybe_null(self.pick(_TENANTS)),
            "start_time_ts": maybe_null(start),
            "end_time_ts": maybe_null(start + timedelta(seconds=self.pick(durations))),
            "validation_reason": maybe_null(
                ",".join(self.random.sample([*codes, "invalid_tenant"], 2))
            ),
            "schedule_matched": maybe_null(self.chance(0.5)),
            "program_id": maybe_null("p1"),
            "program_duration_minutes": maybe_null(self.pick(decimals)),
            "valid_from_ts": maybe_null(self.pick([start, *_BASE_TIMESTAMPS])),
            "valid_to_ts": maybe_null(self.pick([start, *_BASE_TIMESTAMPS])),
            "viewing_duration_minutes": maybe_null(self.pick(decimals)),
            "completion_rate": maybe_null(self.pick(decimals)),
        }

    def report(self) -> dict:
        def sample_fields(options: dict[str, list], probability: float) -> dict:
            keys = self.random.sample(list(options), len(options))
            return {
                key: self.pick(options[key]) for key in keys if self.chance(probability)
            }

        minutes = [12.5, "12.5", 3, "1e2", "lots", "NaN", None, True, [1]]
        entry_fields = {
            "program_id": ["p1", "", None, 7],
            "total_viewing_minutes": minutes,
        }
        entry_fields |= {"minutes": minutes, "a_minute": minutes, "Minutes": minutes}
        entries = [
            (
                self.pick([3, "{}", None, []])
                if self.chance(0.1)
                else sample_fields(entry_fields, 0.5)
            )
            for _ in range(self.random.randrange(4))
        ]
        counts = [0, 5, 6, 100, 100, -1, 7.0, "8", None, True]
        fields = dict.fromkeys(
            ["total_events_processed", "valid_events", "invalid_events"], counts
        )
        fields["top_3_programs_by_viewing_duration"] = [entries] * 5 + [None, "[1]", {}]
        return sample_fields(
            {**fields, "Valid_Events": [9], "note": [{"valid_events": 1}]}, 0.7
        )

    def summary_file(self, run_id: int, file_name: str) -> dict:
        first = json.dumps(self.report())
        second = json.dumps(self.report())
        well_formed = [
            first,
            f"{first}\r\n\n{second}\n",
            f" [{first},\n{second}]",
            "",
            " \n",
            "[]",
        ]
        well_formed.append(json.dumps(self.report(), indent=2))
        malformed = [
            first[:-1],
            f"{first} {second}",
            f"{first},{second}",
            f"{first}]",
            f"[{first}, 1]",
        ]
        malformed += ["7", "null", f"[{first}]\n[{second}]", f"{first}\noops"]
        malformed += ["{'valid_events': 1}", "[null]", '["{}"]']
        text = self.pick(malformed if self.chance(0.15) else well_formed)
        return {"run_id": run_id, "file_name": file_name, "file_text": text}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every raw table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    file_names = [
        "part-10.json",
        "part-2.json",
        "part-.json",
        "Part-3.json",
        "_SUCCESS",
    ]
    return {
        "viewing_events": generator.with_copies(
            [generator.event() for _ in range(1200)]
        ),
        "broadcast_schedule": generator.with_copies(
            [generator.slot() for _ in range(400)]
        ),
        "program_metadata": generator.with_copies(
            [generator.version() for _ in range(45)]
        ),
        "program_snapshots": generator.with_copies(
            [generator.snapshot() for _ in range(200)]
        ),
        "event_csv_lines": [
            line for index in range(12) for line in generator.csv_file(index)
        ],
        "archived_events": [generator.archived(index) for index in range(150)],
        "archived_facts": [generator.archived(index) for index in range(20, 300)],
        "summary_files": [
            generator.summary_file(run_id, file_name)
            for run_id in range(250)
            for file_name in generator.random.sample(
                file_names, generator.pick([1, 2, 3])
            )
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write each raw table as Parquet. Tables without records are written empty."""
    for name, schema in schemas.STORED_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write the tables from `generate_edge_case_tables` to `output_dir`."""
    write_tables(output_dir, generate_edge_case_tables(seed))
