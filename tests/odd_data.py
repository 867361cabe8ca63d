"""A small synthetic dataset of edge cases and dirty data. Malformed values are intentional."""

import json
import random

from callblotter.schemas import CALL_FIELDS
from tests.samples import (
    START,
    DataFolder,
    timestamp_at,
    call,
    make_code,
    make_delivery,
    make_progress_report,
)

_MINUTES_PER_DAY = 24 * 60
# Day offsets from START, chosen to fall on both sides of the jobs' default cutoff timestamps.
_ARCHIVE_DAYS = (-19_000, -95, -64, -63, -34, -33, -32, -31, -1)
_TOPIC_DAYS = (-1, 13, 14, 40, 41)

_TYPES = ["Burglary", "Trespasser"] * 4 + [
    "burglary",
    "Burglery",
    " Burglary\t",
    "Café",
    "Cafe\u0301",
    "😀",
    "～",
]
_EDGE_CASE_TEXTS = [None, None, "", " ", 'a "quoted"\\ note\nover two lines', "null"]
_EDGE_CASE_TIMESTAMPS = [
    "2024-09-16",
    " 2024-09-15 23:59:59 ",
    "2024-09-15T17:00:00.000-07:00",
    "2024-10-12T14:30Z",
    "2024-09-16T14:00:00.123456",
    "2024-02-30T10:00:00.000",
    "2024-09-16T27:00:00.000",
    "09/16/2024 10:00",
    "2024",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b'{"city": "\xe9"}',
    b"ping",
    b"7",
    b'"x"',
    b"null",
    b"[{}]",
    b"{}{}",
]
_CODES = [
    make_code("HAN", "Handled"),
    make_code("HAN", "Dealt with"),
    make_code("ARR", "Arrest"),
    make_code("ARR", "Arrest"),
    make_code("GOA", None),
    make_code(" ADV", "Padded"),
    make_code("", "Blank"),
    make_code(None, "No code"),
]


def write_edge_case_data(folder: DataFolder) -> None:
    rng = random.Random(7)
    archive = [
        _make_edge_case_call(rng, _random_minute(rng, _ARCHIVE_DAYS))
        for _ in range(600)
    ]
    folder.add(
        "service_calls",
        [
            *archive,
            *archive[:40],
            dict.fromkeys(CALL_FIELDS),
            dict.fromkeys(CALL_FIELDS),
        ],
    )
    minutes = sorted(_random_minute(rng, _TOPIC_DAYS) for _ in range(400))
    records = [_make_edge_case_record(rng, minute) for minute in minutes]
    _write_topic_messages(folder, rng, list(zip(records, minutes)))
    _write_deliveries(folder, records)
    _write_progress_reports(folder, rng)


def _random_minute(rng: random.Random, days: tuple[int, ...]) -> int:
    return (
        rng.choice(days) * _MINUTES_PER_DAY
        + rng.choice([0, 780, 1260])
        + 10 * rng.randrange(19)
    )


def _make_edge_case_call(rng: random.Random, minute: int) -> dict:
    row = call(
        rng.choice(_TYPES),
        minute,
        crime_id=rng.choice(["0", str(rng.randrange(900)), str(rng.randrange(900))]),
        offense_date=timestamp_at(
            minute - rng.choice([-1, 0, 0, 1, 9]) * _MINUTES_PER_DAY
        ).isoformat(),
        disposition=rng.choice(["HAN", "HAN", "HAN", "ARR", "GOA", "ADV", "han", "12"]),
        address=rng.choice(["1 Elm St", "2 Oak St", f"{rng.randrange(30)} Ash St"]),
        city=rng.choice(["Eastville", "Westville"]),
        agency_id=rng.choice(["1", "2", "01"]),
        common_location=rng.choice([None] * 12 + ["Station", "Park", "1 Elm St"]),
    )
    for field in CALL_FIELDS:
        if rng.random() < 0.08:
            row[field] = rng.choice(
                _EDGE_CASE_TEXTS + (_EDGE_CASE_TIMESTAMPS if "date" in field else [])
            )
    return row


def _make_edge_case_record(rng: random.Random, minute: int) -> dict:
    entries = [
        entry
        for entry in _make_edge_case_call(rng, minute).items()
        if rng.random() > 0.02
    ]
    rng.shuffle(entries)
    overrides = [
        {"crime_id": 5},
        {"Disposition": "ARR"},
        {"unit": {"crew": [1, 2]}},
        {"state": True},
        {"x": None},
    ]
    return dict(entries) | rng.choice(overrides + [{}] * 15)


def _write_topic_messages(
    folder: DataFolder, rng: random.Random, calls: list[tuple[dict, int]]
) -> None:
    truncated = [
        (json.dumps(record).encode()[:-1], minute) for record, minute in calls[:3]
    ]
    invalid = [(value, calls[0][1]) for value in [*_MALFORMED_PAYLOADS, {}]]
    messages = [
        folder.message(
            value,
            minute + rng.choice([-1, 0, 0, 0.5, 5, 70, 3000]),
            rng.choice([0, 0, 1, 7]),
        )
        for value, minute in calls[10:] + rng.sample(calls, 30) + truncated + invalid
    ]
    rng.shuffle(messages)
    folder.add("call_messages", messages[:200])
    folder.add("call_messages", messages[200:])


def _write_deliveries(folder: DataFolder, records: list[dict]) -> None:
    valid_json = json.dumps(records[:5])
    malformed = [
        None,
        "",
        "<html>",
        valid_json[:-1],
        valid_json + "x",
        json.dumps(records[0]),
        "[{}, 1]",
        "[{}, null]",
        "null",
    ]
    exports = [
        records[:150],
        records[140:390],
        records[:150],
        valid_json,
        f" {valid_json}\n",
        [],
        [{}],
        *malformed,
    ]
    folder.add(
        "call_files",
        [
            make_delivery(file_id, content, -(file_id % 4))
            for file_id, content in enumerate(exports)
        ],
    )
    folder.add("radio_codes", _CODES)
    updated_codes = [
        make_code("HAN", "Settled"),
        {"disposition_code": 12, "note": "x"},
        {"description": "Orphan"},
        *_CODES[2:],
    ]
    versions = [
        (updated_codes, 14),
        (_CODES[:3], 14),
        (json.dumps(_CODES)[:-9], 30),
        (updated_codes, 41),
        (None, 41),
    ]
    folder.add(
        "code_files",
        [
            make_delivery(file_id, content, day * _MINUTES_PER_DAY)
            for file_id, (content, day) in enumerate(versions)
        ],
    )


def _write_progress_reports(folder: DataFolder, rng: random.Random) -> None:
    runs = [
        {
            "run_id": run_id,
            "query_name": rng.choice(["counts"] * 3 + ["join"] * 3 + [None]),
            "param": rng.choice(["maxOffsetsPerTrigger"] * 4 + ["trigger", None]),
            "param_value": rng.choice(["100", "200", " 200", "default", None]),
            "max_offsets_per_trigger": rng.choice([100, 100, 200, 1000, 0, None]),
            "trigger_seconds": rng.choice([1, 1, 1, 2, 0, None]),
            "shuffle_partitions": rng.choice([2, 2, 8, None]),
            "producer_rate": rng.choice([10.0, 0.5, None]),
        }
        for run_id in range(24)
    ]
    folder.add("tuning_runs", runs)
    reports = [
        make_progress_report(
            run_id,
            rng.choice([batch_id] * 20 + [batch_id - 1, str(batch_id), None, 30.5]),
            rng.choice([0, 98, 99, 100, 100, 200, 640, None, "7"]),
            rng.choice([0, 400, 1000, 1001, 1500, 2600, None, "slow"]),
            inputRowsPerSecond=rng.choice([0.0, 50, 99.5, None, "NaN"]),
            processedRowsPerSecond=rng.choice([0.0, 80.5, 81.0, 120, 300.25, None]),
            stateOperators=rng.choice(
                [[], [{"numRowsTotal": batch_id}], [{"numRowsTotal": 3}, {}], None]
            ),
        )
        for run_id in range(1, 26)
        for batch_id in range(27, 42)
    ]
    malformed = [
        {"run_id": 1, "logged_at": START, "report": text}
        for text in (None, "[]", reports[0]["report"][:-1])
    ]
    folder.add(
        "progress_reports",
        [
            *reports,
            *reports[:30],
            {**reports[40], "logged_at": timestamp_at(5)},
            *malformed,
        ],
    )
