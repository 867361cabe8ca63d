"""Naive pure-Python reference implementations of decoding and record linkage, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime

from callblotter.schemas import CALL_FIELDS
from tests.samples import read_stored_rows


def event_time(text: str | None) -> datetime | None:
    """Parse an ISO date or timestamp into a naive UTC datetime, or return None if it is invalid."""
    trimmed = (text or "").strip(" \t\n\v\f\r")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d\S*)?", trimmed):
        return None
    try:
        parsed = datetime.fromisoformat(trimmed)
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def decode_call(value: bytes | None) -> dict:
    """Decode a message payload into call fields. All fields are None if it is not a JSON object."""
    try:
        parsed = json.loads((value or b"").decode())
    except ValueError:
        parsed = None
    record = parsed if isinstance(parsed, dict) else {}
    return {field: _as_text(record.get(field)) for field in CALL_FIELDS}


def parse_file_records(content: str | None) -> list[dict]:
    """Parse a file's records, or return an empty list if it is not a single JSON array of objects."""
    try:
        parsed = json.loads(content or "")
    except ValueError:
        return []
    return (
        parsed
        if isinstance(parsed, list)
        and all(isinstance(record, dict) for record in parsed)
        else []
    )


def read_archive_calls(data_dir: str) -> list[dict]:
    return [
        _with_event_time(row) for row in read_stored_rows(data_dir, "service_calls")
    ]


def read_topic_calls(data_dir: str) -> list[dict]:
    return [
        _with_event_time(row | decode_call(row["msg_value"]))
        for row in read_stored_rows(data_dir, "call_messages")
    ]


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def one_edit_apart(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between the strings is exactly 1."""
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def _as_text(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _with_event_time(row: dict) -> dict:
    return row | {"event_time": event_time(row["call_date_time"])}
