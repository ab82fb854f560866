"""Row-by-row reference parser for uploads, using Python's built-in JSON and date parsers."""

import json
import re
from datetime import date, datetime, time

from tests.gyms import Gym

_NOW = datetime(2025, 3, 14, 12)
_REQUIRED, _OPTIONAL = object(), None

# Per table, maps each payload key to its default value, _REQUIRED or _OPTIONAL.
FIELD_DEFAULTS = {
    "members": dict(
        person_id=_REQUIRED,
        email=_REQUIRED,
        is_active=True,
        birth_date=_OPTIONAL,
        created_at=_NOW,
    ),
    "passes": dict.fromkeys(
        ["member_id", "type_id", "start_date", "end_date"], _REQUIRED
    )
    | dict(max_uses=_OPTIONAL, uses=0, is_active=True),
    "class_sessions": dict.fromkeys(
        ["class_type_id", "session_date", "capacity"], _REQUIRED
    )
    | dict(
        start_time=_REQUIRED,
        end_time=_REQUIRED,
        instructor_id=_OPTIONAL,
        is_active=True,
    ),
    "visits": dict(member_id=_REQUIRED, entered_at=_NOW, pass_id=_OPTIONAL),
}
_PARENT_TABLES = dict(
    person_id="people", member_id="members", type_id="pass_types", pass_id="passes"
)
_PARENT_TABLES |= dict(class_type_id="class_types", instructor_id="instructors")


def parse_payload(payload: str | None) -> dict | None:
    """Return the payload with non-null values as strings, or None if it is not a JSON object."""
    try:
        entries = json.loads(payload).items()
    except (TypeError, ValueError, AttributeError):
        return None
    return {
        key: (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )
        for key, value in entries
    }


def parse_value(key: str, text: str):
    """Parse ``text`` as a value for column ``key``, or return None if it is invalid."""
    if key == "email":
        return text if len(text) <= 150 else None
    text = text.strip(" ")
    if key == "is_active":
        return {"0": False, "false": False, "1": True, "true": True}.get(text.lower())
    if temporal_type := {"date": date, "time": time, "at": datetime}.get(
        key.rpartition("_")[2]
    ):
        try:
            value = temporal_type.fromisoformat(text)
        except ValueError:
            return None
        if str(value) != text or "." in text:
            return None
        return text if temporal_type is time else value
    bound = 2**63 if key.endswith("_id") else 2**31
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -bound <= int(text) < bound
        else None
    )


def find_missing_keys(table: str, payload: dict) -> list[str]:
    return [
        key
        for key, default in FIELD_DEFAULTS[table].items()
        if default is not _OPTIONAL and payload.get(key, default) in (None, _REQUIRED)
    ]


def find_invalid_keys(keys, payload: dict) -> list[str]:
    return [
        key
        for key in keys
        if payload.get(key) is not None and parse_value(key, payload[key]) is None
    ]


def parse_lines(gym: Gym, table: str) -> list[dict]:
    """Parse the table's uploaded lines, setting a status on those that fail a common check."""
    defaults = FIELD_DEFAULTS[table]
    parents = {
        key: gym.by_id(_PARENT_TABLES[key]) for key in defaults if key in _PARENT_TABLES
    }

    def parse_row(payload: dict | None) -> dict:
        if payload is None:
            return {"status": "MALFORMED"}
        if find_missing_keys(table, payload):
            return {"status": "MISSING_FIELD"}
        if find_invalid_keys(defaults, payload):
            return {"status": "BAD_VALUE"}
        row = defaults | {
            key: parse_value(key, payload[key])
            for key in defaults
            if payload.get(key) is not None
        }
        is_orphan = any(
            row[key] is not None and row[key] not in ids for key, ids in parents.items()
        )
        return row | {"status": "UNKNOWN_PARENT" if is_orphan else None}

    lines = [line for line in gym.rows("import_rows") if line["target_table"] == table]
    return [line | parse_row(parse_payload(line["payload"])) for line in lines]
