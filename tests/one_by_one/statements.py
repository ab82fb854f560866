"""Reference implementation that applies write statements sequentially to a ``DeskSimulator``."""

from collections import Counter, defaultdict

from tests.one_by_one.desk import DeskSimulator

_PASS_COLUMNS = (
    "pass_id",
    "member_id",
    "type_id",
    "start_date",
    "end_date",
    "uses",
    "is_active",
)
_MEMBER_COLUMNS = ("member_id", "person_id", "email", "is_active")


def group_by_statement(rows: list[dict], *keys: str) -> list[list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(row[key] for key in ("statement_id", *keys))].append(row)
    return [grouped[key] for key in sorted(grouped)]


def first(errors) -> str | None:
    return next(filter(None, errors), None)


def get_pass_error(row: dict, desk: DeskSimulator | None = None) -> str | None:
    if any(row[name] is None for name in _PASS_COLUMNS):
        return "MISSING_FIELD"
    if row["end_date"] <= row["start_date"]:
        return (
            "SAME_DAY_RANGE"
            if row["end_date"] == row["start_date"]
            else "INVALID_DATES"
        )
    if desk and row["member_id"] not in desk.members:
        return "UNKNOWN_MEMBER"
    if desk and row["type_id"] not in desk.types:
        return "UNKNOWN_PASS_TYPE"
    return None


def apply_pass_statement(desk: DeskSimulator, rows: list[dict]) -> str | None:
    if error := first(get_pass_error(row, desk) for row in rows):
        return error
    for row in rows:
        desk.put_pass(row)
    inserts = [row for row in rows if row["kind"] == "pass_insert"]
    inserted_ids = {row["pass_id"] for row in inserts}
    for row in inserts:
        desk.close_passes(
            row["member_id"], spare=lambda other: other["pass_id"] in inserted_ids
        )
    return None


def apply_streamed_pass_change(desk: DeskSimulator, row: dict) -> None:
    if get_pass_error(row):
        return
    desk.put_pass(row)
    if row["kind"] == "pass_insert":
        desk.close_passes(
            row["member_id"],
            lambda other: other.get("statement_id") == row["statement_id"],
        )


def get_member_error(row: dict, person_ids) -> str | None:
    if any(row[name] is None for name in _MEMBER_COLUMNS):
        return "MISSING_FIELD"
    return None if row["person_id"] in person_ids else "UNKNOWN_PERSON"


def apply_member_change(desk: DeskSimulator, row: dict) -> None:
    values = {name: row[name] for name in _MEMBER_COLUMNS} | {
        "last_change_id": row["change_id"]
    }
    if row["kind"] == "member_insert":
        defaults = {"created_at": row["changed_at"], "birth_date": None, "notes": None}
        desk.members.setdefault(row["member_id"], values | defaults)
    elif row["member_id"] in desk.members:
        desk.members[row["member_id"]] |= values


def insert_visits(desk: DeskSimulator, rows: list[dict]) -> dict:
    outcome = {"statement_id": rows[0]["statement_id"], "row_count": len(rows)}
    for row in rows:
        unknown_pass = row["pass_id"] is not None and row["pass_id"] not in desk.passes
        if (
            row["entered_at"] is None
            or row["member_id"] not in desk.members
            or unknown_pass
        ):
            return outcome | {
                "status": "INVALID_ROW",
                "first_change_id": row["change_id"],
            }
    pass_day_keys = [
        ("pass_id", row["pass_id"], row["entered_at"].date()) for row in rows
    ]
    key_counts = Counter(pass_day_keys)
    for row, key in zip(rows, pass_day_keys):
        if row["pass_id"] is not None and (key_counts[key] > 1 or key in desk.entries):
            return outcome | {
                "status": "DUPLICATE_DAY",
                "first_change_id": row["change_id"],
            }
    for row in rows:
        desk.put_visit(row | {"visit_id": desk.next_id("visits")})
    return outcome | {"status": "COMMITTED", "first_change_id": None}
