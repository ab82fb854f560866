"""Reference backlog replay: merge both feeds by time and apply each event to the current tables."""

from collections import Counter
from collections.abc import Callable

from tests.gyms import Gym
from tests.one_by_one import statements
from tests.one_by_one.desk import DeskSimulator, normalize_text


def get_ordered_events(gym: Gym) -> list[tuple]:
    """Return the events from both feeds as sorted (timestamp, feed, id, kind, rows) tuples."""
    events = [
        (
            request["requested_at"],
            "desk_requests",
            request["request_id"],
            request["kind"],
            [request],
        )
        for request in gym.rows("desk_requests")
    ]
    for rows in statements.group_by_statement(gym.rows("row_changes"), "kind"):
        event_time = min(row["changed_at"] for row in rows)
        events.append(
            (event_time, "row_changes", rows[0]["statement_id"], rows[0]["kind"], rows)
        )
    return sorted(events)


class BacklogSimulator(DeskSimulator):
    def __init__(self, gym: Gym):
        super().__init__(gym)
        self.gym = gym
        self.sessions = gym.by_id("class_sessions")
        self.enrollments = gym.by_id("enrollments")
        for table in ("members", "passes"):
            self.last_id[table] = max(self.last_id[table], 10**15 - 1)

    def run(self) -> list[dict]:
        """Apply all events in order and return their outcomes."""
        outcomes, current_date = [], None
        for *event, rows in get_ordered_events(self.gym):
            outcome = dict(zip(("happened_at", "feed", "event_id", "kind"), event))
            if current_date != (current_date := outcome["happened_at"].date()):
                self.sweep(current_date)
            status = self._handle(outcome["kind"], rows) or "ACCEPTED"
            if "pass" in outcome["kind"]:
                self.sweep(current_date)
            outcomes.append(outcome | {"row_count": len(rows), "status": status})
        return outcomes

    def _handle(self, kind: str, rows: list[dict]) -> str | None:
        match kind:
            case "check_in":
                return self.check_in(rows[0], by_pass=True)["status"]
            case "lookup":
                return self._look_up(rows[0]["national_id"])
            case "register" | "activate_pass":
                return getattr(self, kind)(rows[0])["status"]
            case "visit_insert":
                return statements.insert_visits(self, rows)["status"].replace(
                    "COMMITTED", ""
                )
            case "pass_insert":
                return statements.apply_pass_statement(self, rows)
            case "pass_update":
                return self._update_passes(rows)
            case "member_insert" | "member_update":
                return self._write_members(rows)
            case "enrollment_delete":
                return self._delete_enrollments(rows)
        return self._write_enrollments(rows)

    def _look_up(self, national_id: str | None) -> str | None:
        existing_ids = map(self.national_id_of, self.members.values())
        return (
            None
            if national_id is not None
            and normalize_text(national_id[:8]) in existing_ids
            else "NOT_FOUND"
        )

    def _update_passes(self, rows: list[dict]) -> str | None:
        if error := statements.first(
            statements.get_pass_error(row, self) for row in rows
        ):
            return error
        for row in rows:
            if row["pass_id"] in self.passes:
                has_uses_left = row["max_uses"] is None or row["uses"] < row["max_uses"]
                self.put_pass(row | {"is_active": has_uses_left})
        return None

    def _write_members(self, rows: list[dict]) -> str | None:
        def get_unique_keys(member: dict) -> set:
            national_id = self.national_id_of(member)
            email = normalize_text(member["email"])
            return {("DUPLICATE_NATIONAL_ID", national_id), ("DUPLICATE_EMAIL", email)}

        if error := statements.first(
            statements.get_member_error(row, self.people) for row in rows
        ):
            return error
        existing_ids = {row["member_id"] for row in rows} & self.members.keys()
        previously_active_ids = {
            key for key in existing_ids if self.members[key]["is_active"]
        }
        if conflict := _write(self.members, "member_id", rows, get_unique_keys):
            return conflict
        inactive_ids = {
            key for key in existing_ids if not self.members[key]["is_active"]
        }
        if inactive_ids & previously_active_ids:
            for key in inactive_ids:
                self.close_passes(key)
        return None

    def _write_enrollments(self, rows: list[dict]) -> str | None:
        def get_unique_keys(row: dict) -> set:
            return {("ALREADY_ENROLLED", row["member_id"], row["session_id"])}

        for row in rows:
            if row["enrollment_id"] is None:
                return "MISSING_FIELD"
            if row["member_id"] not in self.members:
                return "UNKNOWN_MEMBER"
            if row["session_id"] not in self.sessions:
                return "UNKNOWN_SESSION"
        session_ids = {row["session_id"] for row in rows}
        return _write(
            self.enrollments,
            "enrollment_id",
            rows,
            get_unique_keys,
            lambda row: row["session_id"] in session_ids,
        )

    def _delete_enrollments(self, rows: list[dict]) -> None:
        existing_ids = {row["enrollment_id"] for row in rows} & self.enrollments.keys()
        for session_id in {
            self.enrollments.pop(key)["session_id"] for key in existing_ids
        }:
            if session_id in self.sessions:
                self.sessions[session_id]["capacity"] += 1


def _write(
    table: dict,
    key_column: str,
    rows: list[dict],
    get_unique_keys: Callable,
    may_conflict: Callable = bool,
) -> str | None:
    """Stage the rows in a copy of the table and commit unless they introduce a duplicate key.

    Return the error code on a conflict, or None on success.
    """
    staged, conflicts = dict(table), []
    for row in rows:
        if row["kind"].endswith("update"):
            if row[key_column] in staged:
                staged[row[key_column]] = staged[row[key_column]] | row
        elif row[key_column] in staged:
            conflicts.append("DUPLICATE_ID")
        else:
            staged[row[key_column]] = row | dict(
                created_at=row["changed_at"], birth_date=None, notes=None
            )
    key_counts = Counter(
        key
        for row in filter(may_conflict, staged.values())
        for key in get_unique_keys(row)
    )
    for row_id in {row[key_column] for row in rows} & staged.keys():
        new_keys = get_unique_keys(staged[row_id]) - (
            get_unique_keys(table[row_id]) if row_id in table else set()
        )
        conflicts += [key[0] for key in new_keys if key_counts[key] > 1]
    if not conflicts:
        table.update(staged)
    return max(conflicts, default=None)
