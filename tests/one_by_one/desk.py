"""Reference front desk implementation that processes requests sequentially."""

from collections import defaultdict
from datetime import date

from tests.gyms import Gym

TODAY = date(2025, 3, 14)


def normalize_text(text: str) -> str:
    return text.rstrip(" ").lower()


def get_entry_time(call: dict):
    return call["entered_at"] or call["requested_at"]


def by_entry(call: dict):
    return get_entry_time(call), call["request_id"]


def by_call(call: dict):
    return call["requested_at"], call["request_id"]


class DeskSimulator:
    """In-memory tables keyed by id. Each request handler updates them and returns the outcome."""

    def __init__(self, gym: Gym, daily_type: int = 1, caps: dict | None = None):
        self.daily_type = daily_type
        self.caps = caps or {"diario": 1, "ocho": 8}
        self.people = gym.by_id("people")
        self.members = gym.by_id("members")
        self.types = gym.by_id("pass_types")
        self.passes = {}
        self.pass_ids_of = defaultdict(set)
        self.visits, self.entries = {}, set()
        self.last_id = {
            table: max(gym.by_id(table), default=0)
            for table in ("people", "members", "passes", "visits")
        }
        for row in gym.rows("passes"):
            self.put_pass(row)
        for visit in gym.rows("visits"):
            self.put_visit(visit)

    def next_id(self, table: str) -> int:
        self.last_id[table] += 1
        return self.last_id[table]

    def put_pass(self, row: dict) -> None:
        self.passes[row["pass_id"]] = dict(row)
        self.pass_ids_of[row["member_id"]].add(row["pass_id"])

    def passes_of(self, member_id: int) -> list[dict]:
        candidate_passes = (
            self.passes[pass_id] for pass_id in self.pass_ids_of[member_id]
        )
        return [row for row in candidate_passes if row["member_id"] == member_id]

    def close_passes(self, member_id: int, spare=lambda row: False) -> None:
        for row in self.passes_of(member_id):
            row["is_active"] &= spare(row)

    def sweep(self, as_of_date: date = TODAY) -> None:
        for row in self.passes.values():
            row["is_active"] &= row["end_date"] >= as_of_date

    def put_visit(self, visit: dict) -> None:
        self.visits[visit["visit_id"]] = visit
        self.entries |= {
            (key, visit[key], visit["entered_at"].date())
            for key in ("member_id", "pass_id")
        }

    def check_in(self, call: dict, by_pass: bool) -> dict:
        visit_date = get_entry_time(call).date()
        outcome = call | {"entered_at": get_entry_time(call), "visit_date": visit_date}
        outcome |= dict.fromkeys(["pass_id", "uses_after", "visit_id"])
        valid_passes = [
            row
            for row in self.passes_of(call["member_id"])
            if row["is_active"] and row["start_date"] <= visit_date <= row["end_date"]
        ]
        if not valid_passes:
            return outcome | {"status": "NO_VALID_PASS"}
        selected_pass = min(
            valid_passes, key=lambda row: (row["end_date"], row["pass_id"])
        )
        outcome |= {
            "pass_id": selected_pass["pass_id"],
            "uses_after": selected_pass["uses"],
        }
        is_capped = selected_pass["max_uses"] is not None
        is_daily = selected_pass["type_id"] == self.daily_type
        if is_capped and selected_pass["uses"] >= selected_pass["max_uses"]:
            return outcome | {"status": "NO_USES_LEFT"}
        dedup_key = "pass_id" if by_pass else "member_id"
        if (by_pass or is_daily) and (
            dedup_key,
            outcome[dedup_key],
            visit_date,
        ) in self.entries:
            return outcome | {
                "status": "DAILY_PASS_USED" if is_daily else "DUPLICATE_DAY"
            }
        if is_capped:
            selected_pass["uses"] += 1
            selected_pass["is_active"] = (
                selected_pass["uses"] < selected_pass["max_uses"]
            )
        outcome |= {
            "status": "ACCEPTED",
            "uses_after": selected_pass["uses"],
            "visit_id": self.next_id("visits"),
        }
        self.put_visit(outcome)
        return outcome

    def activate_pass(self, call: dict) -> dict:
        rejection = call | dict.fromkeys(["pass_id", "max_uses", "is_active"])
        start_date = call["start_date"]
        end_date = call["end_date"]
        if not self.members.get(call["member_id"], {}).get("is_active"):
            return rejection | {"status": "MEMBER_NOT_ACTIVE"}
        if call["type_id"] not in self.types:
            return rejection | {"status": "UNKNOWN_PASS_TYPE"}
        if None in (start_date, end_date) or start_date > end_date:
            return rejection | {"status": "INVALID_DATES"}
        if start_date == end_date:
            return rejection | {"status": "SAME_DAY_RANGE"}
        self.close_passes(call["member_id"])
        max_uses = self.caps.get(
            normalize_text(self.types[call["type_id"]]["type_name"])
        )
        new_pass = {
            "pass_id": self.next_id("passes"),
            "max_uses": max_uses,
            "uses": 0,
            "is_active": True,
        }
        self.put_pass(call | new_pass | {"status": "ACCEPTED"})
        return self.passes[new_pass["pass_id"]]

    def national_id_of(self, member: dict) -> str | None:
        person = self.people.get(member["person_id"])
        return person and normalize_text(person["national_id"])

    def sign_up_clash(self, registration: dict) -> str | None:
        if normalize_text(registration["national_id"]) in map(
            self.national_id_of, self.members.values()
        ):
            return "DUPLICATE_NATIONAL_ID"
        if normalize_text(registration["email"]) in (
            normalize_text(member["email"]) for member in self.members.values()
        ):
            return "DUPLICATE_EMAIL"
        return None

    def register(self, call: dict) -> dict:
        max_lengths = {
            "national_id": 8,
            "last_name": 100,
            "first_name": 100,
            "email": 150,
        }
        rejection = call | {"member_id": None, "person_id": None}
        if any(call[column] is None for column in max_lengths):
            return rejection | {"status": "MISSING_FIELD"}
        registration = call | {
            column: call[column][:length] for column, length in max_lengths.items()
        }
        if conflict := self.sign_up_clash(registration):
            return rejection | {"status": conflict}
        national_id = normalize_text(registration["national_id"])
        matching_ids = [
            key
            for key, row in self.people.items()
            if normalize_text(row["national_id"]) == national_id
        ]
        registration["person_id"] = (
            min(matching_ids) if matching_ids else self.next_id("people")
        )
        self.people.setdefault(registration["person_id"], registration)
        registration |= {
            "member_id": self.next_id("members"),
            "is_active": True,
            "status": "ACCEPTED",
        }
        registration |= {
            "created_at": call["requested_at"],
            "birth_date": None,
            "notes": None,
        }
        self.members[registration["member_id"]] = registration
        return registration
