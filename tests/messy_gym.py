"""Small random tables with frequent conflicts: hot keys, ties, nulls, duplicates and invalid values.

All names, national ids, emails and corrupted payloads here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# The date range spans a month boundary and the daylight saving time transition on 9 March.
_FIRST_DAY = date(2025, 2, 25)
_NUM_DAYS = 14

_UNKNOWN_ID = 999_999
_MEMBER_IDS = [1, *range(3, 22), -4, 2**40]
_STATUSES = ["Activa"] * 5 + ["activa", "ACTIVA  ", " Activa", "Cancelada", "", None]
_TIMES = [
    "00:00:00",
    "01:00:00",
    "02:30:00",
    "09:00:00",
    "10:00:00",
    "23:30:00",
    "23:59:59",
]
_BAD_TIMES = ["24:00:00", "9:00", "09:00:00 ", "09:00:00\n", ""]
_BAD_TEXTS = [
    "",
    " ",
    "1.0",
    "+1",
    "1e3",
    "١٢",
    "9" * 19,
    "2147483648",
    "y",
    "7\n",
    "null",
    "x" * 151,
]
_BAD_TEXTS += [
    "2025-02-30",
    "2025-2-3",
    "0000-01-01",
    "2025-03-01T09:00:00",
    1.5,
    [1],
    {"a": 1},
]
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"x"',
    '{"a": 1',
    "{} x",
    "{},{}",
    "{}]",
    "{'a': 1}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables. Only primary key and NOT NULL constraints are guaranteed."""
    return _RandomRowGenerator(seed).tables()


class _RandomRowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        type_names = self.choice(
            [["Diario", "OCHO ", "Libre"], ["ocho", "Libre", "diario"]]
        )
        return {
            "people": [self.person() for _ in range(60)],
            "members": [
                self.member() | {"member_id": member_id} for member_id in _MEMBER_IDS
            ],
            "instructors": [
                {"person_id": person_id} for person_id in (1, 2, _UNKNOWN_ID)
            ],
            "pass_types": [
                {"type_name": name, "price": Decimal("10.25")} for name in type_names
            ],
            "passes": [self.pass_() | {"pass_id": 2 * index} for index in range(90)],
            "class_types": [
                {"class_name": name, "is_active": name != "c"} for name in "abcdefghA"
            ],
            "class_sessions": [self.session() for _ in range(40)],
            "enrollments": [
                self.enrollment() | {"created_at": self.moment()} for _ in range(500)
            ],
            "visits": [
                self.visit(days_back=self.choice([0, 30, 60, 365])) for _ in range(400)
            ],
            "desk_requests": self.delivered(self.desk_requests()),
            "row_changes": self.delivered(self.row_changes()),
            "import_rows": [self.line() for _ in range(400)],
        }

    def mostly(self, default, *alternatives, rate: float = 0.06):
        return self.choice(alternatives) if self.random() < rate else default

    def spoiled(self, row: dict) -> dict:
        return {
            column: self.mostly(value, None, rate=0.02) for column, value in row.items()
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=30) + [rows[0]] * 20
        return self.sample(rows, len(rows))

    def day(self) -> date:
        return _FIRST_DAY + timedelta(self.randrange(_NUM_DAYS))

    def moment(self) -> datetime:
        seconds = self.choice(
            [0, 9000, 9060, 9120, 9120.000001, 9181, 43200, 61200, 86399.5]
        )
        return datetime.fromordinal(self.day().toordinal()) + timedelta(seconds=seconds)

    def member_id(self) -> int:
        return self.mostly(
            self.mostly(self.choice(_MEMBER_IDS), 1, rate=0.35), _UNKNOWN_ID, rate=0.03
        )

    def pass_id(self) -> int:
        return self.mostly(
            self.mostly(2 * self.randrange(90), 2, rate=0.3), self.randrange(200)
        )

    def national_id(self) -> str:
        text = f"a{self.randrange(120):07d}"
        return self.mostly(
            text, text.upper(), f"{text} ", f"{text}9", f" {text}", "", rate=0.3
        )

    def email(self) -> str:
        text = f"ñu{self.randrange(120)}@example.test"
        return self.mostly(
            text, text.upper(), f"{text}  ", "none@example.test", " ", rate=0.3
        )

    def person(self) -> dict:
        last_name = self.choice(["Pérez", " pad ", "", "𠮷" * 101])
        return {
            "national_id": self.national_id(),
            "last_name": last_name,
            "first_name": "Ana",
        }

    def member(self) -> dict:
        birth_dates = [
            None,
            date(2000, 2, 29),
            date(1990, 2, 28),
            date(1990, 3, 1),
            date(2030, 6, 1),
        ]
        return {
            "person_id": self.mostly(self.randint(1, 60), _UNKNOWN_ID),
            "email": self.email(),
            "is_active": self.random() < 0.75,
            "birth_date": self.choice(birth_dates),
            "created_at": self.moment() - timedelta(self.randrange(-60, 500)),
        }

    def pass_(self) -> dict:
        start_date = self.day() - timedelta(self.choice([0, 0, 5, 40, 70]))
        duration_days = self.mostly(
            self.choice([1, 4, 9, 30]), -2, 0, 30_000, rate=0.12
        )
        max_uses = self.choice([None, 1, 1, 1, 2, 3, 8, 8])
        return {
            "member_id": self.member_id(),
            "type_id": self.mostly(self.randint(1, 3), _UNKNOWN_ID),
            "start_date": start_date,
            "end_date": start_date + timedelta(duration_days),
            "max_uses": self.mostly(max_uses, 0, rate=0.02),
            "uses": self.mostly(0, 1, 7, -1, rate=0.15),
            "is_active": self.random() < 0.8,
        }

    def session(self) -> dict:
        return {
            "class_type_id": self.mostly(self.randint(1, 9), _UNKNOWN_ID),
            "session_date": self.mostly(
                _FIRST_DAY + timedelta(self.randrange(5)), date(2025, 3, 9), rate=0.3
            ),
            "start_time": self.mostly(self.choice(_TIMES), *_BAD_TIMES, rate=0.1),
            "end_time": self.mostly(self.choice(_TIMES), *_BAD_TIMES, rate=0.1),
            "capacity": self.choice([-1, 0, 3, 6, 8, 10, 200]),
            "instructor_id": self.choice([None, 1, 1, 1, 2, 3, _UNKNOWN_ID]),
            "is_active": self.random() < 0.85,
        }

    def enrollment(self) -> dict:
        session_id = self.mostly(
            self.mostly(self.randint(1, 40), 1, rate=0.3), _UNKNOWN_ID
        )
        return {
            "member_id": self.member_id(),
            "session_id": session_id,
            "status": self.choice(_STATUSES),
        }

    def visit(self, days_back: int = 0) -> dict:
        return {
            "member_id": self.member_id(),
            "entered_at": self.moment() - timedelta(days_back),
            "pass_id": self.mostly(self.pass_id(), None, rate=0.2),
        }

    def desk_requests(self) -> list[dict]:
        row_factories = {
            "check_in": lambda: {
                "member_id": self.member_id(),
                "entered_at": self.mostly(None, self.moment(), rate=0.5),
            },
            "activate_pass": self.pass_,
            "register": lambda: self.person() | {"email": self.email()},
            "lookup": lambda: {"national_id": self.national_id()},
        }
        kinds = self.choices(list(row_factories), weights=[12, 1.5, 4, 1], k=900)
        return [
            self.spoiled(row_factories[kind]())
            | {"request_id": 3 * index, "kind": kind, "requested_at": self.moment()}
            for index, kind in enumerate(kinds)
        ]

    def row_changes(self) -> list[dict]:
        def make_member(*ids: int) -> dict:
            return self.member() | {
                "member_id": self.choice(ids),
                "is_active": self.random() < 0.6,
            }

        def make_enrollment(*ids: int) -> dict:
            return self.enrollment() | {"enrollment_id": self.choice(ids)}

        row_factories = {
            "member_insert": lambda: make_member(1, *range(22, 40)),
            "member_update": lambda: make_member(
                self.member_id(), self.member_id(), self.randrange(22, 40)
            ),
            "pass_insert": lambda: self.pass_() | {"pass_id": self.randrange(170, 220)},
            "pass_update": lambda: self.pass_() | {"pass_id": self.pass_id()},
            "visit_insert": self.visit,
            "enrollment_insert": lambda: make_enrollment(*range(495, 560)),
            "enrollment_update": lambda: make_enrollment(7, self.randrange(480, 560)),
            "enrollment_delete": lambda: make_enrollment(
                self.randrange(480), self.randrange(480, 560)
            ),
        }
        rows = []
        for statement_id in range(300):
            kind = self.choices(
                list(row_factories), weights=[1, 2, 1.5, 2, 3, 3, 1, 1.5]
            )[0]
            statement = {"statement_id": statement_id, "changed_at": self.moment()}
            for _ in range(self.choice([1, 1, 1, 2, 3, 5])):
                kind = self.mostly(kind, "pass_insert", "pass_update", rate=0.05)
                rows.append(
                    self.spoiled(row_factories[kind]()) | statement | {"kind": kind}
                )
        rows.sort(key=lambda row: row["statement_id"] + self.uniform(0, 12))
        return [row | {"change_id": 2**33 + index} for index, row in enumerate(rows)]

    def uploaded(self, value):
        """Format a value for an import file: usually a string, sometimes padded, raw or corrupted."""
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        text = None if value is None else str(value)
        text = self.mostly(
            text, f" {text} ", value if isinstance(value, int) else text, rate=0.2
        )
        return self.mostly(text, None, None, *_BAD_TEXTS, rate=0.05)

    def line(self) -> dict:
        row_factories = {
            "members": self.member,
            "passes": self.pass_,
            "class_sessions": self.session,
            "visits": self.visit,
        }
        target_table = self.choice(list(row_factories))
        pairs = [('"note"', '"say \\"hi\\""')]
        for column, value in row_factories[target_table]().items():
            key, text = json.dumps(column), json.dumps(self.uploaded(value))
            well_formed = [(key, text)]
            pairs += self.mostly(
                well_formed, [], [(key, "null"), *well_formed], [(key.upper(), text)]
            )
        payload = "{" + ", ".join(f"{key}: {value}" for key, value in pairs) + "}"
        return {
            "source_file": f"upload-{self.randrange(90)}.jsonl",
            "target_table": self.mostly(target_table, "people", rate=0.02),
            "payload": self.mostly(payload, *_BAD_PAYLOADS, rate=0.08),
        }
