"""Table definitions: columns, types, defaults, keys and constraints.

Parquet enforces none of these. Readers take their schemas from this module, and loads and audits
derive their validation checks from the same definitions.
"""

from dataclasses import dataclass

# Sentinel for columns that default to the row's insertion timestamp.
NOW = object()

# Logical type for a time of day, stored as an HH:mm:ss string.
TIME = "time"


@dataclass(frozen=True)
class Field:
    """A column definition. ``parent`` is a foreign key's target table; ``check`` is a SQL predicate."""

    name: str
    type: str
    optional: bool = False
    width: int | None = None
    default: object = None
    parent: str | None = None
    check: str | None = None

    @property
    def spark_type(self) -> str:
        return "string" if self.type == TIME else self.type


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key; ``unique`` lists other unique keys.

    If ``month_of`` is set, appended rows are partitioned by the month of that column.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    month_of: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


PEOPLE = Table(
    "people",
    (
        Field("person_id", "bigint"),
        Field("national_id", "string", width=8),
        Field("last_name", "string", width=100),
        Field("first_name", "string", width=100),
    ),
    unique=(("national_id",),),
)

MEMBERS = Table(
    "members",
    (
        Field("member_id", "bigint"),
        Field("person_id", "bigint", parent="people"),
        Field("email", "string", width=150),
        Field("is_active", "boolean", default=True),
        Field("birth_date", "date", optional=True),
        Field("created_at", "timestamp_ntz", default=NOW),
        Field("notes", "string", optional=True),
    ),
    unique=(("email",),),
)

INSTRUCTORS = Table(
    "instructors",
    (
        Field("instructor_id", "bigint"),
        Field("person_id", "bigint", parent="people"),
        Field("specialty", "string", optional=True, width=100),
        Field("is_active", "boolean", default=True),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
)

PASS_TYPES = Table(
    "pass_types",
    (
        Field("type_id", "bigint"),
        Field("type_name", "string", width=100),
        Field("price", "decimal(10,2)", default=0),
    ),
    unique=(("type_name",),),
)

PASSES = Table(
    "passes",
    (
        Field("pass_id", "bigint"),
        Field("member_id", "bigint", parent="members"),
        Field("type_id", "bigint", parent="pass_types"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("max_uses", "int", optional=True),
        Field("uses", "int", default=0),
        Field("is_active", "boolean", default=True),
    ),
)

CLASS_TYPES = Table(
    "class_types",
    (
        Field("class_type_id", "bigint"),
        Field("class_name", "string", width=100),
        Field("description", "string", optional=True, width=200),
        Field("is_active", "boolean", default=True),
    ),
    unique=(("class_name",),),
)

CLASS_SESSIONS = Table(
    "class_sessions",
    (
        Field("session_id", "bigint"),
        Field("class_type_id", "bigint", parent="class_types"),
        Field("session_date", "date"),
        Field("start_time", TIME),
        Field("end_time", TIME),
        Field("capacity", "int", check="capacity > 0"),
        Field("instructor_id", "bigint", optional=True, parent="instructors"),
        Field("is_active", "boolean", default=True),
    ),
)

ENROLLMENTS = Table(
    "enrollments",
    (
        Field("enrollment_id", "bigint"),
        Field("member_id", "bigint", parent="members"),
        Field("session_id", "bigint", parent="class_sessions"),
        Field("created_at", "timestamp_ntz", default=NOW),
        Field("status", "string", optional=True, default="Activa"),
    ),
    unique=(("member_id", "session_id"),),
)

VISITS = Table(
    "visits",
    (
        Field("visit_id", "bigint"),
        Field("member_id", "bigint", parent="members"),
        Field("entered_at", "timestamp_ntz", default=NOW),
        Field("pass_id", "bigint", optional=True, parent="passes"),
    ),
    month_of="entered_at",
)

# change_id is set for entries that originate from the change feed.
PASS_HISTORY = Table(
    "pass_history",
    (
        Field("history_id", "bigint"),
        Field("change_id", "bigint", optional=True),
        Field("pass_id", "bigint", parent="passes"),
        *PASSES.fields[1:],
        Field("action", "string", width=50),
        Field("event_at", "timestamp_ntz", default=NOW),
    ),
)


def _optional_fields(**column_types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, type_, optional=True) for name, type_ in column_types.items()
    )


# One row per front-desk request; kind determines which argument columns apply.
DESK_REQUESTS = Table(
    "desk_requests",
    (
        Field("request_id", "bigint"),
        Field("kind", "string"),
        Field("requested_at", "timestamp_ntz"),
        *_optional_fields(member_id="bigint", entered_at="timestamp_ntz"),
        *_optional_fields(type_id="bigint", start_date="date", end_date="date"),
        *_optional_fields(
            national_id="string",
            last_name="string",
            first_name="string",
            email="string",
        ),
    ),
)

# One change record per row written by a direct DML statement, before validation.
ROW_CHANGES = Table(
    "row_changes",
    (
        Field("change_id", "bigint"),
        Field("statement_id", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("kind", "string"),
        *_optional_fields(
            member_id="bigint", person_id="bigint", email="string", is_active="boolean"
        ),
        *_optional_fields(
            pass_id="bigint", type_id="bigint", start_date="date", end_date="date"
        ),
        *_optional_fields(max_uses="int", uses="int"),
        *_optional_fields(visit_id="bigint", entered_at="timestamp_ntz"),
        *_optional_fields(enrollment_id="bigint", session_id="bigint", status="string"),
    ),
)

# One row per line of an uploaded file; a valid payload is a JSON object.
IMPORT_ROWS = Table(
    "import_rows",
    (
        Field("line_id", "bigint"),
        Field("source_file", "string"),
        Field("target_table", "string"),
        Field("payload", "string", optional=True),
    ),
)

STORED_TABLES = (
    PEOPLE,
    MEMBERS,
    INSTRUCTORS,
    PASS_TYPES,
    PASSES,
    CLASS_TYPES,
    CLASS_SESSIONS,
    ENROLLMENTS,
    VISITS,
)
FEEDS = (DESK_REQUESTS, ROW_CHANGES, IMPORT_ROWS)
INPUT_TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS)}
