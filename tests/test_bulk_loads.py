"""Test inbox loading, migration and member merging against sequential file and row processing."""

from collections import defaultdict

from tests.gyms import Gym, assert_same_rows, records
from tests.one_by_one import uploads
from tests.one_by_one.desk import DeskSimulator, normalize_text
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.loads import migration
from turnstile.schema import INPUT_TABLES, STORED_TABLES, TIME, Table


def _get_unique_keys(desk: DeskSimulator, table: str, row: dict) -> set:
    if table == "members":
        return {
            ("id", desk.national_id_of(row)),
            ("email", normalize_text(row["email"])),
        }
    if table == "visits" and row["pass_id"] is not None:
        return {(row["pass_id"], row["entered_at"].date())}
    return set()


def _validate_file(
    desk: DeskSimulator, table: str, lines: list[dict], existing_keys: set
) -> set:
    """Set the status of invalid lines in place and return the checked lines' unique keys."""
    file_keys = set()
    for line in (line for line in lines if not line["status"]):
        keys = _get_unique_keys(desk, table, line)
        if keys & existing_keys or keys & file_keys:
            line["status"] = "DUPLICATE" if table == "members" else "DUPLICATE_DAY"
        elif table == "passes" and line["end_date"] <= line["start_date"]:
            line["status"] = "INVALID_DATES"
        elif table == "class_sessions" and line["capacity"] <= 0:
            line["status"] = "INVALID_CAPACITY"
        file_keys |= keys
    return file_keys


@parametrize_job_runs(jobs.load_upload_inbox)
def test_load_upload_inbox(run):
    desk = DeskSimulator(run.gym)
    outcomes = []
    rejected = []
    for table in uploads.FIELD_DEFAULTS:
        rows, lines_by_file = run.gym.by_id(table), defaultdict(list)
        existing_keys = {
            key for row in rows.values() for key in _get_unique_keys(desk, table, row)
        }
        for line in uploads.parse_lines(run.gym, table):
            lines_by_file[line["source_file"]].append(line)
        for lines in lines_by_file.values():
            file_keys, first_id = (
                _validate_file(desk, table, lines, existing_keys),
                max(rows) + 1,
            )
            invalid_lines = [line for line in lines if line["status"]]
            outcome = lines[0] | dict(
                line_count=len(lines), offending_lines=len(invalid_lines)
            )
            if invalid_lines:
                first_error = dict(
                    first_offender=invalid_lines[0]["line_id"],
                    reason=invalid_lines[0]["status"],
                )
                outcomes.append(
                    outcome | first_error | dict(outcome="ROLLED_BACK", first_id=None)
                )
                rejected += [
                    row | {"status": row["status"] or "FILE_REJECTED"} for row in lines
                ]
                continue
            outcome |= dict(outcome="COMMITTED", first_id=first_id)
            outcomes.append(outcome | dict(first_offender=None, reason=None))
            existing_keys |= file_keys
            for new_id, line in enumerate(lines, first_id):
                rows[new_id] = line | {INPUT_TABLES[table].key: new_id, "notes": None}
                if table == "passes":
                    desk.close_passes(
                        line["member_id"], lambda row: row["pass_id"] >= first_id
                    )
                    desk.put_pass(rows[new_id])
        desk.sweep()
        assert_same_rows(
            run.db.table(table), (desk.passes if table == "passes" else rows).values()
        )
    assert {outcome["outcome"] for outcome in outcomes} == {"COMMITTED", "ROLLED_BACK"}
    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("rejected_lines"), rejected)


def _is_invalid_row(table: Table, row: dict) -> bool:
    widths = (
        (row[field.name] or "", field.width) for field in table.fields if field.width
    )
    times = (row[field.name] for field in table.fields if field.type == TIME)
    return (
        any(len(text.rstrip(" ")) > width for text, width in widths)
        or any(uploads.parse_value("start_time", time) != time for time in times)
        or row.get("capacity", 1) <= 0
        or (table.name == "passes" and row["end_date"] <= row["start_date"])
    )


_UNIQUE_KEY_EXTRACTORS = {
    "people": lambda row: {normalize_text(row["national_id"])},
    "members": lambda row: {normalize_text(row["email"]), row["person_id"]},
    "pass_types": lambda row: {normalize_text(row["type_name"])},
    "class_types": lambda row: {normalize_text(row["class_name"])},
    "enrollments": lambda row: {(row["member_id"], row["session_id"])},
    "visits": lambda row: _get_unique_keys(None, "visits", row),
}


def _simulate_migration(gym: Gym) -> tuple[list[dict], dict[str, list[dict]]]:
    outcomes = []
    loaded = defaultdict(list)
    new_ids = defaultdict(dict)
    for table in STORED_TABLES:
        existing_keys = set()
        for row in gym.rows(table.name):
            fk_fields = (
                f for f in table.fields if f.parent and row[f.name] is not None
            )
            parent_ids = {
                field.name: new_ids[field.parent].get(row[field.name], 0)
                for field in fk_fields
            }
            keys = _UNIQUE_KEY_EXTRACTORS.get(table.name, lambda _: set())(row)
            violations = {
                "BAD_VALUE": _is_invalid_row(table, row),
                "UNKNOWN_PARENT": 0 in parent_ids.values(),
                "PARENT_REFUSED": None in parent_ids.values(),
                "DUPLICATE": keys & existing_keys,
            }
            status = next(filter(violations.get, violations), "LOADED")
            remapped = {}
            if status == "LOADED":
                existing_keys |= keys
                remapped = parent_ids | {"id": len(loaded[table.name]) + 1}
                loaded[table.name].append(
                    row | parent_ids | {table.key: remapped["id"]}
                )
            new_ids[table.name][row[table.key]] = remapped.get("id")
            outcome = dict(table_name=table.name, row_key=row[table.key], status=status)
            ids = dict(
                new_id=remapped.get("id"), new_member_id=remapped.get("member_id")
            )
            outcomes.append(outcome | ids)
    return outcomes, loaded


@parametrize_job_runs(jobs.migrate_database)
def test_migrate_database(run):
    outcomes, loaded = _simulate_migration(run.gym)
    assert_same_rows(run.result, outcomes)
    for table in STORED_TABLES:
        assert_same_rows(run.db.table(table.name), loaded[table.name])
    rejected_df = run.db.table("refused_migration_rows").drop("row_values")
    assert_same_rows(
        rejected_df, [row for row in outcomes if row["status"] != "LOADED"]
    )


def test_migration_sorts_each_foreign_key_once(spark, make_gym, monkeypatch):
    original_assign_ids = migration.assign_ids
    sorted_columns = {}

    def spy_assign_ids(rows, name, *args, **kwargs):
        sorted_columns[name] = rows.columns
        return original_assign_ids(rows, name, *args, **kwargs)

    monkeypatch.setattr(migration, "assign_ids", spy_assign_ids)
    # The national ids and emails are synthetic. Member 62's email exceeds the length limit.
    ids = [-(2**63), -65, -64, -1, 0, 62, 63, 64, 127, 2**63 - 1]
    emails = {key: f"{key}@example.test" for key in ids} | {62: "x" * 151}
    folder = make_gym(
        people=[dict(person_id=key, national_id=str(n)) for n, key in enumerate(ids)],
        members=[dict(member_id=key, person_id=key, email=emails[key]) for key in ids],
        visits=[dict(member_id=key) for key in (*ids, 1, 128)],
    )
    outcomes, _ = _simulate_migration(Gym(folder))
    assert_same_rows(jobs.migrate_database(spark, folder), outcomes)
    assert sorted_columns["new_visit_id"] == [
        *INPUT_TABLES["visits"].columns,
        "refusal",
    ]


@parametrize_job_runs(jobs.merge_duplicate_members)
def test_merge_reassigns_rows_without_data_loss(run):
    survivor_ids = {row["member_id"]: row["kept_id"] for row in records(run.result)}
    dropped_ids = {
        row["enrollment_id"] for row in records(run.db.table("dropped_enrollments"))
    }
    for table in ("passes", "visits", "enrollments"):
        rows = [
            row
            for row in run.gym.rows(table)
            if row.get("enrollment_id") not in dropped_ids
        ]
        remapped = [
            row | {"member_id": survivor_ids.get(row["member_id"], row["member_id"])}
            for row in rows
        ]
        assert_same_rows(run.db.table(table), remapped)
    members = [
        row | {"kept_id": survivor_ids[row["member_id"]]}
        for row in run.gym.rows("members")
    ]
    duplicates = [row for row in members if row["kept_id"] != row["member_id"]]
    active_ids = {row["kept_id"] for row in members if row["is_active"]}
    assert_same_rows(run.db.table("merged_members"), duplicates)
    survivors = [
        row | {"is_active": row["kept_id"] in active_ids}
        for row in members
        if row not in duplicates
    ]
    assert_same_rows(run.db.table("members"), survivors)
