"""Check load jobs and upload audits against a row-by-row reference implementation."""

from tests.gyms import assert_same_rows
from tests.one_by_one import uploads
from tests.one_by_one.desk import TODAY, DeskSimulator, normalize_text
from tests.runs import Run, parametrize_job_runs
from turnstile import jobs
from turnstile.schema import INPUT_TABLES


def _filter_valid_lines(lines: list[dict]) -> list[dict]:
    return [line for line in lines if line["status"] is None]


def _assert_load_result(run: Run, table: str, lines: list[dict], existing_rows) -> None:
    key = INPUT_TABLES[table].key
    loaded = _filter_valid_lines(lines)
    rejected = [
        line | dict.fromkeys([key, *uploads.FIELD_DEFAULTS[table]])
        for line in lines
        if line["status"]
    ]
    for new_id, line in enumerate(loaded, max(run.gym.by_id(table)) + 1):
        line |= {key: new_id, "status": "LOADED", "notes": None}
    assert loaded and rejected

    assert_same_rows(run.result, loaded + rejected)
    assert_same_rows(run.db.table(table), [*existing_rows, *loaded])
    assert_same_rows(run.db.table("rejected_lines"), rejected)


@parametrize_job_runs(jobs.load_members)
def test_load_members(run):
    desk = DeskSimulator(run.gym)
    lines = uploads.parse_lines(run.gym, "members")

    def get_dedup_keys(member: dict) -> set:
        return {
            ("id", desk.national_id_of(member)),
            ("email", normalize_text(member["email"])),
        }

    seen_keys = set().union(*map(get_dedup_keys, desk.members.values()))
    for line in _filter_valid_lines(lines):
        line["status"] = "DUPLICATE" if get_dedup_keys(line) & seen_keys else None
        seen_keys |= get_dedup_keys(line)
    _assert_load_result(run, "members", lines, run.gym.rows("members"))


@parametrize_job_runs(jobs.load_passes)
def test_load_passes(run):
    desk = DeskSimulator(run.gym)
    lines = uploads.parse_lines(run.gym, "passes")
    for line in _filter_valid_lines(lines):
        if line["end_date"] <= line["start_date"]:
            line["status"] = "INVALID_DATES"
        else:
            line["is_active"] &= line["end_date"] >= TODAY
            desk.close_passes(line["member_id"])
    desk.sweep()
    _assert_load_result(run, "passes", lines, desk.passes.values())


@parametrize_job_runs(jobs.load_class_sessions)
def test_load_class_sessions(run):
    lines = uploads.parse_lines(run.gym, "class_sessions")
    for line in _filter_valid_lines(lines):
        line["status"] = "INVALID_CAPACITY" if line["capacity"] <= 0 else None
    rejected_files = {line["source_file"] for line in lines if line["status"]}
    for line in _filter_valid_lines(lines):
        line["status"] = (
            "FILE_REJECTED" if line["source_file"] in rejected_files else None
        )
    _assert_load_result(run, "class_sessions", lines, run.gym.rows("class_sessions"))


@parametrize_job_runs(jobs.load_visits)
def test_load_visits(run):
    seen_keys = DeskSimulator(run.gym).entries
    lines = uploads.parse_lines(run.gym, "visits")
    for line in _filter_valid_lines(lines):
        dedup_key = ("pass_id", line["pass_id"], line["entered_at"].date())
        if line["pass_id"] is not None and dedup_key in seen_keys:
            line["status"] = "DUPLICATE_DAY"
        seen_keys.add(dedup_key)
    _assert_load_result(run, "visits", lines, run.gym.rows("visits"))


def _make_finding(line: dict, rule: str, column_name: str) -> dict:
    return dict(
        table_name=line["target_table"],
        rule=rule,
        column_names=column_name,
        row_key=line["line_id"],
    )


@parametrize_job_runs(jobs.not_null_violations)
def test_not_null_violations(run):
    expected = [
        _make_finding(line, "NOT_NULL", key)
        for line in run.gym.rows("import_rows")
        if line["target_table"] in uploads.FIELD_DEFAULTS
        if (payload := uploads.parse_payload(line["payload"])) is not None
        for key in uploads.find_missing_keys(line["target_table"], payload)
    ]
    assert_same_rows(run.result, expected)


@parametrize_job_runs(jobs.type_violations)
def test_type_violations(run):
    expected = []
    keys = set().union(*uploads.FIELD_DEFAULTS.values())
    for line in run.gym.rows("import_rows"):
        payload = uploads.parse_payload(line["payload"])
        if payload is None:
            expected.append(_make_finding(line, "MALFORMED", "payload"))
        for key in uploads.find_invalid_keys(keys, payload or {}):
            expected.append(
                _make_finding(line, "WIDTH" if key == "email" else "TYPE", key)
            )
    assert_same_rows(run.result, expected)
