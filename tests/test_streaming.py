"""Streaming output is unaffected by batch boundaries, redelivery, failures and restarts."""

import os
import random
from datetime import date, datetime, timedelta
from operator import itemgetter

import pytest

from tests.gyms import Gym, assert_same_rows, records, values, write_rows
from tests.one_by_one import statements
from tests.one_by_one.desk import DeskSimulator, by_call
from tests.runs import Run, run_concurrently, run_job
from turnstile import jobs
from turnstile.plain_sql import plain_sql
from turnstile.schema import INPUT_TABLES
from turnstile.sources.database import Database
from turnstile.streaming import check_ins
from turnstile.streaming.runner import Pace


class FileStreamSource:
    """A copy of a gym dataset with one table replaced by a streaming source directory."""

    def __init__(self, gym: Gym, name: str, folder):
        tables = {table: gym.rows(table) for table in INPUT_TABLES}
        self.folder = Gym.write(folder, **tables | {name: None}).folder
        self._table = INPUT_TABLES[name]
        self._files = folder / f"{name}.parquet"
        self._files.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._files.iterdir()))
        path = self._files / f"{file_index}.parquet"
        write_rows(path, self._table, rows)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))


# Test case -> (job, source table, sort key that sets the arrival order).
_CASES = {
    "by_member": (jobs.stream_check_in_by_member, "desk_requests", by_call),
    "by_pass": (jobs.stream_check_in_by_pass, "desk_requests", by_call),
    "passes_in_order": (
        jobs.stream_pass_changes,
        "row_changes",
        itemgetter("change_id"),
    ),
    "passes_shuffled": (
        jobs.stream_pass_changes,
        "row_changes",
        itemgetter("changed_at"),
    ),
    "seats_shuffled": (
        jobs.stream_class_seats,
        "row_changes",
        itemgetter("changed_at"),
    ),
    "bursts_shuffled": (
        jobs.stream_check_in_bursts,
        "desk_requests",
        itemgetter("request_id"),
    ),
    "dedupe": (jobs.stream_dedupe_visits, "visits", itemgetter("visit_id")),
    "counts": (jobs.stream_attendance_counts, "visits", itemgetter("visit_id")),
    "hourly": (jobs.stream_hourly_entries, "visits", itemgetter("visit_id")),
}


@pytest.fixture(scope="module")
def interrupted(spark, messy_gym, tmp_path_factory):
    """Stream each case as three files, restarting after two injected failures.

    The first batch fails just after publishing, and the second just before. The last file
    includes duplicate rows for sources that allow redelivery.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    original_publish = Database.publish
    for case, (_, table, sort_key) in _CASES.items():
        rows = sorted(messy_gym.rows(table), key=sort_key)
        size = len(rows) // 3
        duplicates = [] if table == "visits" else rows[: 2 * size : 7]
        source = FileStreamSource(messy_gym, table, base_dir / case)
        for batch in (
            rows[:size],
            rows[size : 2 * size],
            rows[2 * size :] + duplicates,
        ):
            source.deliver(batch)

    def run_case(case: str) -> Run:
        job = _CASES[case][0]
        config = Pace(files_per_batch=1)
        return run_job(
            spark, job, Gym(base_dir / case), base_dir / f"{case}-out", pace=config
        )

    def failing_publish(db, *writes, batches=None):
        if not batches or 0 in batches.values():
            original_publish(db, *writes, batches=batches)
        if batches:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Database, "publish", failing_publish)
        for _ in range(2):
            for attempt in run_concurrently(run_case, _CASES).values():
                assert "power cut" in str(attempt.exception())
    return run_concurrently(run_case, _CASES)


@pytest.mark.parametrize("case", ["by_member", "by_pass"])
def test_check_in_state_persists_across_batches(messy_gym, interrupted, case):
    desk = DeskSimulator(messy_gym)
    run = interrupted[case].result()
    requests = sorted(messy_gym.rows("desk_requests", "check_in"), key=by_call)
    assert_same_rows(
        run.result, [desk.check_in(request, case == "by_pass") for request in requests]
    )
    assert_same_rows(run.db.table("passes"), desk.passes.values())
    assert_same_rows(run.db.table("visits"), desk.visits.values())


@pytest.mark.parametrize("case", ["passes_in_order", "passes_shuffled"])
def test_pass_changes_are_independent_of_arrival_order(messy_gym, interrupted, case):
    desk = DeskSimulator(messy_gym)
    run = interrupted[case].result()
    rows = messy_gym.rows("row_changes", "pass_insert", "pass_update")
    for row in rows:
        statements.apply_streamed_pass_change(desk, row)
    desk.sweep()
    assert_same_rows(run.result, desk.passes.values())

    rejected = [
        row | {"reason": error}
        for row in rows
        if (error := statements.get_pass_error(row))
    ]
    assert_same_rows(run.db.table("rejected_pass_changes"), rejected)
    history = records(run.db.table("pass_history").orderBy("history_id"))
    assert [entry["history_id"] for entry in history] == list(
        range(1, len(history) + 1)
    )
    replayed = messy_gym.by_id("passes") | {
        entry["pass_id"]: entry for entry in history
    }
    assert_same_rows(run.result, replayed.values())


@pytest.mark.parametrize(
    "case", [case for case, (job, *_) in _CASES.items() if plain_sql(job)]
)
def test_stream_result_matches_reference_sql(messy_gym, interrupted, case):
    run = interrupted[case].result()
    assert_same_rows(run.result, records(messy_gym.sql(plain_sql(run.job))))


def test_check_ins_handle_hot_key_with_out_of_order_dates(spark, make_gym, as_if_large):
    start = datetime(2025, 3, 1)
    rng = random.Random(2)
    passes = [
        dict(
            type_id=2,
            max_uses=max_uses,
            start_date=start.date(),
            end_date=date(2025, 3, end_day),
        )
        for max_uses, end_day in [(3, 4), (170, 5), (40, 6), (None, 7)]
    ]
    requests = [
        dict(
            kind="check_in", member_id=1, entered_at=start + timedelta(rng.randrange(8))
        )
        for _ in range(600)
    ]
    gym = Gym(make_gym(passes=passes, desk_requests=requests))
    desk = DeskSimulator(gym)
    expected = [
        desk.check_in(request, by_pass=False) for request in gym.rows("desk_requests")
    ]
    assert_same_rows(jobs.stream_check_in_by_member(spark, gym.folder), expected)


def test_late_request_merges_two_bursts(
    spark, empty_gym, tmp_path, out_dir, monkeypatch
):
    source = FileStreamSource(empty_gym, "desk_requests", tmp_path / "gym")
    start = datetime(2025, 3, 1)

    def ingest_and_get_burst_sizes(*seconds: int) -> list[int]:
        request = dict(kind="check_in", member_id=1)
        source.deliver(
            [
                request | dict(request_id=s, requested_at=start + timedelta(seconds=s))
                for s in seconds
            ]
        )
        alerts = jobs.stream_check_in_bursts(spark, source.folder, out_dir=out_dir)
        return [row.attempts for row in alerts.collect()]

    assert ingest_and_get_burst_sizes(0, 10, 20, 140, 150, 160) == [3, 3]
    assert ingest_and_get_burst_sizes(80) == [7]
    assert ingest_and_get_burst_sizes(220, 9000, 9001) == [8]

    original_merge = check_ins.merge_intervals
    input_row_counts = []

    def merge_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_merge(df, *args, **kwargs)

    monkeypatch.setattr(check_ins, "merge_intervals", merge_spy)
    assert sorted(ingest_and_get_burst_sizes(8940)) == [3, 8]
    assert input_row_counts == [2]


def test_far_future_visit_does_not_drop_other_hourly_entries(
    spark, empty_gym, tmp_path
):
    source = FileStreamSource(empty_gym, "visits", tmp_path / "gym")
    start = datetime(2025, 3, 1, 9)
    for index, days in enumerate([0, 900, 0, -400, 0]):
        source.deliver(
            [dict(visit_id=index, entered_at=start + timedelta(days, minutes=index))]
        )
    result = jobs.stream_hourly_entries(
        spark, source.folder, pace=Pace(files_per_batch=1)
    )
    assert values(result, "visit_count") == [1, 3, 1]


def test_passes_expire_without_change_events(spark, messy_gym, tmp_path, out_dir):
    data_dir = FileStreamSource(messy_gym, "row_changes", tmp_path / "gym").folder
    desk = DeskSimulator(messy_gym)
    desk.sweep()
    assert_same_rows(
        jobs.stream_pass_changes(spark, data_dir, out_dir=out_dir), desk.passes.values()
    )
    assert set(values(Database(spark, out_dir).table("pass_history"), "action")) == {
        "VENCER"
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_check_in_by_member, "desk_requests"),
        (jobs.stream_check_in_bursts, "desk_requests"),
        (jobs.stream_dedupe_visits, "visits"),
        (jobs.stream_attendance_counts, "visits"),
    ],
)
def test_empty_source_directory_returns_no_rows(spark, empty_gym, tmp_path, job, table):
    assert (
        job(
            spark, FileStreamSource(empty_gym, table, tmp_path / "gym").folder
        ).collect()
        == []
    )


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="visits.parquet"):
        jobs.stream_dedupe_visits(spark, tmp_path)
