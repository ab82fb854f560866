"""Test that publishing is atomic and never modifies existing files."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.gyms import Gym, assert_same_rows, records, values
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.plain_sql import plain_sql
from turnstile.relations import visits_on
from turnstile.schema import STORED_TABLES
from turnstile.sources.database import Database
from turnstile.sources.feeds import check_in_requests
from turnstile.sources.scratch import materialize, scratch_scope, shared_folder
from turnstile.sources.writes import Append, Replace, Upsert


def _files(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def test_failed_publish_preserves_previous_snapshot(spark, messy_gym, out_dir):
    db = Database(spark, messy_gym.folder, out_dir)
    db.publish(Replace("a", spark.range(1)), Replace("b", spark.range(1)))
    failing_df = spark.range(2).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        db.publish(Replace("a", spark.range(2)), Replace("b", failing_df))

    reader = Database(spark, out_dir)
    assert (reader.table("a").count(), reader.table("b").count()) == (1, 1)


def test_publish_from_stale_snapshot_is_rejected(spark, messy_gym, out_dir):
    first_writer, stale_writer = (
        Database(spark, messy_gym.folder, out_dir) for _ in range(2)
    )
    first_writer.publish(Replace("a", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.publish(Replace("a", spark.range(2)))
    assert Database(spark, out_dir).table("a").count() == 1


def test_append_preserves_existing_files(spark, messy_gym, out_dir):
    db = Database(spark, messy_gym.folder, out_dir)
    before_df = db.table("visits")
    db.publish(Append("visits", before_df.withColumn("visit_id", -F.col("visit_id"))))
    assert _files(before_df) < _files(db.table("visits"))
    assert db.table("visits").count() == 2 * before_df.count()


def test_upserts_reuse_base_files_until_compaction(spark, messy_gym, out_dir):
    db = Database(spark, messy_gym.folder, out_dir)
    db.publish(
        Replace("t", spark.range(600, numPartitions=1).withColumn("value", F.lit(0)))
    )
    base_files = _files(db.table("t"))
    base_files_reused = []
    for step in range(1, 7):
        db.publish(
            Upsert(
                "t",
                spark.range(step, step + 2, 1, 1).withColumn("value", F.lit(step)),
                ["id"],
            )
        )
        base_files_reused.append(base_files <= _files(db.table("t")))
    assert base_files_reused[0] and not base_files_reused[-1]
    assert values(db.table("t"), "value") == [0, 1, 2, 3, 4, 5, 6, 6] + [0] * 592


def test_downstream_jobs_and_reports_read_published_changes(spark, make_gym, out_dir):
    check_in_time = datetime(2025, 3, 14, 8)
    purchase = dict(
        type_id=1,
        start_date=check_in_time.date(),
        end_date=check_in_time.date().replace(day=31),
    )
    data_dir = make_gym(
        people=[{}],
        members=[{}],
        pass_types=[dict(type_name="Ocho")],
        desk_requests=[
            dict(kind="activate_pass", member_id=1, **purchase),
            dict(kind="check_in", member_id=1, entered_at=check_in_time),
        ],
    )
    jobs.activate_passes(spark, data_dir, out_dir=out_dir)
    jobs.check_in_by_pass(spark, data_dir, out_dir=out_dir)
    assert values(
        jobs.passes_current(spark, out_dir, as_of=check_in_time), "remaining_uses"
    ) == [7]
    assert jobs.passes_current(spark, data_dir, as_of=check_in_time).count() == 0


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    shared_dir = urlparse(shared_folder(spark)).path
    outer_files = _files(materialize(spark.range(1)))
    with scratch_scope():
        scoped_files = _files(materialize(spark.range(1)))
    assert all(path.is_relative_to(shared_dir) for path in outer_files | scoped_files)
    assert all(path.exists() for path in outer_files)
    assert not any(path.exists() for path in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_publish_snapshot_copies_every_value(spark, messy_gym, out_dir):
    manifest_df = jobs.publish_snapshot(spark, messy_gym.folder, out_dir=out_dir)
    db, expected = Database(spark, out_dir), []
    for table in STORED_TABLES:
        rows = messy_gym.rows(table.name)
        assert_same_rows(db.table(table.name), rows)
        assert all(
            path.is_relative_to(out_dir) for path in _files(db.table(table.name))
        )
        expected += [
            (table.name, c, len(rows), sum(row[c] is None for row in rows))
            for c in table.columns
        ]
    assert sorted(manifest_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("uses", "found"), [(None, "missing"), (pa.array(["1"]), "string")]
)
def test_publish_snapshot_rejects_schema_mismatch(
    spark, make_gym, out_dir, uses, found
):
    data_dir = make_gym(passes=[{}])
    passes = pq.read_table(data_dir / "passes.parquet").drop_columns("uses")
    pq.write_table(
        passes.append_column("uses", uses) if uses else passes,
        data_dir / "passes.parquet",
    )
    with pytest.raises(ValueError, match=f"passes.uses is {found}"):
        jobs.publish_snapshot(spark, data_dir, out_dir=out_dir)
    assert not out_dir.exists()


@parametrize_job_runs(jobs.write_clustered)
def test_write_clustered_sorts_every_file(run):
    reported_stats = run.result
    sort_columns_by_table = {
        "visits": ["member_id", "entered_at"],
        "passes": ["member_id", "start_date", "end_date"],
    }
    for table, sort_columns in sort_columns_by_table.items():
        assert_same_rows(run.db.table(table), run.gym.rows(table))
        for path in _files(run.db.table(table)):
            keys = [
                tuple(row.values())
                for row in pq.read_table(path, columns=sort_columns).to_pylist()
            ]
            assert keys == sorted(keys)

    on_disk_stats = run.gym.sql(f"""
        SELECT 'visits' AS table_name, month AS folder, count(*) AS row_count,
               count(DISTINCT member_id) AS member_count, min(entered_at)::DATE AS first_day,
               max(entered_at)::DATE AS last_day, count(DISTINCT filename) AS file_count
        FROM '{run.db.out_dir}/data/*/visits/*/*.parquet' GROUP BY month
        UNION ALL
        SELECT 'passes', 'all', count(*), count(DISTINCT member_id), min(start_date), max(end_date),
               count(DISTINCT filename)
        FROM '{run.db.out_dir}/data/*/passes/*.parquet'
    """)
    assert_same_rows(reported_stats, on_disk_stats.to_pylist())


def test_summary_refresh_rewrites_only_affected_month_partitions(
    spark, make_gym, out_dir
):
    visits = [dict(entered_at=datetime(2025, month, 1)) for month in (1, 2)]
    late_visit = dict(kind="visit_insert", member_id=1, entered_at=datetime(2025, 2, 9))
    initial_files = _files(
        jobs.refresh_monthly_attendance(spark, make_gym(visits=visits), out_dir=out_dir)
    )
    summary_df = jobs.refresh_monthly_attendance(
        spark, make_gym(row_changes=[late_visit]), out_dir=out_dir
    )
    assert {path.parent.name for path in initial_files & _files(summary_df)} == {
        "month=2025-01"
    }
    assert sorted(values(summary_df, "visit_count", "new_visits")) == [(1, 0), (2, 1)]


def test_summary_does_not_double_count_ingested_feed_visits(spark, make_gym, out_dir):
    visit = dict(kind="visit_insert", member_id=1, entered_at=datetime(2025, 2, 9))
    data_dir = make_gym(members=[{}], row_changes=[visit])
    jobs.insert_visit_statements(spark, data_dir, out_dir=out_dir)
    summary_df = jobs.refresh_monthly_attendance(spark, data_dir, out_dir=out_dir)
    assert values(summary_df, "visit_count") == [1]


def test_incremental_summary_matches_full_recompute_after_other_jobs(
    spark, messy_gym, out_dir, tmp_path
):
    jobs.refresh_monthly_attendance(spark, messy_gym.folder, out_dir=out_dir)
    for job in (
        jobs.check_in_by_member,
        jobs.load_visits,
        jobs.insert_visit_statements,
    ):
        job(spark, messy_gym.folder, out_dir=out_dir)
        summary_df = jobs.refresh_monthly_attendance(
            spark, messy_gym.folder, out_dir=out_dir
        )

        visits = records(Database(spark, out_dir).table("visits"))
        pending_changes = (
            [] if job is jobs.insert_visit_statements else messy_gym.rows("row_changes")
        )
        current_gym = Gym.write(
            tmp_path / job.__name__, visits=visits, row_changes=pending_changes
        )
        assert_same_rows(
            summary_df,
            records(current_gym.sql(plain_sql(jobs.refresh_monthly_attendance))),
        )


def test_check_ins_and_snapshots_preserve_month_partitioning_and_pruning(
    spark, make_gym, out_dir
):
    days = [datetime(2024, 3, 2), datetime(2025, 3, 1)]
    data_dir = make_gym(
        visits=[dict(entered_at=datetime(2024, month, 1)) for month in range(1, 13)],
        passes=[dict(start_date=date(2024, 1, 1))],
        desk_requests=[
            dict(kind="check_in", member_id=1, entered_at=day) for day in days
        ],
    )
    for job in (jobs.write_clustered, jobs.check_in_by_pass, jobs.publish_snapshot):
        job(spark, data_dir, out_dir=out_dir)
        db = Database(spark, out_dir)
        assert all(
            path.parent.name.startswith("month=") for path in _files(db.table("visits"))
        )
    scanned_files = _files(visits_on(db, check_in_requests(db.table("desk_requests"))))
    assert {path.parent.name for path in scanned_files} == {
        "month=2024-03",
        "month=2025-03",
    }


def test_backfill_updates_only_missing_pass_ids(spark, messy_gym, out_dir):
    result_df = jobs.backfill_visit_passes(spark, messy_gym.folder, out_dir=out_dir)
    backfilled_pass_ids = dict(values(result_df, "visit_id", "pass_id"))
    expected = [
        row | {"pass_id": backfilled_pass_ids.get(row["visit_id"], row["pass_id"])}
        for row in messy_gym.rows("visits")
    ]
    assert_same_rows(Database(spark, out_dir).table("visits"), expected)
