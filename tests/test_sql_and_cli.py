"""Test the Spark SQL and command-line interfaces."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.gyms import assert_same_rows, records
from turnstile import cli, jobs
from turnstile.reports.catalog import register_sql
from turnstile.sources.database import Database


def test_sql_views_and_functions_match_job_results(spark, messy_gym):
    data_dir = messy_gym.folder
    as_of = datetime(2025, 3, 1, 8)
    register_sql(spark, data_dir, as_of=as_of)
    lookup_ids_df = spark.sql(
        "SELECT max(national_id) AS national_id FROM members_active WHERE len(national_id) = 8"
    )
    national_id = lookup_ids_df.first()[0]
    expected = {
        "passes_current": jobs.passes_current(spark, data_dir, as_of=as_of),
        "attendance_today": jobs.attendance_today(spark, data_dir, as_of=as_of),
        "classes_full": jobs.classes_full(spark, data_dir),
        "attendance_monthly(2025, 2)": jobs.attendance_monthly(
            spark, data_dir, month=2
        ),
        "attendance_monthly_via_pass(2025, 2)": jobs.attendance_monthly_via_pass(
            spark, data_dir, month=2
        ),
        f"member_lookup('{national_id}')": jobs.member_lookup(
            spark, data_dir, national_ids=lookup_ids_df
        ),
        f"member_lookup_detail('{national_id}')": jobs.member_lookup_detail(
            spark, data_dir, national_ids=lookup_ids_df
        ),
    }
    for name, expected_df in expected.items():
        actual_df = spark.sql(f"SELECT * FROM {name}")
        assert (
            actual_df.dtypes == expected_df.dtypes and not expected_df.isEmpty()
        ), name
        assert_same_rows(actual_df, records(expected_df))

    ages_df = spark.sql(
        "SELECT member_id, age_years(birth_date) AS age FROM members WHERE is_active"
    )
    assert_same_rows(
        ages_df, records(jobs.members_with_age(spark, data_dir, as_of=as_of))
    )
    with pytest.raises(SparkRuntimeException, match="month must be"):
        spark.sql("SELECT * FROM attendance_monthly(2025, 13)").collect()


@pytest.fixture
def turnstile(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_passes_options_and_saves_result(
    spark, turnstile, messy_gym, out_dir, tmp_path
):
    result_path = tmp_path / "result"
    options = ["--out-dir", out_dir, "--as-of", "2200-01-01", "--save-to", result_path]
    turnstile("expire_passes", messy_gym.folder, *options)
    assert pq.read_table(result_path).num_rows == len(messy_gym.rows("passes"))
    assert Database(spark, out_dir).table("passes").filter("is_active").isEmpty()


def test_cli_prints_streaming_job_result(turnstile, messy_gym, out_dir, capsys):
    turnstile(
        "stream_class_seats",
        messy_gym.folder,
        "--out-dir",
        out_dir,
        "--files-per-batch",
        1,
    )
    assert "seats_left" in capsys.readouterr().out


def test_cli_reports_invalid_argument(turnstile, messy_gym):
    options = ["--as-of", "2025-02-28", "--year", 2025, "--month", 13]
    with pytest.raises(SystemExit, match="month must be from 1 to 12"):
        turnstile("attendance_monthly", messy_gym.folder, *options)


def test_cli_defaults_as_of_to_current_time(spark, turnstile, make_gym, out_dir):
    passes = [{"end_date": date.today() + timedelta(days)} for days in (-2, 2)]
    turnstile("expire_passes", make_gym(passes=passes), "--out-dir", out_dir)
    passes_df = Database(spark, out_dir).table("passes").orderBy("pass_id")
    assert [row.is_active for row in passes_df.collect()] == [False, True]


def test_cli_lists_every_job(turnstile, capsys):
    with pytest.raises(SystemExit):
        turnstile("--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.JOBS)
