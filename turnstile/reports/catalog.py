"""Register tables, reports and helper functions in the session catalog for ``spark.sql``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from turnstile.clock import SNAPSHOT_TIME
from turnstile.reports import attendance, classes, members, passes
from turnstile.schema import PASS_HISTORY, PEOPLE, STORED_TABLES
from turnstile.sources.database import Database, FolderPath

_REPORTS = (
    classes.classes_available,
    classes.classes_available_all,
    classes.classes_full,
    classes.classes_full_all,
    members.members_active,
    passes.passes_with_remaining_uses,
)
_AS_OF_REPORTS = (
    attendance.attendance_current_month,
    attendance.attendance_today,
    members.members_with_age,
    passes.passes_current,
    passes.passes_expiring_soon,
)

_AGE_SQL = """
    age_years(birth_date DATE) RETURNS INT
    RETURN {today.year} - year(birth_date)
        - int(add_months(birth_date, 12 * ({today.year} - year(birth_date))) > DATE '{today}')
"""

_REMAINING_USES_SQL = (
    "remaining_uses(max_uses INT, uses INT) RETURNS INT RETURN max_uses - uses"
)

_REPORT_MONTH_SQL = """
    report_month(in_year INT, in_month INT) RETURNS DATE
    RETURN CASE
        WHEN in_year IS NULL OR in_month IS NULL THEN raise_error('year and month are required')
        WHEN in_year != {today.year} THEN raise_error('year must be the current one, {today.year}')
        WHEN in_month NOT BETWEEN 1 AND 12 THEN raise_error('month must be from 1 to 12')
        ELSE make_date(in_year, in_month, 1)
    END
"""

_MONTHLY_ATTENDANCE_SQL = """
    {name}(in_year INT, in_month INT) RETURNS TABLE
    RETURN SELECT member_id, last_name || ' ' || first_name AS member_name,
                  zeroifnull(visit_count) AS visit_count, first_visit, last_visit
    FROM members JOIN people USING (person_id)
    LEFT JOIN (
        SELECT {owner}.member_id, count(*) AS visit_count,
               min(entered_at) AS first_visit, max(entered_at) AS last_visit
        FROM {visits}
        WHERE entered_at >= report_month(in_year, in_month)
          AND entered_at < add_months(report_month(in_year, in_month), 1)
        GROUP BY {owner}.member_id
    ) USING (member_id)
    ORDER BY visit_count DESC, member_id
"""

_MEMBER_LOOKUP_SQL = """
    {name}(wanted STRING) RETURNS TABLE
    RETURN SELECT member_id, {columns}
    FROM members JOIN people USING (person_id)
    WHERE lower(rtrim(national_id)) = lower(rtrim(left(wanted, {width})))
"""

CURRENT_PASSES_BY_TYPE_AND_AGE = """
    SELECT type_id, age, pass_type, count(*) AS pass_count, sum(uses_left) AS remaining_uses
    FROM (
        SELECT passes.type_id, valid.pass_type, age_years(members.birth_date) AS age,
               remaining_uses(valid.max_uses, valid.uses) AS uses_left
        FROM passes_current AS valid
        JOIN passes ON passes.pass_id = valid.pass_id
        JOIN members ON members.member_id = valid.member_id
    )
    GROUP BY type_id, age, pass_type
"""


def register_sql(
    spark: SparkSession, data_dir: FolderPath, *, as_of: datetime = SNAPSHOT_TIME
) -> None:
    """Register temporary views and SQL functions, using ``as_of`` as the reference date.

    Tables and reports are registered as views. ``age_years(birth_date)`` and
    ``remaining_uses(max_uses, uses)`` are scalar functions that Spark inlines. Parameterized
    reports are table-valued functions: ``attendance_monthly(year, month)``,
    ``attendance_monthly_via_pass(year, month)``, ``member_lookup(national_id)`` and
    ``member_lookup_detail(national_id)``.
    """
    db = Database(spark, data_dir)
    for table in (*STORED_TABLES, PASS_HISTORY):
        db.table(table.name, or_empty=table.ddl).createOrReplaceTempView(table.name)
    for report in _REPORTS:
        report(spark, data_dir).createOrReplaceTempView(report.__name__)
    for report in _AS_OF_REPORTS:
        report(spark, data_dir, as_of=as_of).createOrReplaceTempView(report.__name__)
    for definition in _function_definitions(as_of.date()):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def sql_reports_by_name(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    query: str = CURRENT_PASSES_BY_TYPE_AND_AGE,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run a SQL query against the views and functions registered by ``register_sql``.

    The default query aggregates current passes by pass type and member age.
    """
    register_sql(spark, data_dir, as_of=as_of)
    return spark.sql(query)


def _function_definitions(today: date) -> list[str]:
    width = PEOPLE.field("national_id").width
    return [
        _AGE_SQL.format(today=today),
        _REMAINING_USES_SQL,
        _REPORT_MONTH_SQL.format(today=today),
        _MONTHLY_ATTENDANCE_SQL.format(
            name="attendance_monthly", visits="visits", owner="visits"
        ),
        _MONTHLY_ATTENDANCE_SQL.format(
            name="attendance_monthly_via_pass",
            visits="visits JOIN passes USING (pass_id)",
            owner="passes",
        ),
        _MEMBER_LOOKUP_SQL.format(
            name="member_lookup",
            columns="national_id, last_name || ' ' || first_name AS member_name, email, "
            "if(is_active, 'Activo', 'Inactivo') AS status",
            width=width,
        ),
        _MEMBER_LOOKUP_SQL.format(
            name="member_lookup_detail",
            columns="last_name, first_name, national_id, is_active, created_at, notes",
            width=width,
        ),
    ]
