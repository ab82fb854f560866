"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from turnstile.analytics.attendance import (
    attendance_by_weekday_hour,
    idle_pass_holders,
    rolling_active_members,
    top_members_monthly,
)
from turnstile.analytics.circles import classmate_circles
from turnstile.analytics.classes import (
    class_fill_rates,
    class_no_shows,
    class_waitlists,
)
from turnstile.analytics.membership import (
    cohort_retention,
    covered_members_daily,
    member_overview,
    membership_spells,
)
from turnstile.analytics.sales import pass_renewals, pass_revenue_rollup
from turnstile.analytics.sketches import (
    approx_distinct_visitors,
    approx_visit_gap_quantiles,
)
from turnstile.audits.constraints import (
    check_violations,
    constraint_summary,
    foreign_key_violations,
    pass_history_violations,
    unique_violations,
)
from turnstile.audits.feeds import (
    duplicate_daily_visits,
    duplicate_national_ids,
    invalid_pass_dates,
    pass_state_at_visit,
)
from turnstile.audits.identities import signup_identity_clusters
from turnstile.audits.passes import (
    overlapping_active_passes,
    pass_usage_mismatches,
    visit_pass_violations,
)
from turnstile.audits.timetable import instructor_double_bookings
from turnstile.audits.uploads import not_null_violations, type_violations
from turnstile.changes.enrollments import enrollment_change_set, release_seats
from turnstile.changes.members import cascade_member_deactivation, merge_member_changes
from turnstile.changes.merges import merge_duplicate_members
from turnstile.changes.passes import (
    consume_pass_uses,
    merge_pass_changes,
    recompute_pass_status,
    supersede_passes,
)
from turnstile.changes.summary import refresh_monthly_attendance
from turnstile.changes.visits import insert_visit_statements
from turnstile.desk.activation import activate_passes
from turnstile.desk.booking import book_classes
from turnstile.desk.check_in import (
    check_in_by_member,
    check_in_by_pass,
    check_in_policy_comparison,
    resolve_pass,
)
from turnstile.desk.registration import register_members
from turnstile.lifecycle.history import pass_history_rows
from turnstile.lifecycle.sweeps import (
    expire_passes,
    expire_passes_at_instant,
    nightly_pass_close,
)
from turnstile.loads.inbox import load_upload_inbox
from turnstile.loads.migration import migrate_database
from turnstile.loads.uploads import (
    load_class_sessions,
    load_members,
    load_passes,
    load_visits,
)
from turnstile.models.forecast import forecast_hourly_visits
from turnstile.models.no_shows import predict_class_no_show
from turnstile.models.recommendations import recommend_classes
from turnstile.models.renewal import predict_pass_renewal
from turnstile.models.segments import segment_members
from turnstile.plans.backlog.replay import replay_full_backlog
from turnstile.plans.front_desk import replay_front_desk
from turnstile.plans.snapshots import (
    backfill_visit_passes,
    publish_snapshot,
    write_clustered,
)
from turnstile.reports.attendance import (
    attendance_current_month,
    attendance_monthly,
    attendance_monthly_via_pass,
    attendance_today,
)
from turnstile.reports.catalog import sql_reports_by_name
from turnstile.reports.classes import (
    classes_available,
    classes_available_all,
    classes_full,
    classes_full_all,
)
from turnstile.reports.members import (
    member_lookup,
    member_lookup_detail,
    members_active,
    members_with_age,
)
from turnstile.reports.passes import (
    passes_current,
    passes_expiring_soon,
    passes_with_remaining_uses,
)
from turnstile.streaming.changes import stream_class_seats, stream_pass_changes
from turnstile.streaming.check_ins import (
    stream_check_in_bursts,
    stream_check_in_by_member,
    stream_check_in_by_pass,
)
from turnstile.streaming.visits import (
    stream_attendance_counts,
    stream_dedupe_visits,
    stream_hourly_entries,
)

JOBS = {
    job.__name__: job
    for job in (
        attendance_today,
        attendance_current_month,
        attendance_monthly,
        attendance_monthly_via_pass,
        sql_reports_by_name,
        classes_full,
        classes_available,
        classes_full_all,
        classes_available_all,
        members_active,
        members_with_age,
        member_lookup,
        member_lookup_detail,
        passes_expiring_soon,
        passes_current,
        passes_with_remaining_uses,
        activate_passes,
        book_classes,
        check_in_by_member,
        check_in_by_pass,
        check_in_policy_comparison,
        resolve_pass,
        register_members,
        pass_history_rows,
        expire_passes,
        expire_passes_at_instant,
        nightly_pass_close,
        release_seats,
        enrollment_change_set,
        merge_member_changes,
        merge_duplicate_members,
        cascade_member_deactivation,
        merge_pass_changes,
        supersede_passes,
        recompute_pass_status,
        consume_pass_uses,
        insert_visit_statements,
        refresh_monthly_attendance,
        load_members,
        load_passes,
        load_class_sessions,
        load_visits,
        load_upload_inbox,
        migrate_database,
        unique_violations,
        foreign_key_violations,
        check_violations,
        constraint_summary,
        pass_history_violations,
        duplicate_national_ids,
        duplicate_daily_visits,
        invalid_pass_dates,
        pass_state_at_visit,
        signup_identity_clusters,
        pass_usage_mismatches,
        overlapping_active_passes,
        visit_pass_violations,
        instructor_double_bookings,
        not_null_violations,
        type_violations,
        attendance_by_weekday_hour,
        rolling_active_members,
        top_members_monthly,
        idle_pass_holders,
        classmate_circles,
        class_fill_rates,
        class_no_shows,
        class_waitlists,
        membership_spells,
        covered_members_daily,
        cohort_retention,
        member_overview,
        pass_renewals,
        pass_revenue_rollup,
        approx_distinct_visitors,
        approx_visit_gap_quantiles,
        forecast_hourly_visits,
        predict_class_no_show,
        recommend_classes,
        predict_pass_renewal,
        segment_members,
        replay_full_backlog,
        replay_front_desk,
        publish_snapshot,
        write_clustered,
        backfill_visit_passes,
        stream_pass_changes,
        stream_class_seats,
        stream_check_in_by_member,
        stream_check_in_by_pass,
        stream_check_in_bursts,
        stream_dedupe_visits,
        stream_attendance_counts,
        stream_hourly_entries,
    )
}
