"""Test that change feed jobs match applying the feed's statements sequentially."""

from tests.gyms import assert_same_rows, records
from tests.one_by_one import statements
from tests.one_by_one.desk import DeskSimulator
from tests.runs import parametrize_job_runs
from turnstile import jobs
from turnstile.schema import PASSES


@parametrize_job_runs(jobs.merge_pass_changes)
def test_merge_pass_changes(run):
    desk = DeskSimulator(run.gym)
    initial_passes = run.gym.by_id("passes")
    rejected = []
    for rows in statements.group_by_statement(
        run.gym.rows("row_changes", "pass_insert", "pass_update")
    ):
        if reason := statements.apply_pass_statement(desk, rows):
            rejected += [row | {"reason": reason} for row in rows]
    desk.sweep()

    assert_same_rows(run.result, desk.passes.values())
    assert_same_rows(run.db.table("rejected_pass_changes"), rejected)
    after_images = [
        {name: row[name] for name in PASSES.columns} for row in desk.passes.values()
    ]
    changed = [
        image for image in after_images if image != initial_passes.get(image["pass_id"])
    ]
    assert_same_rows(run.db.table("pass_history").select(*PASSES.columns), changed)


@parametrize_job_runs(jobs.merge_member_changes)
def test_merge_member_changes(run):
    desk, rejected = DeskSimulator(run.gym), []
    for row in run.gym.rows("row_changes", "member_insert", "member_update"):
        if reason := statements.get_member_error(row, desk.people):
            rejected.append(row | {"reason": reason})
        else:
            statements.apply_member_change(desk, row)

    assert_same_rows(
        run.result, [{"last_change_id": None} | row for row in desk.members.values()]
    )
    assert_same_rows(run.db.table("rejected_member_changes"), rejected)


@parametrize_job_runs(jobs.insert_visit_statements)
def test_insert_visit_statements(run):
    desk = DeskSimulator(run.gym)
    outcomes = []
    rejected = []
    for rows in statements.group_by_statement(
        run.gym.rows("row_changes", "visit_insert")
    ):
        outcomes.append(statements.insert_visits(desk, rows))
        if (reason := outcomes[-1]["status"]) != "COMMITTED":
            rejected += [row | {"reason": reason} for row in rows]

    assert_same_rows(run.result, outcomes)
    assert_same_rows(run.db.table("visits"), desk.visits.values())
    assert_same_rows(
        run.db.table("rejected_visit_changes").drop("visit_date"), rejected
    )


@parametrize_job_runs(
    jobs.cascade_member_deactivation,
    jobs.consume_pass_uses,
    jobs.expire_passes,
    jobs.expire_passes_at_instant,
    jobs.recompute_pass_status,
)
def test_written_passes_match_result_and_preserve_other_columns(run):
    initial_passes = run.gym.by_id("passes")
    expected = [initial_passes[row["pass_id"]] | row for row in records(run.result)]
    assert_same_rows(run.db.table("passes"), expected)


@parametrize_job_runs(jobs.supersede_passes)
def test_supersede_writes_all_columns_of_new_passes(run):
    passes = run.gym.by_id("passes")
    for row in run.gym.rows("row_changes", "pass_insert"):
        if None not in (row["pass_id"], row["member_id"], row["is_active"]):
            passes[row["pass_id"]] = row
    expected = [passes[row["pass_id"]] | row for row in records(run.result)]
    assert_same_rows(run.db.table("passes"), expected)


@parametrize_job_runs(jobs.nightly_pass_close)
def test_nightly_close_writes_result_to_passes_and_history(run):
    passes = run.gym.by_id("passes")
    closed_passes = {
        row["pass_id"]: passes[row["pass_id"]] | row | {"is_active": False}
        for row in records(run.result)
    }
    assert_same_rows(run.db.table("passes"), (passes | closed_passes).values())
    history_df = run.db.table("pass_history").select(*PASSES.columns, "action")
    assert_same_rows(history_df, closed_passes.values())
