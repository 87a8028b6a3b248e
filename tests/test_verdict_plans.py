"""Test that replay writes verdicts without intermediate materialization, using synthetic changes."""

from scoopflow.streaming import changes
from tests.support import assert_same_rows
from tests.test_late_changes import VERDICT_COLUMNS, ChangeStreamHarness, change


def test_verdicts_are_computed_compared_and_written_in_one_plan(
    spark, tmp_path, saved_plans
):
    harness = ChangeStreamHarness(spark, tmp_path, changes.record_verdicts)
    # These changes have null order IDs, and their sequence numbers collide with stored order IDs.
    null_order_changes = [change(1, None, "aprobado"), change(2, None, None)]
    expected = harness.send(
        [change(5, 1, "aprobado"), *null_order_changes, *null_order_changes]
    )
    current_verdicts_df = changes.get_current_verdicts(harness.store)[VERDICT_COLUMNS]
    assert_same_rows(current_verdicts_df, expected.stream_change_verdicts())
    (plan,) = [plan for plan in saved_plans if "admin_ok" in plan]
    assert "_revision" in plan
