from tests.rows import warehouse_row, lines, sold, warehouse
from tests.support import to_multiset
from tests.task_sizes import finished_tasks
from tillproof.models.ticket_risk import build_ticket_features
from tillproof.operators.groups import TASK_ROWS_SETTING


def test_build_ticket_features_limits_shuffle_rows_per_task(spark, settings):
    settings(TASK_ROWS_SETTING, 100)
    feed = [sold(n, ticket_id=n // 10, ticket_seq=n % 10) for n in range(1_200)]
    with finished_tasks(spark) as tasks:
        features_df = build_ticket_features(
            lines(spark, *feed, feed[0]), warehouse(spark, warehouse_row(0, qty="10"))
        )
        actual = to_multiset(
            features_df, "ticket_id", "is_mismatch", "sent_again", "many_lines"
        )
    assert actual == to_multiset([(n, n != 0, n == 0, True) for n in range(120)])
    assert 0 < max(task.rows_from_shuffle for task in tasks) < 300
