from tests.rows import warehouse_row, lines, sold, warehouse
from tests.support import to_multiset
from tests.task_sizes import finished_tasks
from tillproof.operators.detail_comparison import differing_tickets
from tillproof.operators.groups import TASK_ROWS_SETTING


def test_ticket_aggregation_limits_shuffle_rows_per_task(spark, settings):
    settings(TASK_ROWS_SETTING, 100)
    feed = [sold(n, ticket_id=n // 10, ticket_seq=n % 10) for n in range(1_200)]
    warehouse_df = warehouse(
        spark, *(warehouse_row(0, ticket_seq=n) for n in range(10)), warehouse_row(1)
    )
    with finished_tasks(spark) as tasks:
        mismatches_df = differing_tickets(lines(spark, *feed, feed[0]), warehouse_df)
        actual = to_multiset(
            mismatches_df, "ticket_id", "candidate_qty", "baseline_qty"
        )
    assert actual == to_multiset([(n, 10, int(n == 1)) for n in range(1, 120)])
    assert 0 < max(task.rows_from_shuffle for task in tasks) < 300
