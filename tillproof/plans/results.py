"""Write results for downstream consumers. Each write overwrites its entire scope."""

from pyspark.sql import DataFrame

from tillproof.operators.log_audit import get_latest_run_items, get_latest_runs
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.run_logs import RunLogs
from tillproof.sources.stored import BY_BRAND_DAY, StoredTable


def store_by_day(rows: DataFrame, path: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Overwrite the scope at ``path`` with rows partitioned by day, and read them back."""
    return _write_and_reload(
        rows, StoredTable(rows.sparkSession, path, dict(rows.dtypes), "brand"), scope
    )


def store_tickets(rows: DataFrame, path: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Overwrite the scope with ticket rows partitioned by brand and day, and read them back."""
    table = StoredTable(
        rows.sparkSession, path, dict(rows.dtypes), "ticket_id", BY_BRAND_DAY
    )
    return _write_and_reload(rows, table, scope)


def compact_logs(items: DataFrame, summaries: DataFrame, target: RunLogs) -> None:
    """Write new logs containing only the latest completed run for each day."""
    if target.exist():
        raise FileExistsError(
            f"compacted logs need a new place, but {target.items.path} is in use"
        )
    target.items.append(get_latest_run_items(items, summaries))
    target.summaries.append(get_latest_runs(summaries))


def _write_and_reload(rows: DataFrame, table: StoredTable, scope: Scope) -> DataFrame:
    table.replace_within(scope, rows)
    return scope.select(table.read())
