"""Write-audit-publish for the sales fact: only days that pass their checks are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillproof.concurrency import run_concurrently
from tillproof.keys import BRAND_DAY_KEY
from tillproof.operators.calendar import get_distinct_brand_days
from tillproof.operators.item_comparison import count_items
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.lines import parse_lines
from tillproof.plans.inputs import resolve_item_copies, load_inputs
from tillproof.plans.sales_fact import (
    CHECKED_SCHEMA,
    FAULT_SCHEMA,
    FactBuilder,
    get_fact_table,
)
from tillproof.plans.validation import (
    compute_validation_totals,
    compare_validation_totals,
    summarize_daily_faults,
)
from tillproof.schemas import AMOUNT, SOLD_LINE_SCHEMA
from tillproof.scope import FULL_SCOPE, Scope
from tillproof.sources.scratch import materialize
from tillproof.sources.stored import StoredTable
from tillproof.sources.tables import Source

PUBLISHED = "published"

# Maps each hold reason to the count column that triggers it, most severe first.
_HOLD_REASON_COLUMNS = {
    "bad_qty": "bad_qty_lines",
    "bad_amount": "bad_amount_lines",
    "mismatch": "diff_item_count",
}
_CHECK_SCHEMA = {
    "brand": "string",
    "date_skey": "int",
    **dict.fromkeys(_HOLD_REASON_COLUMNS.values(), "bigint"),
    "outcome": "string",
}
_FAULTY_LINES_SCHEMA = {
    **SOLD_LINE_SCHEMA,
    **FAULT_SCHEMA,
    "orig_sales_amt": AMOUNT,
    "disc_amt": AMOUNT,
}


class Release:
    """The published ``fact``, ``held_days`` and ``faulty_lines`` tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.fact = get_fact_table(spark, f"{folder}/sales_fact")
        self.held_days = StoredTable(
            spark, f"{folder}/held_days", _CHECK_SCHEMA, "brand"
        )
        self.faulty_lines = StoredTable(
            spark, f"{folder}/faulty_lines", _FAULTY_LINES_SCHEMA, "sync_id"
        )


def publish(source: Source, release: Release, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build the fact in staging, validate it, and publish the brand-days that pass.

    Each run overwrites the release for its scope: a day that passes has its hold cleared, and one
    that now fails is unpublished. Returns each brand-day's fault counts and ``outcome``.

    Lines are staged before lookup and measure columns are added. Validation and publishing both
    derive the fact from those staged lines, so the wide rows are written only once.
    """
    inputs = resolve_item_copies(load_inputs(source, scope))
    builder = FactBuilder(inputs, layout=CHECKED_SCHEMA)
    staged_lines = materialize(
        builder.merged_lines(parse_lines(inputs.pos_lines)), "staged-lines"
    )
    fact = builder.fact_of(staged_lines)
    checks = materialize(
        _run_publish_checks(fact, source.warehouse_totals(scope)), "checks"
    )

    is_publishable = col("outcome") == PUBLISHED
    faulty_lines = fact.filter("has_bad_qty OR has_bad_amount").select(
        *_FAULTY_LINES_SCHEMA
    )

    def publish_valid_days() -> None:
        valid_days = checks.filter(is_publishable).select(*BRAND_DAY_KEY)
        if release.fact.exists():
            release.fact.clear(
                scope.select(get_distinct_brand_days(release.fact.read())).subtract(
                    valid_days
                )
            )
        builder.store_merged(
            join_many_to_one(staged_lines, valid_days, BRAND_DAY_KEY, "left_semi"),
            release.fact,
        )

    run_concurrently(
        source.spark,
        publish_valid_days,
        lambda: release.held_days.replace_within(scope, checks.filter(~is_publishable)),
        lambda: release.faulty_lines.replace_within(scope, faulty_lines),
    )
    return checks


def _run_publish_checks(fact: DataFrame, baseline: DataFrame) -> DataFrame:
    totals = materialize(compute_validation_totals(fact), "totals")
    item_counts = count_items(compare_validation_totals(totals, baseline))
    daily_counts = summarize_daily_faults(totals).join(item_counts, list(BRAND_DAY_KEY))
    hold_reasons = (
        when(col(count_col) > 0, reason)
        for reason, count_col in _HOLD_REASON_COLUMNS.items()
    )
    return daily_counts.withColumn(
        "outcome", coalesce(*hold_reasons, lit(PUBLISHED))
    ).select(*_CHECK_SCHEMA)
