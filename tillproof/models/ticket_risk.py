"""Predict each ticket's probability of a warehouse quantity mismatch from feed features alone.

The model is a logistic regression on binary features. Tickets with identical features are
aggregated first, so it is fitted on a few thousand weighted rows at most, however long the history.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    min_by,
)

from tillproof.functions.amounts import zero_if_null
from tillproof.functions.columns import alias_columns
from tillproof.functions.dates import SECONDS_PER_HOUR, second_of_day
from tillproof.keys import LINE_ITEM_KEY, TICKET_KEY, TICKET_COLUMNS
from tillproof.operators.completeness import is_late
from tillproof.operators.groups import GroupStrategy, apply_per_group
from tillproof.operators.sides import (
    union_sides,
    candidate_col,
    side_totals,
    sides_match,
)
from tillproof.scope import day_key
from tillproof.sources.scratch import materialize

# Pseudo-count, in tickets, that smooths each feature combination towards the overall mismatch rate.
# This keeps a feature's weight finite even if all tickets that have it share the same label.
_PRIOR_TICKETS = 0.1

# L2 regularization lets the fit succeed when a feature is always false or collinear with another.
_RIDGE = 1e-4

# Weights are rounded so that floating-point noise can't affect the scores.
_WEIGHT_PLACES = 6


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression's intercept and feature weights, in log-odds of a mismatch."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, tickets: DataFrame) -> RiskModel:
        """Fit on ``build_ticket_features`` output; intercept-only unless both classes occur."""
        feature_names = list(_feature_aggregates())
        grouped = tickets.groupBy(*feature_names).agg(
            count("*").alias("tickets"), count_if("is_mismatch").alias("wrong")
        )
        # Sort the small aggregated table to make the fit deterministic.
        grouped = materialize(grouped.orderBy(*feature_names), "ticket-kinds")
        ticket_count, mismatch_count = grouped.agg(
            zero_if_null(F.sum("tickets")), zero_if_null(F.sum("wrong"))
        ).first()
        if mismatch_count in (0, ticket_count):
            return cls(
                log((mismatch_count + 1) / (ticket_count - mismatch_count + 1)), {}
            )

        prior_mismatches = _PRIOR_TICKETS * mismatch_count / ticket_count
        label = (col("wrong") + prior_mismatches) / (col("tickets") + _PRIOR_TICKETS)
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="tickets", regParam=_RIDGE, tol=1e-4
        )
        model = regression.fit(assembler.transform(grouped.withColumn("label", label)))
        weights = (
            round(float(weight), _WEIGHT_PLACES) for weight in model.coefficients
        )
        return cls(
            round(model.intercept, _WEIGHT_PLACES), dict(zip(feature_names, weights))
        )

    def score(self) -> Column:
        """Return the mismatch probability for rows from ``build_ticket_features``."""
        terms = (
            col(feature).cast("int") * weight
            for feature, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_ticket_features(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Build features for each feed ticket. The warehouse is used only for ``is_mismatch``."""
    deduplicated = apply_per_group(lines, TICKET_KEY, _prepare_feature_lines)
    features = {
        name: coalesce(expr, lit(False)) for name, expr in _feature_aggregates().items()
    }
    return (
        union_sides(deduplicated, warehouse)
        .groupBy(*TICKET_KEY)
        .agg(
            *side_totals("qty", "qty"),
            F.max("is_candidate").alias("in_feed"),
            *alias_columns(features),
        )
        .filter("in_feed")
        .select(*TICKET_COLUMNS, (~sides_match("qty")).alias("is_mismatch"), *features)
    )


def score_tickets(
    lines: DataFrame, warehouse: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Train on tickets before ``first_day``, then score those from that day to ``last_day``."""
    feed_lines = lines.filter(col("trans_date") <= last_day)
    warehouse_lines = warehouse.filter(col("date_skey") <= day_key(last_day))
    tickets = materialize(build_ticket_features(feed_lines, warehouse_lines), "traits")
    is_training = col("date_skey") < day_key(first_day)
    model = RiskModel.fit(tickets.filter(is_training))
    return tickets.filter(~is_training).select(
        *TICKET_COLUMNS, "is_mismatch", model.score().alias("risk_score")
    )


def _prepare_feature_lines(lines: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Deduplicate lines, aggregating the feature inputs across each line's duplicates."""
    gathered = groups.gather(lines, TICKET_KEY)
    return gathered.groupBy(*LINE_ITEM_KEY).agg(
        min_by("qty", "sync_id").alias("qty"),
        min_by("has_bad_qty", "sync_id").alias("has_bad_qty"),
        F.min(second_of_day("trans_time")).alias("second_of_day"),
        bool_and(is_late()).alias("is_late"),
        F.min("xref").alias("xref"),
        count("*").alias("copies"),
    )


def _feature_aggregates() -> dict[str, Column]:
    """Return each feature's per-ticket aggregate. All inputs are null on warehouse rows."""
    qty = candidate_col("qty")
    line_count = count("copies")
    hour = F.min("second_of_day") / SECONDS_PER_HOUR
    return {
        "wholly_late": bool_and("is_late"),
        "partly_late": bool_or("is_late"),
        "refund": F.min(qty) < 0,
        "correction": count("xref") > 0,
        "weighed": bool_or(qty != floor(qty)),
        "unreadable": bool_or("has_bad_qty"),
        "nets_to_zero": zero_if_null(F.sum(qty)) == 0,
        "sent_again": F.max("copies") > 1,
        "uncoded": count(candidate_col("detail_item_code")) < line_count,
        "several_lines": line_count >= 4,
        "many_lines": line_count >= 10,
        "small_hours": hour < 6,
        "evening": hour >= 20,
        "closing_time": hour >= 22,
    }
