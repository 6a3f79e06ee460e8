"""Expressions for comparing the candidate (the new fact table) with the baseline (the warehouse)."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat_ws, equal_null, when

from tillproof.functions.amounts import zero_if_null
from tillproof.functions.columns import ColumnOrName, as_column
from tillproof.schemas import TOTAL


def signed_diff(candidate: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return candidate minus baseline, treating nulls as 0."""
    return (zero_if_null(candidate) - zero_if_null(baseline)).cast(TOTAL)


def verdict(is_match: Column) -> Column:
    """Return 'match' if the condition is true, or 'mismatch' if it is false or null."""
    return when(is_match, "match").otherwise("mismatch")


def match_status(difference: ColumnOrName) -> Column:
    """Return 'match' for exactly 0 and 'mismatch' for anything else, including null."""
    return verdict(as_column(difference) == 0)


def presence(in_candidate: Column, in_baseline: Column) -> Column:
    """Label a row present on at least one side as 'both', 'candidate_only' or 'baseline_only'."""
    return (
        when(in_candidate & in_baseline, "both")
        .when(in_candidate, "candidate_only")
        .otherwise("baseline_only")
    )


def guarded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole`` if ``whole`` is positive, otherwise 0. May exceed 100."""
    whole = as_column(whole)
    return when(whole > 0, as_column(part) * 100.0 / whole).otherwise(0.0)


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Like ``guarded_percent``, but use decimal arithmetic and round half to even to two places."""
    part, whole = (as_column(count).cast("decimal(19,0)") for count in (part, whole))
    return (
        when(whole > 0, bround(part * 100 / whole, 2))
        .otherwise(0)
        .cast("decimal(18,2)")
    )


def changed_columns(
    names: Iterable[str], left_prefix: str, right_prefix: str
) -> Column:
    """Return the comma-separated names whose prefixed columns differ, using null-safe equality."""
    changes = (
        when(~equal_null(left_prefix + name, right_prefix + name), name)
        for name in names
    )
    return concat_ws(",", *changes)
