"""Day part and hour range lookups by second of day.

A band covers ``start_sec <= t < end_sec``. If ``start_sec > end_sec``, it wraps around midnight and
covers both ends of the same day. Bands may overlap or leave gaps. They are binned by hour, so each
line finds its candidate bands through an equi-join with no fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillproof.functions.amounts import zero_if_null
from tillproof.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    second_of_day,
    weekday_no,
)
from tillproof.operators.joins import join_many_to_one
from tillproof.operators.rows import union_all

# Hour ranges apply to every day; the coverage report lists them under this sentinel weekday.
_EVERY_DAY = 0

_BOUND_COLUMNS = ("weekday_no", "start_sec", "end_sec")


def with_day_part(lines: DataFrame, day_parts: DataFrame) -> DataFrame:
    """Add ``weekday_no``, ``second_of_day`` and the latest matching day part, if any."""
    lines_with_time = lines.withColumns(
        {
            "weekday_no": weekday_no("trans_date"),
            "second_of_day": second_of_day("trans_time"),
        }
    )
    value_cols = ("day_part_skey", "day_part_no", "day_part_desc")
    return _with_latest_band(
        lines_with_time, day_parts, ["weekday_no"], value_cols
    ).drop("day_part_skey")


def with_hour_range(lines: DataFrame, hour_ranges: DataFrame) -> DataFrame:
    """Add the ``hour_range_skey`` of the latest hour range that covers the line's time, if any."""
    if "second_of_day" not in lines.columns:
        lines = lines.withColumn("second_of_day", second_of_day("trans_time"))
    return _with_latest_band(lines, hour_ranges, [], ["hour_range_skey"])


def check_band_coverage(
    lines: DataFrame, day_parts: DataFrame, hour_ranges: DataFrame
) -> DataFrame:
    """Report the gaps and overlaps in both lookups, each with the number of affected lines."""
    bands = union_all(
        [
            day_parts.filter(col("weekday_no").between(1, 7)).select(*_BOUND_COLUMNS),
            hour_ranges.withColumn("weekday_no", lit(_EVERY_DAY)).select(
                *_BOUND_COLUMNS
            ),
        ]
    )
    # Add a synthetic full-day band per weekday so that gaps also produce intervals.
    full_day_bands = lines.sparkSession.range(_EVERY_DAY, 8, numPartitions=1).select(
        col("id").cast("int").alias("weekday_no"),
        lit(0).alias("start_sec"),
        lit(SECONDS_PER_DAY).alias("end_sec"),
    )
    coverage_issues = (
        _split_into_intervals(union_all([bands, full_day_bands]))
        .withColumn("band_count", col("band_count") - 1)
        .filter(col("band_count") != 1)
    )
    counts_by_second = (
        lines.groupBy(
            weekday_no("trans_date").alias("weekday_no"),
            second_of_day("trans_time").alias("second_of_day"),
        )
        .agg(count("*").alias("line_count"))
        .withColumn("weekday_no", explode(array("weekday_no", lit(_EVERY_DAY))))
        .withColumn("hour", _hour_of("second_of_day"))
    )
    affected_counts = counts_by_second.join(
        coverage_issues, ["weekday_no", "hour"]
    ).filter("start_sec <= second_of_day AND second_of_day < end_sec")
    interval_counts = (
        union_all([coverage_issues, affected_counts])
        .groupBy(*_BOUND_COLUMNS, "band_count")
        .agg(zero_if_null(F.sum("line_count")).alias("line_count"))
    )
    table_name = when(col("weekday_no") == _EVERY_DAY, "hour_ranges").otherwise(
        "day_parts"
    )
    return _merge_adjacent_intervals(interval_counts).select(
        table_name.alias("table_name"), *_BOUND_COLUMNS, "band_count", "line_count"
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals that have the same ``band_count``."""
    window = Window.partitionBy("weekday_no", "band_count").orderBy("start_sec")
    # Gaps and islands: the cumulative gap is constant across contiguous intervals.
    cumulative_gap = col("end_sec") - F.sum(col("end_sec") - col("start_sec")).over(
        window
    )
    return (
        intervals.withColumn("skipped", cumulative_gap)
        .groupBy("weekday_no", "band_count", "skipped")
        .agg(
            F.min("start_sec").alias("start_sec"),
            F.max("end_sec").alias("end_sec"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _with_latest_band(
    lines: DataFrame, bands: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``value_cols`` from the covering band with the highest ``value_cols[0]``."""
    lines_with_hour = lines.withColumn("hour", _hour_of("second_of_day"))
    return (
        join_many_to_one(
            lines_with_hour,
            _group_bands_by_hour(bands, keys, value_cols),
            [*keys, "hour"],
        )
        .withColumn("band", array_max(_filter_covering_pieces("second_of_day")))
        .selectExpr(*lines.columns, *(f"band.{col_name}" for col_name in value_cols))
    )


def _split_into_intervals(bands: DataFrame) -> DataFrame:
    """Split each weekday's hours at band boundaries and count the bands covering each interval."""
    boundaries = sort_array(array_union("pieces.start_sec", "pieces.end_sec"))
    return (
        _group_bands_by_hour(bands, ["weekday_no"], [])
        .withColumn("cuts", boundaries)
        .select("*", posexplode("cuts").alias("cut_no", "start_sec"))
        .withColumn("end_sec", get("cuts", col("cut_no") + 1))
        .filter(col("end_sec").isNotNull())
        .select(
            *_BOUND_COLUMNS,
            "hour",
            size(_filter_covering_pieces("start_sec"))
            .cast("bigint")
            .alias("band_count"),
        )
    )


def _group_bands_by_hour(
    bands: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    piece = struct(*value_cols, "start_sec", "end_sec")
    return (
        _split_bands_by_hour(bands)
        .groupBy(*keys, "hour")
        .agg(collect_list(piece).alias("pieces"))
    )


def _filter_covering_pieces(col_name: str) -> Column:
    """Filter an hour's ``pieces`` to those covering the second of day in ``col_name``."""
    second = col(col_name)
    return F.filter(
        "pieces", lambda piece: (piece.start_sec <= second) & (second < piece.end_sec)
    )


def _split_bands_by_hour(bands: DataFrame) -> DataFrame:
    """Split each band at midnight and at hour boundaries, dropping any part outside the day."""
    start, end = col("start_sec"), col("end_sec")
    before_midnight = struct(start, lit(SECONDS_PER_DAY).alias("end_sec"))
    after_midnight = struct(lit(0).alias("start_sec"), end)
    spans = when(start > end, array(before_midnight, after_midnight)).otherwise(
        array(struct(start, end))
    )
    hour_start = col("hour") * SECONDS_PER_HOUR
    return (
        bands.withColumn("span", explode(spans))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumns(
            {
                "start_sec": greatest("span.start_sec", hour_start),
                "end_sec": least("span.end_sec", hour_start + SECONDS_PER_HOUR),
            }
        )
        .filter(start < end)
    )


def _hour_of(col_name: str) -> Column:
    return (col(col_name) / SECONDS_PER_HOUR).cast("int")
