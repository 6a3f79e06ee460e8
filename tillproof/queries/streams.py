"""Queries that run each streaming job by replaying its full input tables in several batches."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.schemas import AMOUNT
from tillproof.sources.scratch import create_scratch_folder
from tillproof.sources.tables import ParquetFolder
from tillproof.streaming.dashboard import DashboardRefresh
from tillproof.streaming.landing import LineLanding
from tillproof.streaming.order_match import OrderMatch
from tillproof.streaming.replay import replay
from tillproof.streaming.store_activity import HourlyVolume, StoreOutages
from tillproof.streaming.verdicts import DayVerdicts


def stream_land_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line exactly once, landing it with a parsed quantity or quarantining it."""
    job = LineLanding(spark, create_scratch_folder(spark, "line-landing"))
    return replay(job, ParquetFolder(spark, data_dir))


def stream_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's reconciliation status against the warehouse as lines arrive."""
    source = ParquetFolder(spark, data_dir)
    job = DayVerdicts(
        spark,
        create_scratch_folder(spark, "day-verdicts"),
        source.read("warehouse_fact"),
    )
    return replay(job, source)


def stream_hourly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and invalid-quantity lines per store and hour of sale."""
    job = HourlyVolume(spark, create_scratch_folder(spark, "hourly-volume"))
    return replay(job, ParquetFolder(spark, data_dir))


def stream_online_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each completed online order update to POS lines received within the join window."""
    job = OrderMatch(spark, create_scratch_folder(spark, "order-match"))
    return replay(job, ParquetFolder(spark, data_dir))


def stream_store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect long gaps in each store's sales that late-arriving lines have not filled."""
    job = StoreOutages(spark, create_scratch_folder(spark, "store-outages"))
    return replay(job, ParquetFolder(spark, data_dir))


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each day's dashboard metrics from its latest run as item log rows are appended."""
    job = DashboardRefresh(
        spark, create_scratch_folder(spark, "dashboard-refresh"), qty_type=AMOUNT
    )
    return replay(job, ParquetFolder(spark, data_dir))
