"""Quarantine invalid lines so that bad values don't fail downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillproof.concurrency import run_concurrently
from tillproof.operators.feed_quality import list_rule_violations, with_broken_rules
from tillproof.operators.lines import find_invalid_qty_lines
from tillproof.schemas import TYPED_LINE_SCHEMA
from tillproof.sources.stored import StoredTable, collect_partition_values


class Quarantine:
    """Clean and faulty line tables under a folder; each validated row is stored exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        faulty_schema = {**TYPED_LINE_SCHEMA, "broken_rules": "string"}
        self.clean = StoredTable(
            spark, f"{folder}/clean_lines", TYPED_LINE_SCHEMA, "sync_id"
        )
        self.faulty = StoredTable(
            spark, f"{folder}/faulty_lines", faulty_schema, "sync_id"
        )

    def screen(self, lines: DataFrame) -> DataFrame:
        """Validate full days of lines, overwrite their partitions, and return rule violations."""
        validated_lines = with_broken_rules(lines)
        is_valid = col("broken_rules").isNull()
        *_, partition_values, invalid_qty_lines = run_concurrently(
            lines.sparkSession,
            lambda: self.clean.replace(
                validated_lines.filter(is_valid), covering=lines
            ),
            lambda: self.faulty.replace(
                validated_lines.filter(~is_valid), covering=lines
            ),
            lambda: collect_partition_values(lines),
            lambda: find_invalid_qty_lines(lines),
        )
        return list_rule_violations(
            self.faulty.read_folders(partition_values), invalid_qty_lines
        )
