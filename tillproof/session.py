"""SparkSession creation and configuration. The library also accepts externally created sessions."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The fact table's plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active override count and original value, keyed by (session, setting name).
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resources come from ``spark-submit`` unless set in ``settings``."""
    builder = SparkSession.builder.appName("tillproof")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``64MB``, in bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. The setting must not affect query results.

    Overrides may overlap across threads. The last one to exit restores the original value.
    """
    key = spark, name
    with _settings_lock:
        _original_settings.setdefault(key, spark.conf.get(name, None))
        _override_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                if (original := _original_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)
