"""Column expressions and projections shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, make_valid_utf8, transform


def valid_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def select_non_null_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``text`` and ``doc_id`` from documents where both are non-null."""
    non_null_df = docs_df.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    return non_null_df.select(
        valid_text().alias("text"), col("doc_id").cast("bigint").alias("doc_id")
    )


def select_ordered_texts(docs_df: DataFrame) -> DataFrame:
    """Sort ``select_non_null_texts`` within partitions so task retries see the same row order."""
    return select_non_null_texts(docs_df).sortWithinPartitions("doc_id")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_name = temp_column_name("struct")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"{prefix}_{uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark doesn't recompute it in lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
