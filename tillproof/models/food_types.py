"""Predict food types from item descriptions, to fill in missing labels and audit existing ones.

The model is naive Bayes over the words of the English description and the character bigrams of
the Chinese one. It is count-based, so subtracting an item's own label from the counts gives a
leave-one-out prediction for every item in the item master.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    equal_null,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    regexp_extract_all,
    translate,
    when,
)

from tillproof.functions.amounts import zero_if_null
from tillproof.operators.lookups import ITEM, get_latest_items
from tillproof.operators.rows import keep_max_by
from tillproof.sources.scratch import materialize

# Added to every item, so its counts are the class sizes. It alone determines the prediction for
# an item without a description.
_BIAS_TOKEN = ""

# Pseudo-count, in items, that smooths each token's label distribution towards the class prior.
_PRIOR_ITEMS = 20


def suggest_food_types(item_master: DataFrame) -> DataFrame:
    """Return each item with its ``food_type`` and a leave-one-out ``suggested_type``."""
    items = materialize(
        get_latest_items(item_master).select(
            *ITEM, "food_type", _extract_tokens().alias("tokens")
        ),
        "tokens",
    )
    item_tokens = items.select(*ITEM, "food_type", explode("tokens").alias("token"))
    own_count = equal_null("food_type", "label").cast("int")
    leave_one_out_count = col("count") - own_count
    prior = (col("label_items") - own_count) / (
        col("labelled_items") - isnotnull("food_type").cast("int")
    )
    token_score = when(col("token") == _BIAS_TOKEN, log(prior)).otherwise(
        log1p(leave_one_out_count / (prior * _PRIOR_ITEMS))
    )
    scores = (
        item_tokens.join(_count_tokens_by_label(item_tokens), "token")
        .filter(leave_one_out_count > 0)
        .groupBy(*ITEM, col("label").alias("suggested_type"))
        # Decimal sums are order-independent, so results are deterministic even for near ties.
        .agg(F.sum(token_score.cast("decimal(18,9)")).alias("score"))
    )
    predictions = keep_max_by(scores, ITEM, "score", "suggested_type")
    return items.join(predictions, list(ITEM), "left").select(
        *ITEM, "food_type", "suggested_type"
    )


def suggest_food_types_with_sales(
    item_master: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the suggestions with each item's ``line_count``, to show a wrong type's impact."""
    sales = lines.groupBy("brand", col("item_code").alias("pos_fcode")).count()
    return (
        suggest_food_types(item_master)
        .join(sales, list(ITEM), "left")
        .select(
            *ITEM,
            "food_type",
            zero_if_null("count").alias("line_count"),
            "suggested_type"
        )
    )


def _count_tokens_by_label(item_tokens: DataFrame) -> DataFrame:
    """Count items per token and label, adding the class size and the total of labelled items."""
    labelled = item_tokens.filter(col("food_type").isNotNull())
    counts = labelled.groupBy("token", col("food_type").alias("label")).count()
    class_sizes = counts.filter(col("token") == _BIAS_TOKEN).select(
        "label",
        col("count").alias("label_items"),
        F.sum("count").over(Window.partitionBy("token")).alias("labelled_items"),
    )
    return counts.join(class_sizes, "label")


def _extract_tokens() -> Column:
    english, chinese = (
        translate(coalesce(name, lit("")), ascii_uppercase, ascii_lowercase)
        for name in ("pos_item_desc", "pos_item_chi_desc")
    )
    words = regexp_extract_all(english, lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = regexp_extract_all(chinese, lit(r"(?=([\p{L}\p{N}]{2}))"), 1)
    return array_distinct(concat(array(lit(_BIAS_TOKEN)), words, bigrams))
