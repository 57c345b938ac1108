"""Parse polled market list responses into one row of market data per coin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label
from quotemill.functions.payloads import (
    DOCUMENT_COLUMN,
    PayloadField,
    add_pushdown_barrier,
    keys,
    with_parsed_json,
    with_fields,
)
from quotemill.settings import POLL_SOURCE

# Required fields of each market list item, keyed by output column name.
COIN_LAYOUT = keys(
    "symbol",
    "current_price",
    "market_cap",
    coin="id",
    coin_name="name",
    price_change_24h="price_change_percentage_24h",
    volume_24h="total_volume",
)
COIN_NUMERIC_FIELDS = ("current_price", "market_cap", "price_change_24h", "volume_24h")
MIN_HTTP_ERROR_STATUS = 400


def decode_polls(polls: DataFrame) -> DataFrame:
    """Decode each poll into its valid ``items``, with a ``reason`` if it failed or was truncated.

    The list is truncated at the first incomplete item, keeping the items before it. The response
    body is retained only for polls with an error.
    """
    is_success = F.coalesce(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.lit(False))
    raw_items = F.when(
        is_success, F.try_variant_get(DOCUMENT_COLUMN, "$", "array<variant>")
    )
    first_invalid_pos = F.col("first_bad")
    parsed = (
        with_parsed_json(polls, "body")
        .withColumn("listed", raw_items)
        .withColumn(
            "first_bad", F.array_position(F.transform("listed", _is_complete), False)
        )
    )
    items = F.when(
        first_invalid_pos > 0, F.slice("listed", 1, (first_invalid_pos - 1).cast("int"))
    )
    reason = first_matching_label(
        {
            "failed_request": ~is_success,
            "not_a_list": F.isnull("listed"),
            "cut_short": first_invalid_pos > 0,
        }
    )
    decoded = parsed.withColumns(
        {"items": items.otherwise(F.col("listed")), "reason": reason}
    )
    decoded = decoded.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    return add_pushdown_barrier(decoded.select(*polls.columns, "items", "reason"))


def explode_polled_coins(decoded_polls: DataFrame) -> DataFrame:
    """Explode the output of :func:`decode_polls` into one row of market data per valid item."""
    items = decoded_polls.select(
        "poll_id", "polled_at", F.posexplode("items").alias("item_no", DOCUMENT_COLUMN)
    )
    return with_fields(items, COIN_LAYOUT).select(
        "poll_id",
        "item_no",
        PayloadField("coin").text.alias("coin"),
        F.upper(PayloadField("symbol").text).alias("symbol"),
        PayloadField("coin_name").text.alias("coin_name"),
        *[PayloadField(name).number.alias(name) for name in COIN_NUMERIC_FIELDS],
        F.col("polled_at").alias("event_time"),
        F.lit(POLL_SOURCE).alias("source"),
    )


def _is_complete(item: Column) -> Column:
    has_required_fields = F.try_variant_get(
        item, COIN_LAYOUT["symbol"], "string"
    ).isNotNull()
    for path in COIN_LAYOUT.values():
        has_required_fields &= F.try_variant_get(item, path, "variant").isNotNull()
    return has_required_fields
