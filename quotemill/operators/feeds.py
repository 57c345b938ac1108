"""Decoding of each venue's raw WebSocket frames into canonical ticks."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label
from quotemill.functions.payloads import (
    DOCUMENT_COLUMN,
    PayloadField,
    add_pushdown_barrier,
    is_empty,
    keys,
    with_parsed_json,
    with_fields_by_layout,
)
from quotemill.functions.times import parse_iso_time, utc_date

# JSON paths of each venue's ticker fields. Cedar sends arrays, which have plural names here.
FRAME_LAYOUTS = {
    "alder": keys(
        symbol="s", price="c", price_change="P", volume="v", high="h", low="l", time="E"
    ),
    "birch": keys(
        "type",
        "price",
        "time",
        symbol="product_id",
        volume="volume_24h",
        high="high_24h",
        low="low_24h",
    ),
    "cedar": {
        "symbol": "$[3]",
        "prices": "$[1].c",
        "price": "$[1].c[0]",
        "volumes": "$[1].v",
        "volume": "$[1].v[1]",
        "highs": "$[1].h",
        "high": "$[1].h[1]",
        "lows": "$[1].l",
        "low": "$[1].l[1]",
    },
}
# Separator between base and quote currency, for venues that use their own pair names.
PAIR_SEPARATORS = {"birch": "-", "cedar": "/"}
SOURCE_SUFFIX = "_websocket"

TICK_VALUE_COLUMNS = ("price", "price_change", "volume", "high", "low")
# Heartbeats, trades and subscription messages are skipped but not treated as errors.
OTHER_TRAFFIC = "other_traffic"

# Fields that distinguish ticker frames from other traffic.
_TICKER_MARKER_FIELDS = ("type", "symbol", "price", "prices")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each frame into a tick, or set ``reason`` if it does not contain a valid one.

    The symbol is still venue-specific; see :func:`with_canonical_symbol`. The payload is retained
    only for invalid frames.
    """
    venue = F.col("venue")
    is_alder = venue == "alder"
    is_birch = venue == "birch"
    symbol = PayloadField("symbol")
    price = PayloadField("price")
    time = PayloadField("time")

    def parse_24h_stat(name: str, birch_default: Column | float) -> Column:
        field = PayloadField(name)
        return (
            F.when(is_birch & field.absent, birch_default)
            .when((venue == "cedar") & PayloadField(f"{name}s").absent, 0.0)
            .otherwise(field.number)
        )

    event_ms = (
        F.when(is_alder, time.floored())
        .when(is_birch, F.unix_millis(parse_iso_time(time.text)))
        .otherwise(F.unix_millis("received_at"))
    )
    tick_columns = {
        "venue_symbol": F.when(symbol.is_string, symbol.text),
        "price": price.number,
        "price_change": F.when(is_alder, PayloadField("price_change").number).otherwise(
            0.0
        ),
        "volume": parse_24h_stat("volume", 0.0),
        "high": parse_24h_stat("high", price.number),
        "low": parse_24h_stat("low", price.number),
        "event_ms": event_ms,
    }
    is_partial_ticker = is_alder & ~(symbol.absent & price.absent)
    reason = first_matching_label(
        {
            "empty": is_empty(),
            "broken": F.isnull(DOCUMENT_COLUMN),
            "unknown_venue": ~venue.isin(*FRAME_LAYOUTS),
            OTHER_TRAFFIC: ~(_is_ticker() | is_partial_ticker),
            **{f"bad_{name}": F.isnull(name) for name in tick_columns},
        }
    )
    source = F.concat(venue, F.lit(SOURCE_SUFFIX))
    return add_pushdown_barrier(
        _with_frame_fields(frames)
        .withColumns(tick_columns)
        .select(
            *frames.columns,
            *tick_columns,
            source.alias("source"),
            reason.alias("reason"),
        )
        .withColumn(
            "payload", F.when(F.col("reason") != OTHER_TRAFFIC, F.col("payload"))
        )
    )


def with_canonical_symbol(df: DataFrame, venue_symbols: DataFrame) -> DataFrame:
    """Add the canonical ``symbol`` and a ``mapped`` flag, joining on ``venue`` and ``venue_symbol``.

    Unmapped symbols fall back to the venue symbol without its separator. The join has no hint:
    Spark broadcasts the mapping when it is under the broadcast threshold, and shuffles otherwise.
    """
    venue = F.col("venue")
    symbol_mapping = venue_symbols.filter(venue.isin(*PAIR_SEPARATORS))
    separator = first_matching_label(
        {sep: venue == name for name, sep in PAIR_SEPARATORS.items()}
    )
    fallback_symbol = F.replace("venue_symbol", F.coalesce(separator, F.lit("")))
    return df.join(symbol_mapping, ["venue", "venue_symbol"], "left").withColumns(
        {
            "mapped": F.isnotnull("symbol"),
            "symbol": F.coalesce("symbol", fallback_symbol),
        }
    )


def count_frame_outcomes(frames: DataFrame) -> DataFrame:
    """Count ticker, non-ticker, malformed and empty frames per venue and day."""
    outcome = first_matching_label(
        {
            "empty": is_empty(),
            "broken": F.isnull(DOCUMENT_COLUMN),
            "ticker": _is_ticker(),
        }
    ).otherwise("other")
    return (
        _with_frame_fields(frames, _TICKER_MARKER_FIELDS)
        .groupBy(
            "venue",
            utc_date("received_at").alias("received_date"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("frames"), F.max("received_at").alias("last_received"))
    )


def extract_venue_symbols(frames: DataFrame, venue_symbols: DataFrame) -> DataFrame:
    """List the venue-specific symbols seen in ticker frames and whether each has a mapping."""
    symbol = PayloadField("symbol")
    symbol_stats = (
        _with_frame_fields(
            frames.filter(F.col("venue").isin(*PAIR_SEPARATORS)), _TICKER_MARKER_FIELDS
        )
        .filter(_is_ticker() & symbol.is_string)
        .groupBy("venue", symbol.text.alias("venue_symbol"))
        .agg(
            F.count("*").alias("frames"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return with_canonical_symbol(symbol_stats, venue_symbols).select(
        "venue", "venue_symbol", "symbol", "mapped", "frames", "first_seen", "last_seen"
    )


def _with_frame_fields(
    frames: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    layouts = {
        venue: {
            name: path
            for name, path in fields.items()
            if include is None or name in include
        }
        for venue, fields in FRAME_LAYOUTS.items()
    }
    return with_fields_by_layout(with_parsed_json(frames), "venue", layouts)


def _is_ticker() -> Column:
    """Check whether a frame matches its venue's ticker structure, without validating values."""
    venue = F.col("venue")
    has_symbol = ~PayloadField("symbol").absent
    return (
        F.when(venue == "alder", has_symbol & ~PayloadField("price").absent)
        .when(venue == "birch", PayloadField("type").text.eqNullSafe("ticker"))
        .when(venue == "cedar", has_symbol & ~PayloadField("prices").absent)
        .otherwise(False)
    )
