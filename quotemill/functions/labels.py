"""Labels for indicators and alerts, used by the stores and dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName, as_column

# Alert types.
PRICE_MOVEMENT = "PRICE_MOVEMENT"
VOLATILITY_SPIKE = "VOLATILITY_SPIKE"
VOLUME_SPIKE = "VOLUME_SPIKE"

# RSI thresholds beyond which a symbol is considered overbought or oversold.
OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30


def rsi_state(rsi: ColumnOrName) -> Column:
    """Classify RSI as ``Overbought``, ``Oversold`` or ``Normal``; null for null input."""
    rsi = as_column(rsi)
    return (
        F.when(rsi > OVERBOUGHT_RSI, "Overbought")
        .when(rsi < OVERSOLD_RSI, "Oversold")
        .when(rsi.isNotNull(), "Normal")
    )


def macd_state(macd: ColumnOrName, noise_threshold: Column | float = 0.0) -> Column:
    """Return ``Bullish`` above ``noise_threshold``, otherwise ``Bearish``; null for null input."""
    macd = as_column(macd)
    return F.when(macd > noise_threshold, "Bullish").when(macd.isNotNull(), "Bearish")


def price_direction(change: ColumnOrName) -> Column:
    """Classify a price change as ``up``, ``down`` or ``flat`` (zero or null)."""
    change = as_column(change)
    return F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")


def alert_type_or_unknown(alert_type: ColumnOrName) -> Column:
    """Return the alert type, or ``UNKNOWN`` if it is null."""
    return F.coalesce(alert_type, F.lit("UNKNOWN"))


def alert_severity(alert_type: ColumnOrName) -> Column:
    """Derive severity from the alert type. The stores ignore any severity set by the producer."""
    return F.when(as_column(alert_type) == VOLATILITY_SPIKE, "high").otherwise("medium")


def alert_description(alert_type: ColumnOrName, symbol: ColumnOrName) -> Column:
    """Build the display message for an alert."""
    unknown = F.lit("Unknown")
    return F.concat(
        F.coalesce(alert_type, unknown),
        F.lit(" detected for "),
        F.coalesce(symbol, unknown),
    )
