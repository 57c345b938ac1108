"""Names and defaults shared across jobs."""

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Topics:
    """Case-sensitive names of the broker topics that producers publish to."""

    prices: str = "pair-prices"
    market_data: str = "coin-market-data"
    indicators: str = "technical-indicators"
    anomalies: str = "market-anomalies"

    @property
    def names(self) -> tuple[str, ...]:
        return astuple(self)


DEFAULT_TOPICS = Topics()

# Source names for polled market data and for ticks with no source.
POLL_SOURCE = "dune_api"
UNKNOWN_SOURCE = "unknown"

# Window sizes for live signals, and the watermark delay for out-of-order ticks.
INDICATOR_WINDOW_SECONDS = 20
VOLUME_WINDOW_SECONDS = 30
LIVE_WATERMARK_DELAY_MS = 500
