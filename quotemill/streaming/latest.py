"""Latest price per symbol, maintained incrementally from a stream of quotes."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.analytics import UPDATE_ORDER, get_latest_quotes
from quotemill.sources.tables import KeyedTable, TableLayout
from quotemill.streaming.job import StreamJob

LATEST_PRICES = TableLayout(
    """symbol string, current_price double, current_volume double, last_update timestamp,
    origin_id bigint""",
    order=("symbol",),
)


class LatestPrices(StreamJob):
    """Upserts each symbol's latest quote into ``latest``. Older quotes never overwrite it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = KeyedTable(spark, f"{folder}/latest", LATEST_PRICES)

    def prepare(self, quotes: DataFrame) -> DataFrame:
        return quotes.select("origin_id", "symbol", "event_time", "price", "volume")

    def process(self, batch: DataFrame, token: str) -> None:
        self.latest.upsert(get_latest_quotes(batch), token, ["symbol"], UPDATE_ORDER)
