"""The serving and analytics stores, and the consumers that load them."""

import warnings
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.columns import first_matching_label, union_by_name
from quotemill.functions.symbols import has_symbol
from quotemill.operators import history_rows, serving_rows
from quotemill.operators.messages import accepted
from quotemill.operators.quotes import PRICE_KEY
from quotemill.settings import DEFAULT_TOPICS, Topics
from quotemill.sources.tables import (
    BY_HOUR_AND_BUCKET,
    BY_MONTH,
    AppendTable,
    KeyedTable,
    TableLayout,
    Table,
)
from quotemill.streaming.consumer import MessageConsumer, Route, Transform

_SYMBOL_TIME_ORDER = ("symbol", "event_time")

PRICES = TableLayout(
    """symbol string, event_time timestamp, source string, price decimal(20,8),
    volume decimal(20,8), high_24h decimal(20,8), low_24h decimal(20,8), change_24h decimal(10,4),
    message_id bigint""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_HOUR_AND_BUCKET,
)
INDICATORS = TableLayout(
    """symbol string, event_time timestamp, sma decimal(20,8), ema decimal(20,8),
    rsi decimal(10,4), macd decimal(20,8), bollinger_upper decimal(20,8),
    bollinger_lower decimal(20,8), message_id bigint""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_HOUR_AND_BUCKET,
)
ANOMALIES = TableLayout(
    """message_id bigint, symbol string, alert_type string, description string, severity string,
    event_time timestamp, metadata string""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_MONTH,
)

PRICES_RAW = TableLayout(
    """message_id bigint, symbol string, price double, volume double, event_time timestamp,
    source string, origin string""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_MONTH,
)
PRICE_ANALYTICS = TableLayout(
    """origin string, origin_id bigint, symbol string, event_time timestamp, period_minutes int,
    open_price double, close_price double, high_price double, low_price double, avg_price double,
    volume double, volatility double""",
    order=("symbol", "period_minutes", "event_time"),
    partitions=BY_MONTH,
)
MARKET_TRENDS = TableLayout(
    """origin string, origin_id bigint, symbol string, trend_direction string, strength double,
    confidence double, duration_hours int, start_time timestamp, end_time timestamp, volume double,
    market_cap double""",
    order=("symbol", "start_time"),
    partitions=BY_MONTH,
    time="start_time",
)
INDICATOR_HISTORY = TableLayout(
    """message_id bigint, symbol string, event_time timestamp, sma_20 double, ema_12 double,
    rsi double, macd_line double, macd_signal double, bollinger_upper double,
    bollinger_lower double""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_MONTH,
)
ANOMALY_HISTORY = TableLayout(
    """message_id bigint, symbol string, anomaly_type string, severity string, description string,
    confidence_score double, event_time timestamp, metadata string""",
    order=_SYMBOL_TIME_ORDER,
    partitions=BY_MONTH,
)


class Store:
    """A collection of named tables under one base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables: dict[str, Table] = {}

    def create(self) -> Self:
        """Create any tables that do not exist yet."""
        for table in self.tables.values():
            table.create()
        return self

    def missing(self) -> list[str]:
        """Return the names of the tables that do not exist."""
        return [name for name, table in self.tables.items() if not table.exists()]

    def require_tables(self) -> None:
        """Raise ``FileNotFoundError`` if any table is missing."""
        if missing := self.missing():
            raise FileNotFoundError(
                f"the store at {self.path} lacks the tables {missing}"
            )

    def _declare(self, table_cls: type[Table], name: str, layout: TableLayout) -> Table:
        self.tables[name] = table_cls(self.spark, f"{self.path}/{name}", layout)
        return self.tables[name]

    def _all_rows(self) -> DataFrame:
        return union_by_name(
            table.read().withColumn("target_table", F.lit(name))
            for name, table in self.tables.items()
        )


class ServingStore(Store):
    """Current, validated data for serving: keyed prices and indicators, and all anomalies.

    Most queries need the latest price or reading per symbol, which may be in any partition.
    The loader therefore also materializes those rows in two small tables, in place of an index.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.prices = self._declare(KeyedTable, "prices", PRICES)
        self.indicators = self._declare(KeyedTable, "indicators", INDICATORS)
        self.anomalies = self._declare(AppendTable, "anomalies", ANOMALIES)
        self.newest_prices = KeyedTable(
            spark, f"{path}/newest_prices", TableLayout(PRICES.columns)
        )
        self.newest_indicators = KeyedTable(
            spark, f"{path}/newest_indicators", TableLayout(INDICATORS.columns)
        )

    def loader(
        self, *table_names: str, topics: Topics = DEFAULT_TOPICS
    ) -> MessageConsumer:
        """Build a consumer for the given tables (default: all). Fail if the store is incomplete."""
        self.require_tables()
        routes = {
            "prices": Route(
                [topics.prices, topics.market_data],
                partial(serving_rows.decode_price_rows, topics=topics),
                [
                    partial(_upsert_batch, self.prices, PRICE_KEY),
                    partial(_upsert_latest_per_symbol, self.newest_prices),
                ],
            ),
            "indicators": Route(
                [topics.indicators],
                serving_rows.decode_indicator_rows,
                [
                    partial(_upsert_batch, self.indicators, ("event_time", "symbol")),
                    partial(_upsert_latest_per_symbol, self.newest_indicators),
                ],
            ),
            "anomalies": Route(
                [topics.anomalies],
                serving_rows.decode_anomaly_rows,
                [partial(_append_batch, self.anomalies, accepted)],
            ),
        }
        selected_routes = [routes[name] for name in table_names or routes]
        return MessageConsumer(
            self.spark, _get_checkpoint_dir(self.path, table_names), selected_routes
        )

    def row_counts(self) -> DataFrame:
        """Count the stored rows by table and symbol."""
        df = self._all_rows()
        return df.groupBy("target_table", "symbol").agg(F.count("*").alias("row_count"))

    def price_rows(
        self, newest_only: bool = False, since: date | None = None
    ) -> DataFrame:
        """Read the price table in the *prices* schema of :mod:`quotemill.operators.serving`."""
        table = self.newest_prices if newest_only else self.prices
        return _read_serving_table(
            table, serving_rows.PRICE_DECIMAL_TYPES, {"message_id": "tick_id"}, since
        )

    def reading_rows(self, newest_only: bool = False) -> DataFrame:
        """Read the indicator table in the *readings* schema."""
        table = self.newest_indicators if newest_only else self.indicators
        column_renames = {"message_id": "reading_id", "event_time": "processed_at"}
        return _read_serving_table(
            table, serving_rows.INDICATOR_DECIMAL_TYPES, column_renames
        )

    def anomaly_rows(self, since: date | None = None) -> DataFrame:
        """Read the anomaly table in the *anomalies* schema."""
        return _read_serving_table(
            self.anomalies, {}, {"message_id": "alert_id"}, since
        )


class AnalyticsStore(Store):
    """The full history for analysis, in five tables partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.prices_raw = self._declare(AppendTable, "prices_raw", PRICES_RAW)
        self.price_analytics = self._declare(
            AppendTable, "price_analytics", PRICE_ANALYTICS
        )
        self.market_trends = self._declare(AppendTable, "market_trends", MARKET_TRENDS)
        self.indicator_history = self._declare(
            AppendTable, "indicator_history", INDICATOR_HISTORY
        )
        self.anomaly_history = self._declare(
            AppendTable, "anomaly_history", ANOMALY_HISTORY
        )

    def loader(
        self, *table_names: str, topics: Topics = DEFAULT_TOPICS
    ) -> MessageConsumer:
        """Build a consumer for the given tables (default: all). Only warn about missing tables."""
        if missing := self.missing():
            warnings.warn(
                f"the analytics store at {self.path} lacks {missing}", stacklevel=2
            )
        selected_tables = {
            name: self.tables[name] for name in table_names or self.tables
        }

        def build_route(
            source_topics: list[str], decode: Transform, **table_transforms: Transform
        ) -> Route:
            sinks = [
                partial(_append_batch, selected_tables[name], transform)
                for name, transform in table_transforms.items()
                if name in selected_tables
            ]
            return Route(source_topics, decode, sinks)

        routes = [
            build_route(
                [topics.prices, topics.market_data],
                partial(history_rows.decode_quotes, topics=topics),
                prices_raw=history_rows.raw_prices_of,
                price_analytics=history_rows.quote_analytics_of,
                market_trends=history_rows.snapshot_trends_of,
            ),
            build_route(
                [topics.anomalies],
                history_rows.decode_alerts,
                anomaly_history=history_rows.anomaly_history_of,
                market_trends=history_rows.alert_trends_of,
            ),
            build_route(
                [topics.indicators],
                history_rows.decode_indicator_history,
                indicator_history=accepted,
            ),
        ]
        active_routes = [route for route in routes if route.sinks]
        return MessageConsumer(
            self.spark, _get_checkpoint_dir(self.path, table_names), active_routes
        )

    def row_counts(self, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
        """Count the stored rows by source topic, table and symbol."""
        origin = F.col("origin")
        topic = first_matching_label(
            {
                topics.prices: origin == history_rows.TICK,
                topics.market_data: origin == history_rows.SNAPSHOT,
                topics.indicators: F.col("target_table") == "indicator_history",
            }
        ).otherwise(topics.anomalies)
        return (
            self._all_rows()
            .groupBy(topic.alias("topic"), "target_table", "symbol")
            .agg(F.count("*").alias("row_count"))
        )

    def quotes(self, streaming: bool = False) -> DataFrame:
        """Read the raw price history in the *quotes* schema, for candles and latest prices."""
        df = (
            self.prices_raw.stream()
            if streaming
            else self.prices_raw.read(with_partitions=True)
        )
        return df.withColumnRenamed("message_id", "origin_id")


def _get_checkpoint_dir(path: str, table_names: tuple[str, ...]) -> str:
    """Return a checkpoint directory per set of tables, so loaders track progress separately."""
    return f"{path}/loaders/{'+'.join(sorted(table_names)) or 'all'}"


def _upsert_batch(
    table: KeyedTable, key: tuple[str, ...], decoded: DataFrame, token: str
) -> None:
    table.upsert(accepted(decoded), token, key, ["message_id"])


def _upsert_latest_per_symbol(
    newest: KeyedTable, decoded: DataFrame, token: str
) -> None:
    newest.upsert(accepted(decoded), token, ["symbol"], ["event_time", "message_id"])


def _append_batch(
    table: AppendTable, rows_of: Transform, decoded: DataFrame, token: str
) -> None:
    table.append(rows_of(decoded), token)


def _read_serving_table(
    table: Table,
    decimal_types: Mapping[str, str],
    column_renames: Mapping[str, str],
    since: date | None = None,
) -> DataFrame:
    double_columns = {name: F.col(name).cast("double") for name in decimal_types}
    df = table.read(with_partitions=True, since=since).filter(has_symbol())
    return df.withColumns(double_columns).withColumnsRenamed(column_renames)
