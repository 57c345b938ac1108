"""Streaming and backfill jobs for indicators and alerts.

A windowed job with an ``output`` folder keeps its last windows open for the next run, unless the
input is marked ``final``. Without ``output`` the job cannot be resumed, so it emits all windows.

Event-time jobs sort the whole backlog of ticks together. Late ticks that arrive in a subsequent
run are written to the job's ``late`` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.times import DAY, HOUR, floor_time
from quotemill.operators import alerts
from quotemill.operators.indicators import indicators_by_length
from quotemill.operators.rolling import compute_rolling_24h_stats
from quotemill.session import new_work_folder
from quotemill.settings import (
    DEFAULT_TOPICS,
    INDICATOR_WINDOW_SECONDS,
    LIVE_WATERMARK_DELAY_MS,
    VOLUME_WINDOW_SECONDS,
    Topics,
)
from quotemill.sources.brokers import FolderBroker
from quotemill.sources.inputs import read_table, stream_table, resolve_topics
from quotemill.sources.tables import BY_MONTH, KeyedTable, TableLayout
from quotemill.streaming.closed_windows import ClosedWindows
from quotemill.streaming.episodes import AlertEpisodes
from quotemill.streaming.running_macd import RunningMacd
from quotemill.streaming.signals import (
    IndicatorStream,
    PriceAlertStream,
    SignalProcessor,
    SignalSettings,
    VolumeSpikeStream,
    WindowedSignalJob,
    summarise_corrected_signals,
    corrections_of,
    parse_published_alerts,
    parse_published_indicators,
)

INDICATOR_RECORDS = TableLayout(
    """symbol string, window_seconds int, bucket_start timestamp, sma double, ema double,
    rsi double, macd double, bollinger_upper double, bollinger_lower double, current_price double,
    price_count bigint, window_start timestamp, window_end timestamp""",
    order=("symbol", "window_seconds", "bucket_start"),
    partitions=BY_MONTH,
    time="bucket_start",
)
ALERT_FEED = TableLayout(
    """alert_type string, tick_id bigint, symbol string, event_time timestamp, price_change double,
    volume_ratio double, severity string""",
    order=("symbol", "event_time"),
    partitions=BY_MONTH,
)
ROLLING_24H_STATS = TableLayout(
    """tick_id bigint, symbol string, source string, event_time timestamp, price double,
    high_24h double, low_24h double, base_price double, change_24h double, missed_alert string""",
    order=("symbol", "event_time"),
    partitions=BY_MONTH,
)


def signal_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source_topic: str | None = None,
    indicator_topic: str = DEFAULT_TOPICS.indicators,
    alert_topic: str = DEFAULT_TOPICS.anomalies,
    disorder_ms: int = LIVE_WATERMARK_DELAY_MS,
    corrections: bool = True,
    final: bool = False,
) -> DataFrame:
    """Parse tick messages and publish their indicators and all three alert types.

    Each window is published once, when event time is ``disorder_ms`` past its end. Open windows are
    persisted at ``output`` for the next run, unless the input is ``final``. If a later run receives
    a tick for a closed window, the updated result is published to a ``corrections`` topic.
    Returns one row per message in effect after corrections are applied.
    """
    output_dir = output or new_work_folder(spark, "signals")
    broker = FolderBroker(spark, f"{output_dir}/topics")
    source_topic = source_topic or resolve_topics(spark, data_dir).prices
    topics = Topics(
        prices=source_topic, indicators=indicator_topic, anomalies=alert_topic
    )
    settings = SignalSettings(topics, disorder_ms=disorder_ms, corrections=corrections)
    job = SignalProcessor(spark, output_dir, broker, settings)
    job.catch_up(
        stream_table(spark, data_dir, "topic_messages"), final=final or not output
    )
    output_topics = (indicator_topic, alert_topic)
    corrections_df = broker.read(*map(corrections_of, output_topics))
    return summarise_corrected_signals(
        broker.read(*output_topics), corrections_df, settings
    )


def indicator_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, final: bool = False
) -> DataFrame:
    """Publish SMA, EMA, RSI, MACD and Bollinger bands per symbol and 20-second window.

    Each window is published once, when event time is 500 ms past its end. Open windows are
    persisted at ``output`` for the next run, unless the input is ``final``. Returns the records
    read back from the topic.
    """
    broker = _run_windowed_job(IndicatorStream, spark, data_dir, output, final)
    return parse_published_indicators(broker.read(DEFAULT_TOPICS.indicators))


def volume_spike_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, final: bool = False
) -> DataFrame:
    """Publish an alert when a symbol's last volume in a 30-second window spikes above the mean.

    A spike must exceed 1.2 times the mean of the window's positive volumes. Each window is
    evaluated once, 500 ms after its end. Open windows are persisted at ``output`` for the next run,
    unless the input is ``final``.
    """
    broker = _run_windowed_job(VolumeSpikeStream, spark, data_dir, output, final)
    return parse_published_alerts(broker.read(DEFAULT_TOPICS.anomalies)).select(
        "symbol",
        floor_time("event_time", VOLUME_WINDOW_SECONDS).alias("bucket_start"),
        "alert_type",
        "volume",
        "mean_volume",
        "volume_ratio",
        "event_time",
    )


def price_alert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-tick price movement and volatility alerts.

    A 24-hour change beyond 1.5% raises a movement alert; beyond 2.5% it also raises a volatility
    spike alert. Returns one row per tick and alert, read back from the topic.
    """
    output = output or new_work_folder(spark, "price-alerts")
    broker = FolderBroker(spark, f"{output}/topics")
    PriceAlertStream(spark, output, broker).catch_up(
        stream_table(spark, data_dir, "ticks")
    )
    return parse_published_alerts(broker.read(DEFAULT_TOPICS.anomalies)).select(
        "tick_id",
        "alert_type",
        "symbol",
        "price_change",
        "price",
        "severity",
        "event_time",
    )


def closed_window_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    disorder_ms: int = LIVE_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Compute window averages, dropping late ticks as a live run would.

    A tick is late when a previously received tick for its symbol is at least ``disorder_ms`` past
    the end of its window. Late ticks are counted in the ``drops`` table. Returns one row per symbol
    and 20-second window, including open windows.
    """
    job = ClosedWindows(
        spark, output or new_work_folder(spark, "windows"), disorder_ms=disorder_ms
    )
    return job.catch_up(stream_table(spark, data_dir, "ticks")).all_windows()


def running_macd_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running EMAs, MACD and signal line per symbol, with hourly snapshots.

    The windowed indicators reset too often for MACD to warm up; this state is never reset. Returns
    one row per symbol and hour, with the values after its last tick. Out-of-order ticks that arrive
    in a later run are excluded and written to the ``late`` table.
    """
    job = RunningMacd(spark, output or new_work_folder(spark, "macd"))
    job.catch_up(stream_table(spark, data_dir, "ticks", whole_backlog=True))
    return job.hours.read().drop("signal_rest")


def alert_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise alerts into episodes per symbol and type to reduce alert noise.

    A one-minute gap ends an episode, and a late alert may merge two episodes. Each row has the
    episode's start and end time, alert count and largest change.
    """
    job = AlertEpisodes(spark, output or new_work_folder(spark, "episodes"))
    return job.catch_up(stream_table(spark, data_dir, "alert_inbox")).episodes()


def indicator_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_seconds: Sequence[int] = (INDICATOR_WINDOW_SECONDS, HOUR, DAY),
) -> DataFrame:
    """Recompute indicators from all stored ticks for the live, hourly and daily window sizes.

    Includes the late ticks that the live job drops. A rerun overwrites the table at ``output``.
    """
    ticks = read_table(spark, data_dir, "ticks")
    table = KeyedTable(
        spark, output or new_work_folder(spark, "indicators"), INDICATOR_RECORDS
    )
    return table.replace(indicators_by_length(ticks, window_seconds)).read()


def alert_feed_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute all three alert types from stored ticks into one table.

    Returns one row per alert and triggering tick, using the same severity rules as the stores. A
    rerun overwrites the table at ``output``.
    """
    table = KeyedTable(spark, output or new_work_folder(spark, "alerts"), ALERT_FEED)
    return table.replace(
        alerts.build_alert_feed(read_table(spark, data_dir, "ticks"))
    ).read()


def rolling_24h_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the rolling 24-hour change, high and low for every valid stored tick.

    Some feeds omit the change and so never trigger a price alert; ``missed_alert`` shows the alerts
    they would have triggered. A rerun overwrites the table at ``output``.
    """
    table = KeyedTable(
        spark, output or new_work_folder(spark, "rolling"), ROLLING_24H_STATS
    )
    return table.replace(
        compute_rolling_24h_stats(read_table(spark, data_dir, "ticks"))
    ).read()


def signed_spike_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trend signals from volatility spikes in stored ticks, marking price drops as bearish.

    The trend signals in the analytics history come from published spikes, which are unsigned.
    """
    return alerts.derive_spike_trends(read_table(spark, data_dir, "ticks"))


def alerts_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its symbol's RSI and MACD state at the time it fired.

    The as-of join picks the latest valid reading at or before the alert, regardless of its age,
    which is reported in ``age_ms``. Unmatched alerts are kept with nulls.
    """
    alerts_df = read_table(spark, data_dir, "alert_inbox")
    return alerts.with_latest_indicator_state(
        alerts_df, read_table(spark, data_dir, "indicator_inbox")
    )


def _run_windowed_job(
    kind: type[WindowedSignalJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    final: bool,
) -> FolderBroker:
    """Run a windowed job on decoded ticks. Their timestamps are trusted, so no lead limit is set."""
    output_dir = output or new_work_folder(spark, "signals")
    broker = FolderBroker(spark, f"{output_dir}/topics")
    job = kind(spark, output_dir, broker, SignalSettings(max_lead_seconds=None))
    job.catch_up(stream_table(spark, data_dir, "ticks", whole_backlog=True))
    if final or not output:
        job.flush()
    return broker
