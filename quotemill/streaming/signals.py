"""Jobs that compute indicators and alerts from a stream of ticks and publish them as JSON."""

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clocks import END_EPOCH_SECONDS
from quotemill.functions.labels import PRICE_MOVEMENT, VOLATILITY_SPIKE, VOLUME_SPIKE
from quotemill.functions.payloads import to_json_object
from quotemill.functions.times import (
    EPOCH_MS_TYPE,
    floor_divide,
    floor_time,
    from_epoch_ms,
    to_epoch_ms,
)
from quotemill.operators.alerts import detect_price_alerts, detect_volume_spikes
from quotemill.operators.indicators import INDICATOR_VALUES, window_indicators
from quotemill.operators.messages import accepted, decode_ticks, filter_by_topics
from quotemill.operators.ranking import last_per_group
from quotemill.operators.skew import salted_join
from quotemill.session import cached, run_in_parallel
from quotemill.settings import (
    DEFAULT_TOPICS,
    INDICATOR_WINDOW_SECONDS,
    LIVE_WATERMARK_DELAY_MS,
    VOLUME_WINDOW_SECONDS,
    Topics,
)
from quotemill.sources.brokers import Broker, derive_message_id, parse_payload_fields
from quotemill.sources.tables import BY_DAY, AppendTable, TableLayout
from quotemill.streaming.consumer import MessageConsumer, Route
from quotemill.streaming.job import StreamJob
from quotemill.streaming.windows import WindowedJob

INDICATOR = "INDICATOR"

# event_time is unbounded epoch milliseconds. filed_at clamps it to a timestamp for partitioning.
PARSED_TICKS = TableLayout(
    """tick_id bigint, symbol string, price double, volume double, event_time bigint,
    arrived_at timestamp, filed_at timestamp""",
    partitions=BY_DAY,
    time="filed_at",
)

_ALERT_TYPES = [PRICE_MOVEMENT, VOLATILITY_SPIKE, VOLUME_SPIKE]
_PRICE_ALERT_FIELDS = ("price_change", "price", "severity")
_VOLUME_ALERT_FIELDS = ("volume", "mean_volume", "volume_ratio")


@dataclass(frozen=True)
class SignalSettings:
    """Time handling and output topic settings for the signal jobs.

    ``disorder_ms``, ``max_lead_seconds``
        Control when a window closes; see :class:`quotemill.streaming.windows.WindowedJob`.
    ``corrections``
        Recompute windows affected by late tick messages and publish the results to a corrections
        topic. Otherwise late ticks are excluded from all windows.
    ``replay``
        Timestamp signals with their last tick's event time instead of the wall clock, so that
        replayed history is recorded at its original time.
    """

    topics: Topics = DEFAULT_TOPICS
    indicator_seconds: int = INDICATOR_WINDOW_SECONDS
    volume_seconds: int = VOLUME_WINDOW_SECONDS
    disorder_ms: int = LIVE_WATERMARK_DELAY_MS
    max_lead_seconds: int | None = 10
    corrections: bool = False
    replay: bool = False

    def processed_at(self, event_ms: Column) -> Column:
        processed_ms = event_ms if self.replay else F.unix_millis(F.current_timestamp())
        return processed_ms.alias("processed_at")


LIVE_SETTINGS = SignalSettings()


def corrections_of(topic: str) -> str:
    """Return the name of the corrections topic for the windowed signals in ``topic``."""
    return f"{topic}-corrections"


class PriceAlertStream(StreamJob):
    """Publishes per-tick price movement and volatility alerts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        settings: SignalSettings = LIVE_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.settings = settings

    def prepare(self, ticks: DataFrame) -> DataFrame:
        alerts = detect_price_alerts(ticks).withColumn(
            "event_ms", to_epoch_ms("event_time")
        )
        return _build_alert_messages(alerts, _PRICE_ALERT_FIELDS, self.settings)

    def process(self, batch: DataFrame, token: str) -> None:
        self.broker.publish(batch, self.settings.topics.anomalies, token)


class WindowedSignalJob(WindowedJob):
    """Publishes at most one message per symbol and window.

    The input is either decoded ticks or rows from ``parsed_table``, which also supplies the
    previously stored ticks when a window is recomputed for a correction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        settings: SignalSettings = LIVE_SETTINGS,
        parsed_table: AppendTable | None = None,
    ):
        self.kind, self.topic, window_seconds = self.describe(settings)
        window_args = (window_seconds, settings.disorder_ms, settings.max_lead_seconds)
        super().__init__(
            spark,
            folder,
            *window_args,
            time_type="bigint" if parsed_table else "timestamp",
        )
        self.broker = broker
        self.settings = settings
        self.parsed = parsed_table

    @abstractmethod
    def describe(self, settings: SignalSettings) -> tuple[str, str, int]:
        """Return the signal's kind, output topic and window duration in seconds."""

    @abstractmethod
    def messages(self, ticks: DataFrame) -> DataFrame:
        """Build messages for complete windows, with the window number in ``bucket_start``."""

    def emit(self, ticks: DataFrame, token: str) -> None:
        self.broker.publish(self.messages(ticks), self.topic, token)

    def revise(self, late_ticks: DataFrame, token: str) -> None:
        """If enabled, publish corrections with each window's new ``message``, or null to retract.

        For a given window, the correction with the highest ``ticks`` count takes precedence.
        """
        if not (self.settings.corrections and self.parsed):
            super().revise(late_ticks, token)
            return
        window_key = ["symbol", "window_no"]
        keyed_late_ticks = late_ticks.dropna(subset=window_key).withColumn(
            "filed_at", _partition_timestamp()
        )
        stored_ticks = self.parsed.read_near(
            keyed_late_ticks, ["symbol"], self.seconds, self.seconds
        )
        with cached(
            salted_join(
                self.prepare(stored_ticks),
                keyed_late_ticks.select(*window_key).distinct(),
                window_key,
            )
        ) as ticks:
            recomputed = self.messages(ticks).selectExpr(
                "symbol", "bucket_start AS window_no", "payload"
            )
            window_stats = ticks.groupBy(*window_key).agg(
                F.count("*").alias("ticks"), F.max("tick_id").alias("tick_id")
            )
            fields = F.lit(self.kind).alias("kind"), F.parse_json("payload").alias(
                "message"
            )
            payload = to_json_object(*window_key, "ticks", *fields)
            corrections = _messages(
                window_stats.join(recomputed, window_key, "left"), F.lit(0), payload
            )
            self.broker.publish(corrections, corrections_of(self.topic), token)

    def _epoch_ms(self, time_column: str) -> Column:
        return F.col(time_column) if self.parsed else to_epoch_ms(time_column)


class IndicatorStream(WindowedSignalJob):
    """Publishes one indicator record per symbol and window."""

    def describe(self, settings: SignalSettings) -> tuple[str, str, int]:
        return INDICATOR, settings.topics.indicators, settings.indicator_seconds

    def messages(self, ticks: DataFrame) -> DataFrame:
        payload = to_json_object(
            "symbol",
            *INDICATOR_VALUES,
            "current_price",
            "price_count",
            self._epoch_ms("window_start").alias("window_start"),
            self._epoch_ms("window_end").alias("window_end"),
            self.settings.processed_at(self._epoch_ms("window_end")),
            "tick_id",
        )
        return _messages(
            window_indicators(ticks, F.col("window_no")), F.lit(0), payload
        )


class VolumeSpikeStream(WindowedSignalJob):
    """Publishes an alert when a window's last volume spikes relative to the window mean."""

    def describe(self, settings: SignalSettings) -> tuple[str, str, int]:
        return VOLUME_SPIKE, settings.topics.anomalies, settings.volume_seconds

    def messages(self, ticks: DataFrame) -> DataFrame:
        spikes = detect_volume_spikes(ticks, F.col("window_no"))
        alerts = spikes.withColumn("event_ms", self._epoch_ms("event_time"))
        return _build_alert_messages(alerts, _VOLUME_ALERT_FIELDS, self.settings)


class SignalProcessor:
    """Computes indicators and all three alert types from tick messages.

    ``intake`` parses each message once, records a receipt, publishes the per-tick alerts and writes
    the ticks to a staging table. The two windowed jobs stream from that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        settings: SignalSettings = LIVE_SETTINGS,
    ):
        self.spark = spark
        self.broker = broker
        self.settings = settings
        self.ticks = AppendTable(spark, f"{folder}/ticks", PARSED_TICKS)
        route = Route(
            [settings.topics.prices], decode_ticks, [self._alert, self._pass_on]
        )
        self.intake = MessageConsumer(spark, f"{folder}/intake", [route])
        self.windowed = (
            IndicatorStream(
                spark, f"{folder}/indicators", broker, settings, self.ticks
            ),
            VolumeSpikeStream(spark, f"{folder}/volume", broker, settings, self.ticks),
        )

    def start(self, messages: DataFrame, every: str) -> Iterator[StreamingQuery]:
        """Start all jobs on a processing-time trigger, yielding each query as soon as it starts."""
        yield self.intake.start(
            filter_by_topics(messages, *self.intake.topics), every=every
        )
        for job in self.windowed:
            yield job.start(self.ticks.stream(), every=every)

    def catch_up(self, messages: DataFrame, final: bool = False) -> Self:
        """Process all available data. If ``final`` is set, also flush the open windows."""

        def run_job(job: WindowedSignalJob) -> None:
            job.catch_up(self.ticks.stream())
            if final:
                job.flush()

        self.intake.catch_up(filter_by_topics(messages, *self.intake.topics))
        run_in_parallel(self.spark, *[partial(run_job, job) for job in self.windowed])
        return self

    def _alert(self, decoded: DataFrame, token: str) -> None:
        alerts = detect_price_alerts(
            accepted(decoded).withColumnRenamed("message_id", "tick_id")
        )
        messages = _build_alert_messages(alerts, _PRICE_ALERT_FIELDS, self.settings)
        self.broker.publish(messages, self.settings.topics.anomalies, token)

    def _pass_on(self, decoded: DataFrame, token: str) -> None:
        column_mapping = {"message_id": "tick_id", "event_ms": "event_time"}
        ticks = accepted(decoded).withColumnsRenamed(column_mapping)
        self.ticks.append(ticks.withColumn("filed_at", _partition_timestamp()), token)


def parse_published_indicators(
    messages: DataFrame, window_seconds: int = INDICATOR_WINDOW_SECONDS
) -> DataFrame:
    """Parse indicator messages into typed rows."""
    value_columns = (*INDICATOR_VALUES, "current_price")
    schema = f"""
        symbol string, {", ".join(f"{name} double" for name in value_columns)}, price_count bigint,
        window_start {EPOCH_MS_TYPE}, window_end {EPOCH_MS_TYPE}"""
    time_columns = {
        name: from_epoch_ms(F.col(name)) for name in ("window_start", "window_end")
    }
    bucket_start = floor_time("window_start", window_seconds).alias("bucket_start")
    indicators = parse_payload_fields(messages, schema).withColumns(time_columns)
    return indicators.select(
        "symbol", bucket_start, *value_columns, "price_count", *time_columns
    )


def parse_published_alerts(messages: DataFrame) -> DataFrame:
    """Parse alert messages into typed rows. Fields specific to other alert types are null."""
    schema = f"""
        tick_id bigint, alert_type string, symbol string, price_change double, price double,
        severity string, volume double, mean_volume double, volume_ratio double,
        timestamp {EPOCH_MS_TYPE}"""
    alerts = parse_payload_fields(messages, schema)
    return alerts.withColumn("event_time", from_epoch_ms(F.col("timestamp"))).drop(
        "timestamp"
    )


def summarise_signals(messages: DataFrame) -> DataFrame:
    """Return one row per indicator or alert message, with its kind, tick ID and primary value."""
    schema = """
        alert_type string, tick_id bigint, symbol string, timestamp bigint, window_end bigint,
        sma double, volume_ratio double, price_change double"""
    return parse_payload_fields(messages, schema, "topic").select(
        "topic",
        F.coalesce("alert_type", F.lit(INDICATOR)).alias("kind"),
        F.col("tick_id").alias("message_id"),
        "symbol",
        F.coalesce("timestamp", "window_end").alias("event_ms"),
        F.coalesce("sma", "volume_ratio", "price_change").alias("signal_value"),
    )


def summarise_corrected_signals(
    messages: DataFrame,
    corrections: DataFrame,
    settings: SignalSettings = LIVE_SETTINGS,
) -> DataFrame:
    """Return the :func:`summarise_signals` output after applying all corrections."""
    window_key = ["kind", "symbol", "window_no"]
    schema = (
        "kind string, symbol string, window_no bigint, ticks bigint, message string"
    )
    latest_corrections = last_per_group(
        parse_payload_fields(corrections, schema), window_key, ["ticks"]
    )

    def select_by_kind(indicator_value: Column, volume_value: Column) -> Column:
        kind = F.col("kind")
        return F.when(kind == INDICATOR, indicator_value).when(
            kind == VOLUME_SPIKE, volume_value
        )

    window_durations = (settings.indicator_seconds, settings.volume_seconds)
    window_no = select_by_kind(
        *(
            floor_divide(F.col("event_ms"), seconds * 1000)
            for seconds in window_durations
        )
    )
    # Per-tick alerts have no window. Use their ID in the join key to avoid skew on hot symbols.
    original_signals = summarise_signals(messages).withColumn(
        "window_no", F.coalesce(window_no, "message_id")
    )
    topic = select_by_kind(
        F.lit(settings.topics.indicators), F.lit(settings.topics.anomalies)
    )
    corrected = summarise_signals(
        latest_corrections.dropna().select(
            topic.alias("topic"), F.col("message").alias("payload")
        )
    )
    uncorrected = original_signals.join(
        latest_corrections, window_key, "left_anti"
    ).drop("window_no")
    return corrected.unionByName(uncorrected)


def _partition_timestamp() -> Column:
    clamped_ms = F.least(
        F.greatest("event_time", F.lit(0)), F.lit(END_EPOCH_SECONDS * 1000 - 1)
    )
    return F.timestamp_millis(clamped_ms)


def _build_alert_messages(
    alerts: DataFrame, fields: tuple[str, ...], settings: SignalSettings
) -> DataFrame:
    event_ms = F.col("event_ms")
    payload = to_json_object(
        "symbol",
        "alert_type",
        *fields,
        event_ms.alias("timestamp"),
        settings.processed_at(event_ms),
        "tick_id",
        keep_nulls=False,
    )
    return _messages(
        alerts, F.array_position(F.lit(_ALERT_TYPES), F.col("alert_type")), payload
    )


def _messages(signals: DataFrame, kind_index: Column, payload: Column) -> DataFrame:
    """Add the envelope and payload. The ID encodes the kind, as one tick can trigger every kind."""
    message_id = derive_message_id("tick_id", kind_index, part_bits=2)
    envelope = {"message_id": message_id, "message_key": F.col("symbol")}
    return signals.withColumns(envelope | {"payload": payload})
