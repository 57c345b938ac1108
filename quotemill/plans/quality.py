"""Data quality checks: parsing, timestamps, constraints, duplicates and late data."""

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import lateness, messages, quality, rejections, screening
from quotemill.session import (
    run_in_parallel,
    materialise_to_parquet,
    apply_json_settings,
    ensure_parallelism,
    new_work_folder,
)
from quotemill.settings import LIVE_WATERMARK_DELAY_MS
from quotemill.sources.inputs import (
    SCHEMAS,
    has_table,
    find_missing_columns,
    read_table,
    stream_table,
    resolve_topics,
)
from quotemill.sources.tables import BY_MONTH, KeyedTable, TableLayout
from quotemill.streaming.consumer import TopicProgress
from quotemill.streaming.dedup import TickDedup

# Datasets required by the serving layer, mapped to the timestamp column used to measure freshness.
REQUIRED_DATASETS = {
    "ticks": "event_time",
    "indicator_inbox": "processed_at",
    "alert_inbox": "event_time",
    "price_aggregates": "window_end",
}

QUARANTINE = TableLayout(
    "message_id bigint, reason string, bad_field string, payload string, deliveries bigint"
)
SCREENED_TICKS = TableLayout(
    f"{SCHEMAS['ticks']}, median_price double, verdict string",
    order=("symbol", "event_time"),
    partitions=BY_MONTH,
)


def parse_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price topic into typed ticks, with defaults for missing fields.

    One row per accepted message, ignoring redeliveries. A missing numeric field gets its default,
    but a null or unparseable one invalidates the message; ``tick_dead_letters`` stores those.
    """
    return messages.parsed_ticks(_read_tick_messages(spark, data_dir))


def tick_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the tick messages that cannot be parsed, each with its reason and payload.

    One row per invalid message with its delivery count, so that it can be fixed and
    replayed. A rerun overwrites the table at ``output``.
    """
    quarantine = KeyedTable(
        spark, output or new_work_folder(spark, "quarantine"), QUARANTINE
    )
    return quarantine.replace(
        messages.build_dead_letters(_read_tick_messages(spark, data_dir))
    ).read()


def message_faults_by_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors for the signal processor and each store, per topic and reason.

    Shows which producer needs fixing, and why a message is in one store but not the other.
    """
    return rejections.count_errors_by_consumer(
        _log(spark, data_dir), resolve_topics(spark, data_dir)
    )


def message_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit producer timestamps, classifying them as milliseconds, seconds or unusable.

    One row per topic and timestamp type, with the range of times that the analytics history would
    store. It falls back to the arrival time when a timestamp is unusable.
    """
    return messages.audit_timestamps(ensure_parallelism(_log(spark, data_dir)))


def price_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price table constraint that a tick would violate.

    One row per tick and violated rule; valid ticks produce no rows. The rules cover nulls, lengths,
    signs, decimal overflow, and keys that duplicate an earlier tick.
    """
    return quality.find_constraint_violations(read_table(spark, data_dir, "ticks"))


def quote_screening_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen ticks for price outliers and stuck feeds; keep valid ticks and quarantine the rest.

    A price is an outlier when it is over 1.5% from the median of its neighbours, and a feed is
    stuck on its eighth consecutive identical quote. A rerun overwrites the ``sound`` and
    ``quarantine`` tables at ``output``. Returns every tick's verdict.
    """
    output = output or new_work_folder(spark, "screening")
    screened = materialise_to_parquet(
        screening.screen_ticks(read_table(spark, data_dir, "ticks"))
    )

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        return KeyedTable(spark, f"{output}/{name}", SCREENED_TICKS).replace(df).read()

    is_valid = F.col("verdict") == screening.VALID_VERDICT
    valid_ticks, quarantined_ticks = run_in_parallel(
        spark,
        lambda: overwrite_table("sound", screened.filter(is_valid)),
        lambda: overwrite_table("quarantine", screened.filter(~is_valid)),
    )
    return valid_ticks.union(quarantined_ticks).select(
        "tick_id", "symbol", "median_price", "verdict"
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the history store and the keyed price table.

    One row per symbol and day. Each ``appended`` quote had an invalid price (``refused``), was the
    first for its key (``keyed``), or duplicated a key with the same price (``resent``) or a
    different one (``corrected``).
    """
    return quality.reconcile_stores(read_table(spark, data_dir, "ticks"))


def dataset_freshness(
    spark: SparkSession, data_dir: str, fail_on_missing: bool = False
) -> DataFrame:
    """Report each required dataset's row count and latest timestamps.

    A missing dataset or column emits a warning, or fails the run if ``fail_on_missing`` is set.
    """
    missing = [
        name for name in REQUIRED_DATASETS if not has_table(spark, data_dir, name)
    ]
    problems = [f"{data_dir} lacks the data sets {missing}"] if missing else []
    for name in REQUIRED_DATASETS:
        if name not in missing and (
            columns := find_missing_columns(spark, data_dir, name)
        ):
            problems.append(f"{name} lacks the columns {columns}")
    if problems and fail_on_missing:
        raise FileNotFoundError("; ".join(problems))
    for problem in problems:
        warnings.warn(problem, stacklevel=2)

    def build_report(name: str, time_column: str) -> DataFrame:
        is_present = name not in missing
        df = read_table(spark, data_dir, name) if is_present else spark.range(0)
        return quality.profile_dataset(df, time_column).select(
            F.lit(name).alias("dataset"),
            F.lit(is_present).alias("present"),
            F.when(F.lit(is_present), F.col("row_count")).alias("row_count"),
            "newest_time",
            "newest_arrival",
        )

    return reduce(
        DataFrame.union,
        [build_report(*dataset) for dataset in REQUIRED_DATASETS.items()],
    )


def late_tick_audit(
    spark: SparkSession, data_dir: str, allowed_ms: int = LIVE_WATERMARK_DELAY_MS
) -> DataFrame:
    """List the ticks that exceed the allowed lateness of the live windows.

    Each tick is compared with the maximum event time previously delivered by its broker partition.
    One row per tick that is more than ``allowed_ms`` behind.
    """
    return lateness.filter_late_ticks(read_table(spark, data_dir, "ticks"), allowed_ms)


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that each candidate watermark delay would drop, to help tune the delay.

    One row per source, window length and delay. A tick is dropped when its partition's watermark
    has already reached the end of its window.
    """
    return lateness.count_dropped_ticks_by_delay(read_table(spark, data_dir, "ticks"))


def topic_progress_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counters of processed, skipped and faulty deliveries per topic and partition.

    A delivery is faulty unless it is a single JSON object, and skipped if its topic has no
    consumer. The ``counters`` table can be read after every micro-batch.
    """
    job = TopicProgress(
        spark,
        output or new_work_folder(spark, "progress"),
        resolve_topics(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).counters.read()


def tick_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate producer retries in the tick stream, preserving corrections.

    Duplicates match on symbol, time, source and every numeric value. The first occurrence is
    written to the ``kept`` table, and the rest are dropped however late they arrive.
    """
    job = TickDedup(spark, output or new_work_folder(spark, "dedup"))
    deduplicated = job.catch_up(stream_table(spark, data_dir, "ticks")).kept.read()
    return deduplicated.select(
        "tick_id", "symbol", "event_time", "source", "price", "arrived_at"
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_json_settings(spark)
    return read_table(spark, data_dir, "topic_messages")


def _read_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        messages.filter_by_topics(
            _log(spark, data_dir), resolve_topics(spark, data_dir).prices
        )
    )
