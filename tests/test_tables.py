"""Test output tables, brokers and working directories."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.operators.quotes import filter_last_hours
from quotemill.session import KEY_BUCKETS_SETTING, get_shared_folder
from quotemill.sources.brokers import (
    KafkaBroker,
    derive_message_id,
    from_kafka_records,
    to_kafka_records,
)
from quotemill.sources.tables import (
    BY_DAY,
    BY_HOUR_AND_BUCKET,
    BY_MONTH,
    AppendTable,
    KeyedTable,
    TableLayout,
)
from tests.support import (
    timestamp_at,
    collect_column_by_key,
    create_input_df,
    collect_rows,
    settings,
    make_tick,
)

SCHEMA_DDL = (
    "tick_id bigint, symbol string, price double, event_time timestamp, note string"
)
MONTHLY_LAYOUT = TableLayout(SCHEMA_DDL, ("symbol", "event_time"), BY_MONTH)
DAILY_LAYOUT = TableLayout(SCHEMA_DDL, ("symbol", "event_time"), BY_DAY)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def ticks(spark):
    return lambda *rows: create_input_df(spark, "ticks", rows)


def test_append_writes_sorted_monthly_partitions_and_is_idempotent_per_token(
    spark, ticks, tmp_path
):
    rows = [
        make_tick(i, (i * 7919) % (2 * SECONDS_PER_DAY), symbol="ZYX"[i % 3])
        for i in range(60)
    ]
    table = AppendTable(spark, str(tmp_path / "odd [name]"), MONTHLY_LAYOUT)
    table.append(ticks(*rows), "first").append(ticks(*rows), "first")

    assert collect_column_by_key(table.read(), "tick_id", "note") == dict.fromkeys(
        range(60)
    )
    partition_names = {folder.name for folder in Path(table.folder.path).iterdir()}
    assert partition_names == {"yyyymm=202502", "yyyymm=202503"}
    for file in tmp_path.rglob("*.parquet"):
        sort_keys = [
            (row["symbol"], row["event_time"])
            for row in collect_rows(pq.ParquetFile(file).read())
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("limit", [0, 10])
def test_read_near_prunes_out_of_range_day_partitions(
    spark, ticks, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("quotemill.sources.tables.BROADCAST_PROBE_ROWS", limit)
    table = AppendTable(spark, str(tmp_path), DAILY_LAYOUT)
    table.append(
        ticks(
            make_tick(1, 0),
            make_tick(2, SECONDS_PER_DAY - 5),
            make_tick(3, SECONDS_PER_DAY),
            make_tick(4, 3 * SECONDS_PER_DAY),
        ),
        "old",
    )
    table.append(ticks(make_tick(5, SECONDS_PER_DAY)), "new")

    nearby_df = table.read_near(
        ticks(make_tick(9, SECONDS_PER_DAY + 5)),
        ["symbol"],
        before=10,
        unless_from="new",
    )
    assert sorted(row["tick_id"] for row in collect_rows(nearby_df)) == [2, 3]
    assert not [file for file in nearby_df.inputFiles() if "day=3" in file]


def test_read_near_skips_rows_between_sparse_probes(spark, ticks, tmp_path):
    stored_df = ticks(
        make_tick(1, 0),
        make_tick(2, 0, symbol="OTHER"),
        make_tick(3, 500),
        make_tick(4, 999, symbol=None),
    )
    table = AppendTable(spark, str(tmp_path), DAILY_LAYOUT).append(stored_df)
    nearby_df = table.read_near(
        ticks(make_tick(8, 0), make_tick(9, 999, symbol=None)), ["symbol"]
    )
    assert sorted(row["tick_id"] for row in collect_rows(nearby_df)) == [1, 4]


def test_time_ranges_prune_partitions(spark, ticks, tmp_path):
    for layout in (MONTHLY_LAYOUT, DAILY_LAYOUT):
        folder = tmp_path / layout.partitions[-1]
        table = AppendTable(spark, str(folder), layout).append(
            ticks(make_tick(1, 0), make_tick(2, 2 * SECONDS_PER_DAY))
        )
        # Corrupt the February partition so the query fails unless it is pruned.
        for file in folder.glob("yyyymm=202502/**/*.parquet"):
            file.write_bytes(b"not parquet")
        recent_df = filter_last_hours(
            table.read(with_partitions=True), timestamp_at(2 * SECONDS_PER_DAY), 6
        )
        assert [row["tick_id"] for row in collect_rows(recent_df)] == [2]


def test_upsert_rewrites_only_affected_partitions_and_keeps_latest_record(
    spark, ticks, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), DAILY_LAYOUT)
    key_columns = ["symbol", "event_time"]
    order_columns = ["tick_id"]
    table.upsert(
        ticks(
            make_tick(5, 0, 1.0),
            make_tick(6, 1, 2.0),
            make_tick(7, SECONDS_PER_DAY, 3.0),
        ),
        "a",
        key_columns,
        order_columns,
    )
    table.upsert(
        ticks(make_tick(4, 0, 9.0), make_tick(8, 1, None)),
        "b",
        key_columns,
        order_columns,
    )

    assert collect_column_by_key(table.read(), "tick_id", "price") == {
        5: 1.0,
        8: None,
        7: 3.0,
    }
    assert len(list(tmp_path.glob("yyyymm=202503/day=1/version=*"))) == 1


def test_single_row_upsert_rewrites_one_bucket_of_one_hour(spark, ticks, tmp_path):
    layout = TableLayout(SCHEMA_DDL, ("symbol", "event_time"), BY_HOUR_AND_BUCKET)
    key_columns = ["symbol", "event_time"]
    order_columns = ["tick_id"]
    rows = [make_tick(i, i * 10) for i in range(SECONDS_PER_DAY // 10)]
    with settings(spark, {KEY_BUCKETS_SETTING: "4"}):
        KeyedTable(spark, str(tmp_path), layout).upsert(
            ticks(*rows), "load", key_columns, order_columns
        )
    table = KeyedTable(spark, str(tmp_path), layout)
    table.upsert(ticks(make_tick(10**6, 5000, 77.0)), "fix", key_columns, order_columns)

    rewritten_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*fix/*.parquet")
    ]
    assert 0 < sum(rewritten_row_counts) < len(rows) / 60
    prices = collect_column_by_key(table.read(), "event_time", "price")
    assert prices == {row["event_time"]: 10.0 for row in rows} | {
        timestamp_at(5000): 77.0
    }


def test_initial_load_is_sorted_and_uses_one_rename_per_month(spark, ticks, tmp_path):
    layout = TableLayout(SCHEMA_DDL, ("symbol", "event_time"), BY_HOUR_AND_BUCKET)
    table = KeyedTable(spark, str(tmp_path), layout)
    key_columns = ["symbol", "event_time"]
    table.folder.publish = Mock(wraps=table.folder.publish)
    rows = [
        make_tick(i, SECONDS_PER_DAY + 9000 - i * 100, symbol="ZYX"[i % 3])
        for i in range(180)
    ]
    table.upsert(ticks(*rows), "load", key_columns, ["tick_id"])

    assert (table.folder.publish.call_count, len(table.leaves())) == (2, 6)
    assert table.read().count() == len(rows)
    for file in tmp_path.rglob("*.parquet"):
        sort_keys = [
            (row["symbol"], row["event_time"])
            for row in collect_rows(pq.ParquetFile(file).read())
        ]
        assert sort_keys == sorted(sort_keys)
    for token in "ab":
        table.upsert(ticks(rows[0]), token, key_columns, ["tick_id"])
    assert len(list(tmp_path.rglob("version=*_load"))) == 5


def test_empty_initial_load_of_unpartitioned_table_creates_version(
    spark, ticks, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), TableLayout(SCHEMA_DDL))
    table.upsert(ticks(), "empty", ["symbol"], ["tick_id"])
    assert table.was_written_by("empty") and table.read().isEmpty()

    table.upsert(ticks(make_tick(1, 0)), "next", ["symbol"], ["tick_id"])
    assert collect_column_by_key(table.read(), "tick_id", "price") == {1: 10.0}
    assert [path.rpartition("_")[2] for path in table.superseded()] == ["empty"]


def test_read_since_prunes_earlier_partitions(spark, ticks, tmp_path):
    table = AppendTable(spark, str(tmp_path), DAILY_LAYOUT)
    table.append(
        ticks(
            make_tick(1, 0),
            make_tick(2, 9 * SECONDS_PER_DAY),
            make_tick(3, 10 * SECONDS_PER_DAY),
        )
    )
    assert (
        len(table.read(since=timestamp_at(10 * SECONDS_PER_DAY).date()).inputFiles())
        == 1
    )


def test_derive_message_id_raises_on_overflow(spark):
    ids_df = spark.range(2**43 - 1, 2**43 + 1)
    assert (
        ids_df.limit(1).select(derive_message_id("id", F.lit(2**20 - 1))).first()[0]
        == 2**63 - 1
    )
    with pytest.raises(PySparkException, match="does not fit in 43 bits"):
        ids_df.select(derive_message_id("id", F.lit(0))).collect()


def test_replace_clears_partitions_missing_from_new_data(spark, ticks, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DAILY_LAYOUT).replace(
        ticks(make_tick(1, 0), make_tick(2, SECONDS_PER_DAY))
    )
    assert collect_column_by_key(
        table.replace(ticks(make_tick(3, SECONDS_PER_DAY))).read(), "tick_id", "price"
    ) == {3: 10.0}
    assert table.replace(ticks()).read().count() == 0


def test_run_deletes_only_its_own_superseded_versions(spark, ticks, tmp_path):
    KeyedTable(spark, str(tmp_path), TableLayout(SCHEMA_DDL)).replace(
        ticks(make_tick(0, 0)), "earlier-run"
    )
    table = KeyedTable(spark, str(tmp_path), TableLayout(SCHEMA_DDL))
    for token in "abc":
        table.replace(ticks(make_tick(1, 0, symbol=token)), token)

    assert collect_column_by_key(table.read(), "tick_id", "symbol") == {1: "c"}
    assert [path.rpartition("_")[2] for path in table.superseded()] == [
        "earlier-run",
        "b",
    ]


def test_shared_folder_must_be_configured_on_cluster():
    spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)

    spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(spark) == "hdfs:///shared"


def test_kafka_record_conversion_round_trips(spark):
    records_df = spark.createDataFrame(
        [
            (b"A", "é".encode(), "t", 0, 7, timestamp_at()),
            (None, None, "t", 1, 7, timestamp_at()),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert len(collect_column_by_key(messages_df, "message_id", "arrived_at")) == 2
    assert collect_column_by_key(to_kafka_records(messages_df), "key", "value") == {
        "A": "é",
        None: None,
    }


def test_kafka_options_can_be_overridden(spark):
    broker = KafkaBroker(spark, "broker.example:9092", options={"kafka.acks": "1"})
    assert broker.source_options("a", "b")["subscribe"] == "a,b"
    assert broker.source_options("a")["startingOffsets"] == "latest"
    assert broker.sink_options("a")["kafka.acks"] == "1"
