"""Tests that compaction, even if interrupted, preserves rows for readers, retries and streams."""

from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pytest

from quotemill.plans.stores import history_compaction_job
from quotemill.sources.inputs import read_table
from quotemill.sources.tables import AppendTable
from quotemill.streaming.compaction import PRICE_HISTORY, TableMaintenance
from quotemill.streaming.job import AppendJob
from tests.support import timestamp_at, create_input_df, collect_rows, make_tick

SECONDS_PER_DAY = 86_400
MARCH = date(2025, 3, 1)


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/table", PRICE_HISTORY)


@pytest.fixture
def add(spark, table):
    """Return a function that appends one February and one March tick with token ``batch_id``."""

    def append_batch(batch_id: int) -> None:
        table.append(
            create_input_df(
                spark,
                "ticks",
                [make_tick(batch_id, 0), make_tick(-batch_id, SECONDS_PER_DAY)],
            ),
            str(batch_id),
        )

    return append_batch


def ids(table: AppendTable) -> list[int]:
    return sorted(
        row["tick_id"] for row in collect_rows(table.read()) if row["tick_id"] > 0
    )


def test_closed_month_compacts_to_one_file_and_retries_stay_idempotent(
    table, add, tmp_path
):
    for batch_id in (1, 2, 3):
        add(batch_id)
    leaf_dirs = table.compact(MARCH).leaves()
    assert table.compact(MARCH).leaves() == leaf_dirs
    add(4)
    table.compact(MARCH).prune()
    add(1)

    assert ids(table) == [1, 2, 3, 4]
    assert len(list(tmp_path.glob("table/yyyymm=202502/*/*.parquet"))) == 1
    assert len(list(tmp_path.glob("table/yyyymm=202503/*"))) == 4


def test_stream_reads_rows_exactly_once_across_compactions(spark, table, add, tmp_path):
    sink_table = AppendTable(spark, f"{tmp_path}/copy", PRICE_HISTORY)
    for batch_id in (1, 2):
        add(batch_id)
        AppendJob(spark, f"{tmp_path}/follower", sink_table).catch_up(
            table.compact(MARCH).stream()
        )
    assert ids(sink_table) == [1, 2]


def test_prune_skips_leaf_dirs_written_by_other_runs(spark, table, add):
    add(1)
    reopened_table = (
        AppendTable(spark, table.folder.path, PRICE_HISTORY).compact(MARCH).prune()
    )
    assert [path.rpartition("/")[2] for path in reopened_table.superseded()] == [
        "batch=1"
    ]


def test_maintenance_only_touches_data_consumed_by_all_streams(table, add):
    maintenance = TableMaintenance([table], pause=timedelta(0))

    def count_leaf_dirs_after_maintenance(last_batch_time: datetime) -> int:
        maintenance.run_if_due(
            [Mock(lastProgress=Mock(timestamp=last_batch_time.isoformat()))]
        )
        return len(table.leaves())

    add(1)
    add(2)
    assert (
        count_leaf_dirs_after_maintenance(datetime.now(UTC))
        == count_leaf_dirs_after_maintenance(timestamp_at())
        == 4
    )
    assert count_leaf_dirs_after_maintenance(datetime.now(UTC)) == 6
    assert count_leaf_dirs_after_maintenance(datetime.now(UTC)) == 2
    assert ids(table) == [1, 2]
