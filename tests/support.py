"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import get_sql_statement
from quotemill.sources.inputs import SCHEMAS

START_TIME = datetime(2025, 2, 28, tzinfo=UTC)
TOLERANCE = 1e-9

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Subtracting nearly equal numbers loses precision, so scale the tolerance by their magnitude.
_SCALE_COLUMNS = {
    "macd": ("sma", "close_price"),
    "macd_line": ("ema_26",),
    "macd_signal": ("ema_26",),
    "bollinger_lower": ("sma",),
    "volatility": ("high_price",),
}
_UNIT_SCALE = ("correlation", "intercept", "slope", "forecast", "median_change")


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_tick(
    tick_id: int, seconds: float, price: float | None = 10.0, **overrides
) -> dict:
    """Build a valid, on-time tick and apply any field ``overrides``."""
    return {
        "tick_id": tick_id,
        "symbol": "AAAUSDT",
        "price": price,
        "price_change": 1.0,
        "volume": 100.0,
        "high": 20.0,
        "low": 5.0,
        "event_time": timestamp_at(seconds),
        "source": "alder_websocket",
        "partition_no": 0,
        "arrived_at": timestamp_at(seconds),
    } | overrides


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs, resetting them to their defaults on exit."""
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema. Missing fields are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_column_by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a key-to-value dictionary, asserting that the keys are unique."""
    rows = collect_rows(df.select(key_column, value_column))
    values = {row[key_column]: row[value_column] for row in rows}
    assert len(values) == len(rows)
    return values


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without using stdout, which threads share."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, plan_name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the plan's reference SQL run in DuckDB on the same tables."""
    expected = run_sql(str(data_dir), get_sql_statement(plan_name))
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), collect_rows(expected))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        mismatches = [
            column
            for column in expected_row
            if not _value_matches(column, actual_row[column], expected_row)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def _row_sort_key(row: dict) -> str:
    return repr(
        [
            (column, row[column])
            for column in sorted(row)
            if not isinstance(row[column], float)
        ]
    )


def _value_matches(column: str, actual, row: dict) -> bool:
    expected = row[column]
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(expected):
        return math.isnan(actual)
    scales = [
        abs(row.get(scale_column) or 0)
        for scale_column in _SCALE_COLUMNS.get(column, ())
    ]
    scale = max(scales, default=float(column in _UNIT_SCALE))
    return math.isclose(
        actual, expected, rel_tol=TOLERANCE, abs_tol=1e-3 * TOLERANCE * scale
    )
