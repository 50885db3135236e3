"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.model.tables import SCHEMAS
from hireloom.session import HOT_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from hireloom.sources.database import Database
from hireloom.specs import load_sql_spec


@dataclass
class Run:
    """The result of a completed job, with its input and output tables."""

    result: DataFrame
    source: str
    target: str | None

    @cached_property
    def before(self) -> Database:
        """The input tables read by the job."""
        return Database(self.result.sparkSession, self.source)

    @cached_property
    def after(self) -> Database:
        """The output tables published by the job."""
        return Database(self.result.sparkSession, self.target)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Return a table's declared schema as a PyArrow schema."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a table as one Parquet file; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema=arrow_schema(table)), path)


def write_database(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a database with the given rows, leaving the other tables empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def stored(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows from a plain Parquet directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_keyed_row(row_id: str, **values) -> dict:
    """Build a row with the given ID and an upstream ID derived from it."""
    return {"id": row_id, "airtable_id": f"L{row_id}", **values}


def sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return sorted(row[column] for row in records(df.select(column)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique key to one column's value, or to a tuple of several."""
    rows = records(df)
    values = [tuple(row[name] for name in columns) for row in rows]
    values_by_key = {
        row[key]: value[0] if len(value) == 1 else value
        for row, value in zip(rows, values, strict=True)
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 7)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(map(_to_comparable, value))
    if isinstance(value, dict):
        return tuple((name, _to_comparable(value[name])) for name in sorted(value))
    return value


def _to_multiset(rows: Iterable[dict]) -> Counter:
    return Counter(map(_to_comparable, rows))


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[dict]) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = _to_multiset(records(actual))
    expected_counts = _to_multiset(
        records(expected) if isinstance(expected, DataFrame) else expected
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows such as {sorted(unexpected, key=repr)[:2]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:2]}"
    )


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly these rows, given as tuples in column order."""
    assert_same_rows(
        actual, [dict(zip(actual.columns, row, strict=True)) for row in expected]
    )


def assert_unchanged(run: Run, *tables: str) -> None:
    """Assert that a job left the rows of the given tables unchanged."""
    for table in tables:
        assert_same_rows(run.after[table], run.before[table])


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql_spec(actual: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that a job's result matches the output of its SQL spec on the same tables."""
    expected = run_sql(data_dir, load_sql_spec(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes Spark reads from files during an action."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    # Disable vectored reads, which would bypass the bytesRead counter.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = statistics.getLong("bytesRead")
        action()
        return statistics.getLong("bytesRead") - bytes_before


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total data size of its shuffle exchanges in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def lower_size_limits(spark: SparkSession, max_rows: int):
    """Lower the row thresholds so small inputs exercise the code paths for skewed groups."""
    return settings(
        spark, {HOT_GROUP_ROWS_SETTING: str(max_rows), TASK_ROWS_SETTING: str(max_rows)}
    )
