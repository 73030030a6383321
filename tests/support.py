"""Shared test helpers for locating tables, running DuckDB queries and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tonemill.operators.small_tables import from_records
from tonemill.sources.tables import SCHEMAS


def get_sample_tables_dir(scale: str) -> str:
    """Return the sample table directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micros: int = 0
) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, second, micros, tzinfo=timezone.utc)


def create_df(spark, schema: str, *rows) -> DataFrame:
    """Create a small DataFrame from tuples, or from scalars for a single-column schema."""
    columns = StructType.fromDDL(schema).names
    tuples = rows if len(columns) > 1 else [(row,) for row in rows]
    return from_records(
        spark, [dict(zip(columns, row, strict=True)) for row in tuples], schema
    )


def evaluate(spark, column_fn, values, value_type: str = "string") -> list:
    """Apply a Column-to-Column function to the values and return the results in input order."""
    df = create_df(spark, f"place int, value {value_type}", *enumerate(values))
    result_df = df.select("place", column_fn(df.value).alias("result"))
    return [result for _, result in to_sorted_tuples(result_df)]


def create_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as one Parquet file and return the directory."""
    for name, records in tables.items():
        pq.write_table(create_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def append_table_file(folder: Path, name: str, rows: pa.Table | list[dict]) -> str:
    """Append a Parquet file to a streaming source table and return the tables directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
    staging_path = table_dir / "_incoming"
    pq.write_table(arrow_table, staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def read_table_records(tables: str, name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def get_reference_sql(job) -> str | None:
    """Return a built-in job's reference SQL from its sibling `_sql` module, if any."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(query: str, tables: str) -> pa.Table:
    """Run a query in DuckDB, registering each table in the `tables` directory as a view."""
    with duckdb.connect() as conn:
        for path in Path(tables).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(query).arrow().read_all()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    return in_order(tuple(record.values()) for record in records(result))


def in_order(rows) -> list[tuple]:
    """Sort tuples with nulls first, rounding floats in the sort key to ignore floating-point error."""

    def sort_key(value):
        return value is not None, round(value, 7) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates, with a tolerance for floats."""
    actual, expected = (
        r if isinstance(r, pa.Table) else r.toArrow() for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_same_value, got, wanted)), (got, wanted)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark) -> Iterator[Counter]:
    """Collect input and shuffle metrics for this thread's jobs in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage for job in jobs for stage in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isDefined():
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics["rows_read"] += stage.inputRecords()
            metrics["rows_shuffled"] += stage.shuffleWriteRecords()
            metrics["bytes_shuffled"] += stage.shuffleWriteBytes()


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
