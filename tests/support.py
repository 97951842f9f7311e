"""Test helpers for comparing results with DuckDB queries and inspecting query plans."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.schemas import INPUTS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return rows as dicts, converting timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value):
        if isinstance(value, datetime) and value.tzinfo is not None:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order and tolerating float summation error."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    floats = [value for value in row.values() if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float) and math.isfinite(wanted):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return repr(got) == repr(wanted)


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
