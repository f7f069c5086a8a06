"""Helpers to write test inputs and to compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starweave import filesystem, schema
from starweave.operators import histories, ratings
from starweave.sources.literals import create_small_df

TABLE_COLUMNS = {
    "train_ratings": schema.RATINGS_SCHEMA,
    "val_ratings": schema.RATINGS_SCHEMA,
    "test_pairs": schema.REQUESTS_SCHEMA,
    "user_profiles": f"line_no bigint, {schema.USER.profile_fields}",
    "business_profiles": f"line_no bigint, {schema.BUSINESS.profile_fields}",
    "rating_feed": schema.FEED_SCHEMA,
    "rating_lines": schema.LINES_SCHEMA,
    "pair_lines": schema.LINES_SCHEMA,
    "user_lines": schema.LINES_SCHEMA,
    "business_lines": schema.LINES_SCHEMA,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_before_commit(table: str = ""):
    """Simulate a crash between data write and commit for table paths ending in ``table``."""
    return _crash_at_commit(table, committed=False)


def crash_after_commit(table: str = ""):
    """Simulate a crash immediately after a commit for table paths ending in ``table``."""
    return _crash_at_commit(table, committed=True)


@contextmanager
def _crash_at_commit(table: str, committed: bool) -> Iterator[None]:
    original_write_text = filesystem.write_text

    def write_text_with_crash(spark: SparkSession, path: str, text: str) -> None:
        should_crash = f"{table}/_commits/" in path
        if committed or not should_crash:
            original_write_text(spark, path, text)
        if should_crash:
            raise SimulatedCrash(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_text", write_text_with_crash)
        yield


def write_parquet(path: Path, rows: Iterable[tuple], schema_ddl: str) -> str:
    """Write the rows as one Parquet file and return its path."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_dataset(dataset_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table and return the directory. Omitted tables are written empty."""
    for name, schema_ddl in TABLE_COLUMNS.items():
        write_parquet(dataset_dir / f"{name}.parquet", tables.get(name, []), schema_ddl)
    return str(dataset_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_csv_output(output_dir: Path, header: str) -> list[tuple]:
    """Read ``(id, id, value)`` rows from CSV part files in file order, checking each header."""
    rows = []
    for part_file in sorted(output_dir.glob("part-*")):
        actual_header, *lines = part_file.read_text(encoding="utf-8").splitlines()
        assert actual_header == header
        rows += [
            (*ids, float(value)) for *ids, value in (line.split(",") for line in lines)
        ]
    return rows


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """``(user, business, stars)`` rows as ratings, numbered in order."""
    return create_small_df(
        spark, [(n, *row) for n, row in enumerate(rows, 1)], schema.RATINGS_SCHEMA
    )


def make_requests_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """``(user, business)`` pairs as requests, numbered in order."""
    return create_small_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs, 1)], schema.REQUESTS_SCHEMA
    )


def run_duckdb_query(
    query: str, dataset_dir: str | Path
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset directory and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs have the same rows in any order, with a float tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, dataset_dir: str | Path):
    """Assert that the DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_duckdb_query(query, dataset_dir)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, rows)


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
