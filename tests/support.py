"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tamiz.runtime import create_small_df

NAN, INF = math.nan, math.inf

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_df(spark, schema, *rows):
    """Build a DataFrame; single-column rows may be passed as scalars."""
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def collect_column(df, name):
    return [row[name] for row in df.collect()]


def write_table(data_dir, table, records, part=None):
    """Write dict records as a Parquet input table or one of its part files. Missing columns are written as null."""
    path = Path(data_dir) / f"{table.name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def read_records(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def assert_rows(actual, expected, rel=1e-9, abs_tol=1e-12):
    """Assert that two collections of rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, rel, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over a data directory and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        spark_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(row):
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        float(f"{value:.7g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
