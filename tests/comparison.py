"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callblotter.definitions import load_sql_definitions
from callblotter.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the data folder's tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(query))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow_table(result).columns)))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_definition(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the output of the job's SQL definition."""
    actual = to_arrow_table(df)
    expected = to_arrow_table(run_sql(data_dir, load_sql_definitions()[job_name]))
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}\nexpected {expected.schema}"
    assert_same_rows(actual, collect_rows(expected))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows its Parquet scans output after pruning and data skipping."""
    aqe_key = "spark.sql.adaptive.enabled"
    conf = df.sparkSession.conf
    conf.set(aqe_key, False)
    try:
        replanned_df = df.select("*")
        replanned_df.collect()
    finally:
        conf.unset(aqe_key)
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
