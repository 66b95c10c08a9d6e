"""Shared test helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import get_sql_definition
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_regionkey int",
    "customer": "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
}
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as Parquet with its declared schema, filling missing columns with null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_table_rows(spark: SparkSession, path: Path) -> list[Row]:
    """Return the current rows of a job's output table."""
    return StoredTable.open(spark, str(path)).read().collect()


def get_final_plan(df: DataFrame) -> str:
    """Run `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = sorted(result.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(map(_same, got, want)), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(
    result: DataFrame, analysis: Callable, data_dir: str
) -> None:
    """Assert that the column names, types and rows match the SQL definition of `analysis`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_sql_definition(analysis))
        expected_dtypes = list(
            zip(
                expected.columns,
                (DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types),
            )
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_rows(result, expected.fetchall())
