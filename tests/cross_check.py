"""Compare a Spark result with a DuckDB statement over the same tables."""

from pathlib import Path

import duckdb
import pytest

from pumphouse.queries import sql


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        location = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{location}'")
    return connection


def assert_matches_sql(result_df, connection, statement_name):
    """Assert that types and rows match on the SQL statement's columns, within a float tolerance."""
    connection.execute(
        f"CREATE OR REPLACE TABLE expected AS {sql.statement(statement_name)}"
    )
    expected_types = [row[:2] for row in connection.sql("DESCRIBE expected").fetchall()]
    connection.register(
        "actual", result_df.select(*[name for name, _ in expected_types]).toArrow()
    )
    actual_types = [row[:2] for row in connection.sql("DESCRIBE actual").fetchall()]
    assert (
        actual_types == expected_types
    ), f"Spark gives {actual_types}, SQL {expected_types}"

    def except_all(left, right):
        return connection.sql(
            f"FROM {left} EXCEPT ALL FROM {right} ORDER BY ALL"
        ).fetchall()

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-11)
            if isinstance(value, float)
            else value
        )

    extra = except_all("actual", "expected")
    missing = [
        tuple(map(approx_if_float, row)) for row in except_all("expected", "actual")
    ]
    assert extra == missing, f"Only in Spark: {extra[:3]}\nOnly in SQL: {missing[:3]}"
