"""Run the SQL equivalents of the queries in DuckDB."""

from __future__ import annotations

import duckdb

from specimill.sources.tables import SCHEMAS, table_path


def run_sql(statement, folder):
    """Run a SQL statement on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()
