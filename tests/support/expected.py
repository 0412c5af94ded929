"""Expected results, computed by running the reference SQL statements in DuckDB."""

from functools import cache
from pathlib import Path

import duckdb

from shelfdrift.plans import sql


@cache
def sql_result(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement on the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql.build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
