"""Job name -> independent DuckDB statement of its result."""

from shopstar.jobs.duckdb_sql import statements


def oracle_queries() -> dict[str, str]:
    return statements()
