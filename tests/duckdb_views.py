"""Run DuckDB SQL over a folder of the landed tables."""

import duckdb

TABLES = ["manifest_lines", "manifest_files", "voyages", "ports", "roster_lines"]


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()
