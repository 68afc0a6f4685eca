"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

TAPE_TABLES = ("production_tape", "lease_register_tape", "organization_tape", "wellbore_tape", "production_update_tape")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.date() if value.time() == datetime.time(0) else value
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TAPE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def differences(spark_df, sql: str, tables_dir: str, limit: int = 5) -> list[str]:
    """Empty when both sides hold the same rows (order ignored); else a short description."""
    columns, expected = duckdb_rows(sql, tables_dir)
    if list(spark_df.columns) != columns:
        return [f"columns differ: spark {spark_df.columns} vs sql {columns}"]
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got == want:
        return []
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return [f"{sum(got.values())} vs {sum(want.values())} rows", f"only in spark: {extra}", f"only in sql: {missing}"]
