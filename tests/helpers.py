"""Comparison helpers: run expected-result SQL in DuckDB over the raw tables."""

from __future__ import annotations

import duckdb

TABLES = (
    "order_lines", "purchase_orders", "supplier_accounts", "customer_accounts",
    "nation_codes", "products", "block_groups",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows, places: int | None = None):
    """Rows as sorted tuples; doubles optionally rounded, dates as text."""
    out = []
    for r in rows:
        vals = []
        for v in tuple(r):
            if isinstance(v, float) and v != v:
                v = "NaN"
            elif isinstance(v, float) and places is not None:
                v = round(v, places)
            elif v is not None and not isinstance(v, (int, float, str, bool)):
                v = str(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_matches_sql(df, folder: str, sql: str, places: int | None = None):
    """The DataFrame equals the SQL result as a multiset, with the same column names."""
    con = duck(folder)
    res = con.execute(sql)
    expected = res.fetchall()
    names = [d[0] for d in res.description]
    assert df.columns == names
    got = normalise(df.collect(), places)
    want = normalise(expected, places)
    assert len(got) == len(want)
    assert got == want
