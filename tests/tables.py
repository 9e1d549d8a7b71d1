"""The test-data folders and DuckDB views of their tables."""

from __future__ import annotations

import os
from pathlib import Path

TABLES = (
    "shop_orders",
    "order_lines",
    "order_webhooks",
    "commerce_transactions",
    "balance_transactions",
    "booking_webhooks",
    "appointments",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (`sf0.001`, `sf0.01`, `sf0.1`, `odd`) below TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_views(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
