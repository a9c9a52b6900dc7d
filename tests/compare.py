"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["block_feed", "chain_blocks", "chain_txs", "tx_inputs", "tx_outputs", "address_ledger",
          "graph_tx_vertices", "graph_input_edges", "graph_output_edges"]


def norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", round(v, 8))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", Decimal(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def same_rows(df, root: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    cols, expected = duck(root, sql)
    got = [tuple(r) for r in df.select(*cols).collect()] if set(cols) <= set(df.columns) else None
    if got is None:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    a = [tuple(norm(x) for x in r) for r in got]
    b = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        return a == b, f"{len(a)} vs {len(b)} rows"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    return False, f"spark-only {list((ca - cb).items())[:3]} sql-only {list((cb - ca).items())[:3]} ({len(a)} vs {len(b)})"
