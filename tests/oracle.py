"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("car_models", "review_comments", "labelled_comments", "model_scores", "label_updates",
          "stopword_lines", "domain_terms", "vector_lines", "word_pairs", "lookup_requests")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def assert_same(spark_df, con, sql: str, columns=None):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
