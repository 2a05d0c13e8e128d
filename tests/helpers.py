import datetime
import decimal
import math

import duckdb

TABLES = ["datasets", "runs", "search_space", "component_aliases", "external_runs",
          "labelled_rows", "upload_cells", "arrivals"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, sql_result, rel: float = 1e-9):
    columns, expected = sql_result
    cols = list(spark_df.columns)
    assert list(columns) == cols, (list(columns), cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for x, y in zip(got, want):
        for u, v in zip(x, y):
            if isinstance(u, (float, int)) and isinstance(v, (float, int)) \
                    and not isinstance(u, bool) and not isinstance(v, bool):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
