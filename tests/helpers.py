import math
import os

import duckdb
from pyspark.sql import types as T

TABLES = [
    "tightening_sheet", "loosening_sheet", "credit_gap", "total_credit", "debt_service_ratio",
    "residential_property_price", "commercial_property_price", "effective_exchange_rate",
    "central_bank_policy_rate", "country_scope", "feed_manifest",
]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def double_columns(df):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
