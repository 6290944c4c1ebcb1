"""Each feed job against its reference SQL, run by DuckDB over the same Parquet files."""

import datetime as dt
import decimal
from pathlib import Path

import duckdb
import pytest

from tests.conftest import data_dir
from vaultline.plans import jobs

SQL_DIR = Path(jobs.__file__).parent / "sql"
# Jobs whose function name says more than the published name.
FUNCTION = {"hash_entity": "hash_entity_keys", "hash_key": "hash_link_keys", "hash_diff": "hash_diff_customers"}
TABLES = ["cust_extract", "order_extract", "order_line_extract", "cust_marketing", "events"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    src = data_dir(folder)
    df = getattr(jobs, FUNCTION.get(name, name))(spark, src)
    res = _duck(src).execute((SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
