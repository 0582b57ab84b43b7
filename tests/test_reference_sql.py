"""Every job with reference SQL returns exactly what the SQL states, at sf0.01."""

import os

import duckdb
import pytest

from quotaflow import jobs
from quotaflow.plans.sql import oracle_queries
from quotaflow.sources.tables import TABLES
from tests.compare import assert_same, duck_rows, spark_rows

ORACLES = oracle_queries()


def _duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = _duck(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, duck = dataset
    df = getattr(jobs, name)(spark, folder)
    con_rows = duck_rows(duck, ORACLES[name])
    cols = [d[0] for d in duck.execute(ORACLES[name]).description]
    assert cols == df.columns, f"{name}: column names differ: {cols} vs {df.columns}"
    assert_same(spark_rows(df), con_rows, name)
