"""Every job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_dir
from dictforge.plans import catalog, dictionary, history, layouts, legacy, models, products, trade
from dictforge.plans.reference_sql import reference_sql, reference_sql_names
from dictforge.sources.tables import SCHEMAS, table_path
from dictforge.streaming import latest_state

JOB_MODULES = (dictionary, catalog, models, trade, legacy, latest_state, layouts, products, history)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(sf_dir, t)}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_sql_names()])
def test_matches_reference_sql(spark, name, folder):
    sf_dir = data_dir(folder)
    result = job(name)(spark, sf_dir)
    expected = duck(sf_dir).execute(reference_sql(name))
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert result.columns == exp_cols, f"{name}: columns {result.columns} vs {exp_cols}"
    assert_same_rows(result.collect(), exp_rows, name)
