"""Every job that states its result as SQL must equal that SQL on the small tables,
including the table copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from tests.sql_check import compare, duck, job_sql_pairs

PAIRS = job_sql_pairs()


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(f"{data_root}/{name}") for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_equals_sql(spark, data_root, connections, module, job, dataset):
    mod = importlib.import_module(module)
    df = getattr(mod, job)(spark, f"{data_root}/{dataset}")
    ok, detail = compare(df, connections[dataset], getattr(mod, job.upper() + "_SQL"))
    assert ok, detail
