"""Every job that has reference SQL beside it must agree with DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import assert_same_rows, duck

MODULES = [
    "spendlens.plans.ledger_jobs",
    "spendlens.plans.forecast_jobs",
    "spendlens.plans.similarity_jobs",
    "spendlens.plans.insight_jobs",
    "spendlens.plans.upload_jobs",
    "spendlens.plans.stream_jobs",
    "spendlens.plans.model_jobs",
    "spendlens.plans.review_jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if getattr(getattr(mod, job, None), "__module__", None) == name:
                    out.append(pytest.param(getattr(mod, job), getattr(mod, attr), id=job))
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, small_dir, odd_dir, folder, job, sql):
    data_dir = small_dir if folder == "small" else odd_dir
    df = job(spark, data_dir)
    res = duck(data_dir).execute(sql)
    cols = [c[0] for c in res.description]
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], res.fetchall(), cols)
