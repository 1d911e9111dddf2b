"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from mergewise.plans import dataset_sql, jobs
from mergewise.sources import response_sql
from mergewise.plans import sql as reference_sql
from tests.conftest import assert_same_rows, duck_views, sf_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _statement(name: str) -> str:
    if name in dataset_sql.REFERENCE_SQL:
        return dataset_sql.REFERENCE_SQL[name]
    if name in response_sql.REFERENCE_SQL:
        return response_sql.REFERENCE_SQL[name]
    return reference_sql.load(name)


NAMES = reference_sql.names() + sorted(dataset_sql.REFERENCE_SQL) + sorted(response_sql.REFERENCE_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    df = getattr(jobs, name)(spark, root)
    con = duck_views(root)
    rel = con.execute(_statement(name))
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert df.columns == duck_cols, (df.columns, duck_cols)
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows)
