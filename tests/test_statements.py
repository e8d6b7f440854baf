"""Every job with a DuckDB statement of its result must agree with it exactly,
on the small tables and on the copy with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from logflow.plans.catalog import JOBS
from logflow.plans.sql import load_all_sql

from .frames import diff, duck_connect, duck_rows, spark_rows

STATEMENTS = load_all_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck_connect(data_dir), STATEMENTS[name], df.columns)
    assert got == want, diff(got, want)


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)
