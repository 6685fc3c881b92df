"""Every job with reference SQL returns exactly the rows its SQL states, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from playlake.operators.sql import available, reference_sql
from playlake.plans import jobs

from .conftest import data_dir, duck_for, rows_of, sql_rows

NAMES = available()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_dir(f)) for f in FOLDERS if os.path.isdir(data_dir(f))}


def test_every_reference_sql_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, f"{n}_job")]
    assert missing == []


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, ducks, name, folder):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, f"{name}_job")(spark, data_dir(folder))
    cols, want = sql_rows(ducks[folder], reference_sql(name))
    assert df.columns == cols
    assert rows_of(df) == want
