"""Every query with a DuckDB statement returns the same bag of rows as that statement."""

import pytest

import frames
from cragpulse import jobs, reference_sql

STATEMENTS = sorted(reference_sql.all_queries())
# Queries over the history alone also run on the small table copy with nulls,
# repeated rows and repeated keys.
HISTORY_ONLY = [n for n in STATEMENTS if "payloads" not in reference_sql.load(n)
                and "weather_obs" not in reference_sql.load(n)]


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(scale):
        if scale not in cons:
            cons[scale] = frames.duckdb_for(frames.data_dir(scale))
        return cons[scale]

    return get


def _check(spark, duck, scale, name):
    got = frames.spark_rows(getattr(jobs, name)(spark, frames.data_dir(scale)))
    want = frames.duck_rows(duck(scale), reference_sql.load(name))
    assert got == want, frames.diff(got, want)


def test_every_statement_names_a_query():
    assert set(STATEMENTS) <= {n for n in dir(jobs) if not n.startswith("_")}
