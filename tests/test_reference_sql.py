"""Every query with reference SQL returns what the SQL returns, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from martkit.plans import contacts, control, orders, periods, person, snapshots
from martkit.plans.sql import reference_sql
from martkit.streaming import jobs as streams
from tests.compare import assert_same

MODULES = (person, contacts, control, snapshots, orders, periods, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(name)(spark, data_dir), data_dir, SQL[name])
