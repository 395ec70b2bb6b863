"""Every query that ships reference SQL matches it on two table sets."""

from __future__ import annotations

import pytest

from pitwall.plans import jobs, reports, timing, warehouse
from pitwall.plans.sql import reference_sql
from tests.helpers import assert_matches_sql

SQL = reference_sql()


def plan(name):
    for module in (warehouse, timing, jobs, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(plan(name)(spark, root), root, SQL[name])
