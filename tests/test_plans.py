"""Physical plans: lookup tables are broadcast, scans read only needed columns,
and batch jobs outside the user-function jobs run no Python."""

from __future__ import annotations

import pytest

from keyloom.plans import addresses, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_join_shuffles_the_union_once(spark, sf001):
    """Without busy keys one shuffle of all rows by key feeds the scan, and nothing is joined."""
    df = addresses.customer_address_enrich(spark, sf001)
    df.count()
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    assert len([line for line in lines if "Exchange hashpartitioning(_k" in line]) == 1
    assert not any("Join" in line for line in lines)
