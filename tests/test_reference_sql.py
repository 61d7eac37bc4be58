"""Every batch job against its DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from keyloom.plans import  bank, logs, words
from tests.oracle import assert_matches_sql


def test_rejects_match_reference_sql(spark, sf001):
    result = bank.bank_balance_rejects(spark, sf001)
    assert_matches_sql(result.select("seq", "key", "value"), bank.BANK_BALANCE_REJECTS_SQL, sf001)
    assert result.where("reason IS NULL").count() == 0
