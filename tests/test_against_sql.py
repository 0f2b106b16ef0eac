"""Each query that has DuckDB SQL beside it must return the same rows as that SQL."""

from __future__ import annotations

import pytest

from kpiforge.plans import diagnose, governance, measure, operations, prepare, sql
from tests.helpers import assert_same_rows, duckdb_result

PLAN_MODULES = [prepare, measure, diagnose, governance, operations]

# Outputs rounded to four places from medians of two values: the two engines
# may round the same binary value differently in the last place.
LAST_DIGIT = {"detect_anomalies": 1.01e-4}


def plan_function(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("sample", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, name, sample, request):
    raw_dir = request.getfixturevalue(sample)
    expected = duckdb_result(raw_dir, sql.statement(name))
    actual = plan_function(name)(spark, raw_dir).toPandas()
    assert_same_rows(actual, expected, tol=LAST_DIGIT.get(name, 1e-6))
