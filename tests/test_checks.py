"""Pre-load checks."""

import pytest
from lendlake.plans import checks as plans
from lendlake.plans.sql import expected_sql
from tests.helpers import assert_same, duck, to_pandas


@pytest.mark.parametrize("name,key", [("check_unique_key", ["n_rows"]), ("orphan_history_rows", ["link"]),
                                      ("duplicate_row_report", ["table_name"]),
                                      ("check_column_constraints", ["column_name", "rule"])])
def test_matches_expected_sql(spark, odd, name, key):
    got = to_pandas(getattr(plans, name)(spark, odd))
    want = duck(odd).execute(expected_sql(name)).df()
    assert_same(got, want, key)


def test_duplicate_report_against_duckdb(spark, odd):
    got = {r.table_name: r for r in plans.duplicate_row_report(spark, odd).collect()}
    con = duck(odd)
    for name in ("application_train", "bureau_balance", "installments_payments"):
        n, d = con.execute(f"SELECT (SELECT count(*) FROM {name}), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))").fetchone()
        assert (got[name].n_rows, got[name].n_distinct_rows) == (n, d)
