"""Physical plans: shuffles sit on map-side partial aggregates, joins need no re-shuffle,
and results stay exact when one applicant owns a third of the rows."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators import features
from lendlake.plans import checks, profiling
from lendlake.plans import features as plans
from lendlake.plans.deliveries import split_records
from lendlake.plans.sql import expected_sql
from tests.helpers import assert_same, duck, to_pandas


@pytest.fixture
def static_plans(spark):
    """Plans as planned before runtime re-optimisation, with no broadcast joins."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def plan_tree(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().split("\n\n\n")[0].splitlines()


def nodes_below_exchanges(df) -> list[str]:
    """The operator directly under each hash-partitioning exchange."""
    lines = plan_tree(df)
    out = []
    for i, line in enumerate(lines):
        if re.search(r"\bExchange \(\d+\)", line):
            depth = line.index("Exchange")
            for below in lines[i + 1:]:
                name = below.strip(" :|+-*")
                if below.index(name) > depth:
                    out.append(name.split(" (")[0])
                    break
    return out


AGGREGATING = [
    lambda s, d: plans.installment_features(s, d),
    lambda s, d: plans.pos_cash_features(s, d),
    lambda s, d: plans.card_utilization_features(s, d),
    lambda s, d: plans.previous_loan_features(s, d),
    lambda s, d: plans.bureau_balance_status_rollup(s, d),
    lambda s, d: plans.application_features(s, d),
    lambda s, d: checks.duplicate_row_report(s, d),
    lambda s, d: checks.check_unique_key(s, d),
    lambda s, d: profiling.column_cardinality(s, d),
    lambda s, d: profiling.target_rate_by_category(s, d),
]


@pytest.mark.parametrize("job", AGGREGATING)
def test_every_shuffle_follows_a_partial_aggregate(spark, odd, static_plans, job):
    below = nodes_below_exchanges(job(spark, odd))
    assert below and all(b in ("HashAggregate", "SortAggregate", "ObjectHashAggregate") for b in below), below


def test_modeling_table_joins_reuse_the_aggregates_partitioning(spark, odd, static_plans):
    below = nodes_below_exchanges(plans.build_modeling_table(spark, odd))
    # the only exchanges that are not on a partial aggregate feed the credit-to-balance join
    assert below.count("Filter") + below.count("Project") <= 1, below
    assert len(below) <= 14


def test_exact_with_a_hot_applicant_and_a_block_of_copies(spark, odd, tmp_path):
    # made-up skew: one applicant receives half as many extra rows as the table has,
    # a third of them exact copies of a single payment
    pay = spark.read.parquet(f"{odd}/installments_payments.parquet")
    n = pay.count()
    hot = pay.limit(n // 3).withColumn("sk_id_curr", F.lit(100002).cast("long"))
    copies = pay.limit(1).crossJoin(spark.range(n // 6).select()).withColumn("sk_id_curr", F.lit(100002).cast("long"))
    skewed = pay.unionByName(hot).unionByName(copies)
    out = f"{tmp_path}/installments_payments.parquet"
    skewed.write.parquet(out)
    share = skewed.filter(F.col("sk_id_curr") == 100002).count() / skewed.count()
    assert share > 0.33
    got = to_pandas(features.installment_features(spark.read.parquet(out)))
    con = duck(odd)
    con.execute(f"CREATE OR REPLACE VIEW installments_payments AS SELECT * FROM read_parquet('{out}')")
    want = con.execute(expected_sql("installment_features")).df()
    assert_same(got, want, ["sk_id_curr"])


def test_delivered_records_are_shuffled_only_to_remove_copies(spark, static_plans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    parents = spark.range(100_000).withColumnRenamed("id", "loan")  # too many to broadcast
    staged = spark.sql("SELECT string(id) loan, string(id % 2) amount, string(null) malformed_line FROM range(99990, 100003)")
    clean, aside = split_records(staged.union(staged), T.StructType.fromDDL("loan long, amount long"), link="loan", parent_keys=parents)
    operators = " ".join(plan_tree(clean))
    assert operators.count(" Exchange (") == 1 and "SortMergeJoin" not in operators
    assert sorted(map(tuple, clean.collect())) == [(i, i % 2) for i in range(99990, 100000)]
    assert sorted(map(tuple, aside.collect())) == [("orphan", i, i % 2) for i in range(100000, 100003)]
