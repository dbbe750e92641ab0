"""Per-applicant features: one row per applicant from each history table.

Every history is reduced to one row per ``sk_id_curr`` before any join.  Exact
copies are removed with ``dropDuplicates`` (combined map-side, so a block of
copies costs one row per task); per-applicant aggregates also combine
map-side, so an applicant owning a large share of the history (a pooled
servicing account) never lands whole in one task.  The aggregates come out
hash-partitioned on ``sk_id_curr``, so the final left joins need no further
shuffle of the aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "sk_id_curr"
DAYS_PLACEHOLDER = 365243  # a day count meaning "no date"
DAYS_PER_YEAR = 365.25


def _clean(c: Column) -> Column:
    """NULL for NULL or NaN."""
    return F.when(~F.isnan(c), c)


def _ratio(num: str, den: str) -> Column:
    """num / den; NULL when either part is missing or the divisor is zero."""
    return F.try_divide(_clean(F.col(num)), _clean(F.col(den)))


# --------------------------------------------------------------------------
# Applications
# --------------------------------------------------------------------------

def single_version_rows(df: DataFrame, key: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, conflicting_keys) for rows grouped by ``key``.

    A key whose rows are all equal on ``columns`` (default: every column)
    keeps one row; a key with two or more different rows goes to
    ``conflicting_keys``.  One aggregate per key keeps the smallest and largest
    row; they are equal exactly when all the key's rows are the same.  The key
    column is projected from the aggregate itself, so the result stays
    hash-partitioned on it and later joins on the key need no new shuffle.
    """
    columns = columns or df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    per_key = (df.filter(F.col(key).isNotNull())
               .groupBy(key).agg(F.min(row).alias("lo"), F.max(row).alias("hi")))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    kept = per_key.filter(same).select(
        *[F.col(key) if c == key else F.col(f"lo.`{c}`").alias(c) for c in columns])
    return kept, per_key.filter(~same).select(key)


def unique_applicant_rows(apps: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: exact copies count once, keys with differing rows are dropped."""
    return single_version_rows(apps, key)[0]


def application_features(apps: DataFrame, with_label: bool = True) -> DataFrame:
    """Ratios of amounts, ages in years, score mean and missing count."""
    rows = unique_applicant_rows(apps)
    ext = [F.col(f"ext_source_{i}") for i in (1, 2, 3)]
    ext_present = [_clean(e) for e in ext]
    n_missing = sum((e.isNull().cast("int") for e in ext_present), F.lit(0))
    ext_sum = F.aggregate(F.array(*ext_present), F.lit(0.0),
                          lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    days_employed = F.col("days_employed")
    cols = [F.col(KEY)]
    if with_label:
        cols.append(F.col("target"))
    cols += [
        "name_contract_type", "code_gender", "name_income_type", "name_education_type",
        "amt_income_total", "amt_credit",
        _ratio("amt_credit", "amt_income_total").alias("credit_income_ratio"),
        _ratio("amt_annuity", "amt_income_total").alias("annuity_income_ratio"),
        _ratio("amt_annuity", "amt_credit").alias("annuity_credit_ratio"),
        _ratio("amt_goods_price", "amt_credit").alias("goods_credit_ratio"),
        (-F.col("days_birth") / DAYS_PER_YEAR).alias("age_years"),
        F.when(days_employed != DAYS_PLACEHOLDER, -days_employed / DAYS_PER_YEAR).alias("employed_years"),
        *ext,
        F.when(n_missing < 3, ext_sum / (F.lit(3) - n_missing)).alias("ext_source_mean"),
        n_missing.cast("int").alias("n_ext_missing"),
    ]
    return rows.select(*cols)


# --------------------------------------------------------------------------
# Credit bureau
# --------------------------------------------------------------------------

def bureau_balance_rollup(balance: DataFrame) -> DataFrame:
    """One row per bureau credit: months, late, closed and unknown months, worst delay.

    Months are first reduced to one row per (credit, month) - which also makes
    exact copies harmless - then per credit.
    """
    status = F.trim(F.col("status"))
    digit = F.when(status.rlike("^[0-5]$"), status.cast("int"))
    months = balance.groupBy("sk_id_bureau", "months_balance").agg(
        F.max(F.when(status.isin("1", "2", "3", "4", "5"), 1).otherwise(0)).alias("late"),
        F.max(F.when(status == "C", 1).otherwise(0)).alias("closed"),
        F.max(F.when(status == "X", 1).otherwise(0)).alias("unknown"),
        F.max(digit).alias("worst"))
    return months.groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.min("months_balance").alias("first_month"),
        F.max("months_balance").alias("last_month"),
        F.sum("late").cast("bigint").alias("n_late_months"),
        F.sum("closed").cast("bigint").alias("n_closed_months"),
        F.sum("unknown").cast("bigint").alias("n_unknown_months"),
        F.max("worst").alias("worst_status"))


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Credits at other lenders and their monthly status, per applicant."""
    rollup = bureau_balance_rollup(balance)
    credits = bureau.select(KEY, "sk_id_bureau", "credit_active", "amt_credit_sum",
                            "amt_credit_sum_debt", "amt_credit_max_overdue")
    joined = credits.join(rollup, "sk_id_bureau", "left")
    active = F.lower(F.trim(F.col("credit_active"))) == "active"
    agg = joined.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bureau_n_credits"),
        F.count_if(active).alias("bureau_n_active"),
        F.sum("amt_credit_sum").alias("bureau_credit_sum"),
        F.sum("amt_credit_sum_debt").alias("bureau_debt_sum"),
        F.max("amt_credit_max_overdue").alias("bureau_max_overdue"),
        F.coalesce(F.sum("n_months"), F.lit(0)).cast("bigint").alias("bureau_n_months"),
        F.sum("n_late_months").alias("__late"),
        F.max("worst_status").alias("bureau_worst_status"))
    return agg.select(
        KEY, "bureau_n_credits", "bureau_n_active", "bureau_credit_sum", "bureau_debt_sum",
        F.try_divide(F.col("bureau_debt_sum"), F.col("bureau_credit_sum")).alias("bureau_debt_ratio"),
        "bureau_max_overdue", "bureau_n_months",
        F.try_divide(F.col("__late").cast("double"), F.col("bureau_n_months")).alias("bureau_late_month_share"),
        "bureau_worst_status")


# --------------------------------------------------------------------------
# Earlier applications at this lender
# --------------------------------------------------------------------------

def previous_loan_features(previous: DataFrame) -> DataFrame:
    """Count, outcome shares, mean credit and latest outcome per applicant."""
    status = F.col("name_contract_status")
    latest = F.struct(F.col("days_decision"), F.col("sk_id_prev"))
    return previous.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("prev_n"),
        (F.count_if(status == "Approved") / F.count(F.lit(1))).alias("prev_share_approved"),
        (F.count_if(status == "Refused") / F.count(F.lit(1))).alias("prev_share_refused"),
        F.avg("amt_credit").alias("prev_mean_credit"),
        F.max_by(status, latest).alias("prev_latest_status"))


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """Loans, months and days past due of point-of-sale and cash loans."""
    rows = pos.dropDuplicates()
    per_loan = rows.groupBy(KEY, "sk_id_prev").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("sk_dpd").alias("max_dpd"),
        F.count_if(F.col("sk_dpd") > 0).alias("dpd_months"))
    return per_loan.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("pos_n_loans"),
        F.sum("months").cast("bigint").alias("pos_n_months"),
        F.max("max_dpd").alias("pos_max_dpd"),
        (F.sum("dpd_months") / F.sum("months")).alias("pos_dpd_month_share"))


# --------------------------------------------------------------------------
# Instalment payments
# --------------------------------------------------------------------------

INSTALMENT = ["sk_id_prev", "num_instalment_version", "num_instalment_number"]


def instalment_partials(payments: DataFrame) -> DataFrame:
    """Per (applicant, instalment): payment counts, lateness and amounts.

    These partials merge by addition (and max), so the applicant summary can be
    rebuilt from any set of them, batch or incremental.
    """
    late = F.col("days_entry_payment") - F.col("days_instalment")
    return payments.groupBy(KEY, *INSTALMENT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(late).alias("paid_rows"),
        F.count_if(late > 0).alias("late_rows"),
        F.sum(F.when(late.isNotNull(), F.greatest(late, F.lit(0.0)))).alias("late_days"),
        F.max(late).alias("max_late"),
        F.sum("amt_payment").alias("paid"),
        F.max("amt_instalment").alias("due"),
        F.count_if(F.col("amt_payment").isNull()).alias("unpaid"))


def summarize_instalments(partials: DataFrame) -> DataFrame:
    """The applicant summary from per-instalment partials."""
    agg = partials.groupBy(KEY).agg(
        F.sum("rows").cast("bigint").alias("inst_n_payments"),
        F.count(F.lit(1)).alias("inst_n_instalments"),
        F.sum("late_rows").alias("__late"),
        F.sum("paid_rows").alias("__paid_rows"),
        F.sum("late_days").alias("__late_days"),
        F.max("max_late").alias("inst_max_days_late"),
        F.sum("paid").alias("__paid"),
        F.sum("due").alias("__due"),
        F.sum("unpaid").cast("bigint").alias("inst_n_unpaid"))
    return agg.select(
        KEY, "inst_n_payments", "inst_n_instalments",
        F.try_divide(F.col("__late").cast("double"), F.col("__paid_rows")).alias("inst_late_share"),
        F.try_divide(F.col("__late_days"), F.col("__paid_rows")).alias("inst_mean_days_late"),
        "inst_max_days_late",
        F.try_divide(F.col("__paid"), F.col("__due")).alias("inst_paid_over_due"),
        "inst_n_unpaid")


def installment_features(payments: DataFrame) -> DataFrame:
    """Late share, days late and paid over due per applicant."""
    return summarize_instalments(instalment_partials(payments.dropDuplicates()))


# --------------------------------------------------------------------------
# Credit cards
# --------------------------------------------------------------------------

def card_utilization_features(cards: DataFrame) -> DataFrame:
    """Mean, max and latest balance over limit, and over-limit share."""
    rows = cards.dropDuplicates()
    limit = F.col("amt_credit_limit_actual")
    util = F.try_divide(F.col("amt_balance"), limit.cast("double"))
    latest = F.struct(F.col("months_balance"), F.col("sk_id_prev"))
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("card_n_months"),
        F.avg(util).alias("card_mean_utilization"),
        F.max(util).alias("card_max_utilization"),
        F.max_by(util, latest).alias("card_latest_utilization"),
        F.try_divide(F.count_if((limit > 0) & (F.col("amt_balance") > limit)).cast("double"),
                     F.count_if(limit > 0)).alias("card_over_limit_share"))


# --------------------------------------------------------------------------
# The modeling table
# --------------------------------------------------------------------------

COUNT_COLUMNS = (
    "bureau_n_credits", "bureau_n_active", "bureau_n_months", "prev_n", "pos_n_loans",
    "pos_n_months", "inst_n_payments", "inst_n_instalments", "inst_n_unpaid", "card_n_months",
)


def history_features(bureau: DataFrame, balance: DataFrame, previous: DataFrame, pos: DataFrame,
                     payments: DataFrame, cards: DataFrame) -> list[DataFrame]:
    return [bureau_features(bureau, balance), previous_loan_features(previous),
            pos_cash_features(pos), installment_features(payments),
            card_utilization_features(cards)]


def feature_table(app_features: DataFrame, histories: list[DataFrame]) -> DataFrame:
    """Application features, then each history summary; absent history counts are 0."""
    out = app_features
    for h in histories:
        out = out.join(h, KEY, "left")
    return out.select(*[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in COUNT_COLUMNS else F.col(c)
        for c in out.columns])
