"""The fixed default-probability model used for scoring and its explanations.

logit = -1.0 - 3.0 * ext_source_mean + 0.1 * credit_income_ratio
        + 0.5 * inst_late_share, with a missing input replaced by 0.5, 3.0 and
0.0 respectively; probability = 1 / (1 + exp(-logit)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = -1.0
# (feature, coefficient, value used when the feature is missing)
COEFFICIENTS = (
    ("ext_source_mean", -3.0, 0.5),
    ("credit_income_ratio", 0.1, 3.0),
    ("inst_late_share", 0.5, 0.0),
)


def filled(feature: str, fill: float) -> Column:
    c = F.col(feature).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(fill)).otherwise(c)


def logit() -> Column:
    """The model's log-odds over the columns of the row."""
    out = F.lit(INTERCEPT)
    for feature, coef, fill in COEFFICIENTS:
        out = out + F.lit(coef) * filled(feature, fill)
    return out


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score(features: DataFrame, key: str = "sk_id_curr") -> DataFrame:
    """key, probability for every row."""
    return features.select(key, probability(logit()).alias("probability"))
