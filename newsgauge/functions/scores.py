"""Expressions for interpreting ``prob_fake`` and converting logits to probabilities."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    forall,
    get,
    lit,
    size,
    try_divide,
    when,
)

# The sentinel score for posts awaiting classification, the decision threshold, and the two labels.
PENDING = -1.0
FAKE_THRESHOLD = 0.85
FAKE = "Fake"
TRUE = "True"

# Zero-based index of the "fake" class in a classifier's logits.
FAKE_CLASS = 1


@cache
def probability() -> Column:
    """Cast ``prob_fake`` to double, the type used for comparisons and sums."""
    return col("prob_fake").cast("double")


@cache
def is_pending() -> Column:
    return col("prob_fake").isNull() | (col("prob_fake") == PENDING)


@cache
def is_scored() -> Column:
    """Return true for a valid probability and false for pending, NaN and out-of-range values."""
    return col("prob_fake").isNotNull() & probability().between(0, 1)


@cache
def is_fake() -> Column:
    """Return true for valid scores strictly above the threshold, including the float nearest 0.85."""
    return is_scored() & (probability() > FAKE_THRESHOLD)


@cache
def is_true() -> Column:
    return is_scored() & (probability() <= FAKE_THRESHOLD)


@cache
def valid_score() -> Column:
    """Return ``prob_fake`` for scored rows and null otherwise. Always use this for averages."""
    return when(is_scored(), col("prob_fake"))


@cache
def label() -> Column:
    """Return the predicted label for ``prob_fake``, or null for unscored rows."""
    return when(is_scored(), when(probability() > FAKE_THRESHOLD, FAKE).otherwise(TRUE))


def pending_columns() -> dict[str, Column]:
    """Return the three score columns for a post awaiting classification."""
    return {
        "prob_fake": lit(PENDING).cast("float"),
        "prediction": lit(None).cast("string"),
        "last_checked": lit(None).cast("timestamp"),
    }


def pending_where(condition: Column) -> dict[str, Column]:
    """Return the three score columns, reset to pending for rows matching ``condition``."""
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in pending_columns().items()
    }


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds (the difference between two class logits) to a probability."""
    return 1 / (1 + exp(-log_odds))


def are_finite_logits(logits: Column) -> Column:
    """Return true if there are at least two logits and none is null, NaN or infinite."""
    all_finite = forall(
        logits, lambda logit: logit.isNotNull() & (F.abs(logit) < float("inf"))
    )
    return logits.isNotNull() & (size(logits) >= 2) & all_finite


def softmax_share(logits: Column, index: int = FAKE_CLASS) -> Column:
    """Return the softmax probability of class ``index``, using logit differences for stability."""
    class_logit = get(logits, index).cast("double")
    exp_sum = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - class_logit)
    )
    return try_divide(lit(1.0), exp_sum)
