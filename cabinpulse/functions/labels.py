"""Satisfaction labels derived from survey responses and predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, when

# Maps each valid survey response to its binary label.
ANSWER_LABELS = {"satisfied": 1, "neutral or dissatisfied": 0}

DECISION_THRESHOLD = 0.5

_PADDING = r"\p{IsWhite_Space}*+"


def encode_label(raw_label: Column) -> Column:
    """Encode a response as 1 or 0, ignoring case and surrounding Unicode whitespace. Invalid values become null."""
    text = raw_label.cast("string")
    # Fast path: match unpadded values by equality, which is much cheaper than a regex.
    return coalesce(
        *[when(lower(text) == value, label) for value, label in ANSWER_LABELS.items()],
        *[
            when(text.rlike(rf"(?i)\A{_PADDING}{value}{_PADDING}\z"), label)
            for value, label in ANSWER_LABELS.items()
        ],
    )


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability exceeds ``DECISION_THRESHOLD``, otherwise 0. Nulls are preserved."""
    return (probability > DECISION_THRESHOLD).cast("int")
