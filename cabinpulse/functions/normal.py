"""The standard normal quantile function (inverse CDF), which Spark does not provide."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import least, log, signum, sqrt

# Coefficients of the Odeh and Evans (1974) rational approximation, in ascending powers. Its error is below 2e-8.
_NUMERATOR = (
    -0.322232431088,
    -1.0,
    -0.342242088547,
    -0.204231210245e-1,
    -0.453642210148e-4,
)
_DENOMINATOR = (
    0.993484626060e-1,
    0.588581570495,
    0.531103462366,
    0.103537752850,
    0.38560700634e-2,
)


def normal_quantile(probability: Column) -> Column:
    """Approximate the standard normal inverse CDF. ``probability`` must be strictly between 0 and 1."""
    root = sqrt(-2 * log(least(probability, 1 - probability)))
    return signum(probability - 0.5) * (
        root + _polynomial(_NUMERATOR, root) / _polynomial(_DENOMINATOR, root)
    )


def _polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients)
    )
