"""Column expression helpers shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    sequence,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections reuse its result instead of recomputing it."""
    return explode(array(value))


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def word_windows(words: Column, size: int) -> Column:
    """Return all sliding windows (n-grams) of ``size`` words, joined by spaces. Shorter input yields one window."""
    starts = sequence(lit(0), greatest(F.size(words) - size, lit(0)))
    return transform(
        starts,
        lambda start: concat_ws(" ", *[get(words, start + i) for i in range(size)]),
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
