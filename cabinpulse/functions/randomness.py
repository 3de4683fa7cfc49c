"""Deterministic pseudorandom numbers generated by hashing row values.

Unlike ``rand``, they do not depend on partitioning, row order or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from cabinpulse.functions.columns import quoted

_FRACTION_BITS = 52


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null indicators are included because Spark's hash skips nulls."""
    return expr(
        f"xxhash64({', '.join(f'{quoted(name)}, isnull({quoted(name)})' for name in columns)})"
    )


def random_bits(key: Column, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt into 64 pseudorandom bits. Different salts give independent streams."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    mantissa = shiftrightunsigned(random_bits(key, seed, salt), 64 - _FRACTION_BITS)
    return (mantissa + 0.5) / float(2**_FRACTION_BITS)
