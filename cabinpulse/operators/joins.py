"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cabinpulse.sizing import fits_broadcast, shuffle_partitions

_SALTS_PER_PARTITION = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, salting the join keys with a hash of ``salt_by``.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. ``rows`` is scanned twice, the first time only to find its salted keys.
    """
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if the stored lookup table is small enough, otherwise fall back to ``salted_join``."""
    if fits_broadcast(stored):
        return rows.join(broadcast(stored), list(keys), how)
    return salted_join(rows, stored, keys, salt_by, how)
