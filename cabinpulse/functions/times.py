"""Lossless conversion between temporal types and integers, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from cabinpulse.functions.columns import columns_of_type, named

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def time_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, TimestampType, TimestampNTZType, DateType)


def temporal_to_numeric(df: DataFrame) -> DataFrame:
    """Convert dates to days and timestamps to microseconds since the Unix epoch."""
    converters = {
        DateType(): unix_date,
        TimestampType(): unix_micros,
        TimestampNTZType(): lambda ts: (
            (ts - expr(_EPOCH)).cast("decimal(24, 6)") * 1_000_000
        ).cast("long"),
    }
    return df.withColumns(
        {
            name: converters[df.schema[name].dataType](named(name))
            for name in time_columns(df)
        }
    )


def numeric_to_type(value: Column, data_type: DataType) -> Column:
    """Invert ``temporal_to_numeric`` for temporal types, or apply a plain cast for any other type."""
    match data_type:
        case DateType():
            return date_from_unix_date(value.cast("int"))
        case TimestampType():
            return timestamp_micros(value.cast("long"))
        case TimestampNTZType():
            return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * value.cast("long")
    return value.cast(data_type)
