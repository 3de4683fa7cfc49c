"""Readers and writers for Parquet and CSV tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from cabinpulse.functions.columns import named, nan_to_null, text_columns
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources import files

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def handle_missing_table(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Log a warning and return an empty DataFrame, or raise ``FileNotFoundError`` if no schema is given."""
    if schema is None:
        raise FileNotFoundError(f"No table at {path}")
    logger.warning("No table at %s; going on with an empty one", path)
    return create_local_dataframe(spark, [], schema)


def read_parquet(
    spark: SparkSession, path: str, if_absent: StructType | None = None
) -> DataFrame:
    """Read a Parquet path. If it is missing, return an empty DataFrame with schema ``if_absent``, or raise if unset."""
    return (
        spark.read.parquet(path)
        if files.exists(spark, path)
        else handle_missing_table(spark, path, if_absent)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, if_absent: StructType | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), if_absent)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Nulls, NaNs and empty strings are written as empty fields."""
    empty_to_null = {name: nullif(named(name), lit("")) for name in text_columns(df)}
    nan_to_null(df).withColumns(empty_to_null).write.mode("overwrite").options(
        **_CSV_DIALECT, lineSep="\n"
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read CSV files in the ``write_csv`` format, failing on a header mismatch or a malformed field.

    Fields may contain line breaks, so each file is read by a single task. The writer produces one file per partition.
    """
    if not files.exists(spark, path):
        return handle_missing_table(spark, path, schema if missing_ok else None)
    reader = spark.read.schema(schema).options(**_CSV_DIALECT, lineSep="\n")
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
