"""Read the raw passenger surveys from SQLite or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cabinpulse.schema import EXPORT_HEADERS, SURVEYS
from cabinpulse.sources import sqlite
from cabinpulse.sources.tables import handle_missing_table, read_parquet

DEFAULT_TABLE = "airline_data"


def is_database(path: str) -> bool:
    return path.endswith((".db", ".sqlite", ".sqlite3"))


def read_surveys(
    spark: SparkSession, path: str, table: str = DEFAULT_TABLE, missing_ok: bool = False
) -> DataFrame:
    """All rows at ``path``. Headers of the airline's export, such as 'Flight Distance', get their names here.

    ``table`` names the table in a database. An absent source is an error, or with ``missing_ok`` an empty table.
    """
    fallback_schema = SURVEYS if missing_ok else None
    if not is_database(path):
        df = read_parquet(spark, path, fallback_schema)
    elif sqlite.resolve_local_path(path).is_file():
        schema = StructType(
            [
                _with_known_type(field)
                for field in sqlite.read_declared_schema(path, table)
            ]
        )
        df = sqlite.read_sqlite(spark, path, table, schema)
    else:
        df = handle_missing_table(spark, path, fallback_schema)
    return df.toDF(*[EXPORT_HEADERS.get(header, header) for header in df.columns])


def _with_known_type(field: StructField) -> StructField:
    name = EXPORT_HEADERS.get(field.name, field.name)
    return (
        StructField(field.name, SURVEYS[name].dataType)
        if name in SURVEYS.names
        else field
    )
