"""Read a SQLite table in parallel, partitioned by rowid range."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cabinpulse.schema import DOUBLE, LONG, TEXT
from cabinpulse.sizing import create_local_dataframe, estimate_task_count

# SQLite derives a column's type affinity from these substrings of its declared type.
_DECLARED_TYPES = {
    "INT": LONG,
    "REAL": DOUBLE,
    "FLOA": DOUBLE,
    "DOUB": DOUBLE,
    "NUM": DOUBLE,
    "DEC": DOUBLE,
}
_ROWS_PER_FETCH = 10_000


def identifier(name: str) -> str:
    """Quote an identifier with backticks. SQLite treats a misspelt column in double quotes as a string literal."""
    return "`" + name.replace("`", "``") + "`"


def resolve_local_path(database: str) -> Path:
    """Resolve the database path. SQLite opens only regular files, so it must be on a mount shared by all nodes."""
    if "://" in database and not database.startswith("file:"):
        raise ValueError(
            f"A SQLite database must be on a mounted file system, not at {database}"
        )
    return Path(database.removeprefix("file:")).resolve()


def _read_only_uri(database: str) -> str:
    return f"{resolve_local_path(database).as_uri()}?mode=ro"


def read_declared_schema(database: str, table: str) -> StructType:
    """Return the table's schema, mapping each declared type to the widest matching Spark type."""
    with closing(sqlite3.connect(_read_only_uri(database), uri=True)) as connection:
        columns = connection.execute(
            "SELECT name, upper(type) FROM pragma_table_info(?)", [table]
        ).fetchall()
    if not columns:
        raise ValueError(f"No table '{table}' in {database}")
    types = [
        next(
            (
                spark_type
                for keyword, spark_type in _DECLARED_TYPES.items()
                if keyword in declared
            ),
            TEXT,
        )
        for _, declared in columns
    ]
    return StructType(
        [StructField(name, data_type) for (name, _), data_type in zip(columns, types)]
    )


def read_sqlite(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    n_partitions: int | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from every row of ``table``. Each task opens the file read-only."""
    uri = _read_only_uri(database)
    quoted_table = identifier(table)
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        min_rowid, max_rowid, n_rows = (
            connection.execute(f"SELECT {aggregate} FROM {quoted_table}").fetchone()[0]
            for aggregate in ("min(_rowid_)", "max(_rowid_)", "count(*)")
        )
    if n_rows == 0:
        return create_local_dataframe(spark, [], schema)

    n_ranges = min(n_partitions or estimate_task_count(spark, n_rows), n_rows)
    span = max_rowid - min_rowid + 1
    query = f"SELECT {', '.join(map(identifier, schema.names))} FROM {quoted_table} WHERE _rowid_ BETWEEN ? AND ?"
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as task_connection:
            for range_id in (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            ):
                bounds = (
                    min_rowid + span * range_id // n_ranges,
                    min_rowid + span * (range_id + 1) // n_ranges - 1,
                )
                cursor = task_connection.execute(query, bounds)
                while records := cursor.fetchmany(_ROWS_PER_FETCH):
                    # Use a safe cast: SQLite allows 35.5 in an integer column, and it must not be truncated to 35.
                    columns = [
                        pa.array(values).cast(field.type)
                        for values, field in zip(zip(*records), arrow_schema)
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

    return spark.range(n_ranges, numPartitions=n_ranges).mapInArrow(read_ranges, schema)
