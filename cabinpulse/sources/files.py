"""Read and write small files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so that readers never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        _rename_with_overwrite(spark, file_system, temp_path, hadoop_path)


def _rename_with_overwrite(
    spark: SparkSession, file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    """Replace a file atomically, which only Hadoop's ``FileContext`` supports."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_option = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_option, 1)
    overwrite[0] = rename_option.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(source, target, overwrite)


def write_json(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write a JSON document to a single file, overwriting any existing one."""
    write_bytes(
        spark,
        path,
        (json.dumps(document, indent=2, ensure_ascii=False) + "\n").encode(),
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_bytes(spark, path))
