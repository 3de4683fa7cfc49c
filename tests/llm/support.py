"""Small test corpora and helpers. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "line",
    "fingerprint",
    "spans",
    "findings",
    "outcome",
    "kept",
    "words",
    "host",
    "shelved_0",
    "a.b c",
)


def documents(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        lit("first").alias("root"),
        "*",
        *[lit(name).alias(name) for name in CONFLICTING_COLUMNS],
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[Document]:
    """Assert that a filter preserved the schema and conflicting columns, and return its documents sorted."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_documents((row.doc_id, row.text) for row in rows)


def sample(data_dir: str, table: str = "documents") -> list[Document]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def sort_documents(rows: Iterable[Document]) -> list[Document]:
    """Sort documents by ID (nulls last), then by text (nulls first)."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )


def bag(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("aeioulmnrstéß", k=rng.randint(2, 9)))
            for _ in range(n_words)
        )
        + "."
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blank, short and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-2, "One"),
        (None, prose(1, 40)),
        (None, prose(2, 40)),
        (None, None),
        (2**63 - 1, prose(1, 40)),
        (9001, prose(3, 50)),
        (9001, prose(3, 50)),
        (9001, prose(4, 30) + "\n" + prose(3, 50)),
        (
            9002,
            "ÀB\u00a0c 😀\x00x\u2028y  İ\x1cz\u3000 \n\n日本語 <|endoftext|> it's\u0085 \n"
            * 6,
        ),
        (9003, prose(5, 30_000)),
        (9004, "x" * 200_000),
        (9005, "again " * 3000),
    ]


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def has_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
