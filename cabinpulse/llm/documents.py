"""Schema conventions and shared helpers for the documents table.

A corpus has one row per document, with ``doc_id``, ``text`` and any passthrough columns. Where
document order matters, rows are ordered by ``doc_id`` (nulls last) and then by text; of two
identical rows, one is treated as a duplicate of the other. Null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    when,
)

from cabinpulse.functions.columns import require_columns
from cabinpulse.operators.ordering import with_row_number
from cabinpulse.scratch import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_CORE_COLUMNS = ("doc_id", "text")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def is_blank(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE)) == ""


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position to avoid collisions with an operator's columns."""
    require_columns(docs, _CORE_COLUMNS)
    return docs.toDF(*_passthrough_aliases(docs))


def restore_columns(
    aliased_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the columns of ``docs``, updating ``text`` and any ``n_chars`` column where ``new_text`` differs."""
    columns = [col(name) for name in _passthrough_aliases(docs)]
    if new_text is not None:
        changed = new_text != col("text")
        for i, field in enumerate(docs.schema):
            if field.name in ("text", "n_chars"):
                value = (
                    new_text
                    if field.name == "text"
                    else length(new_text).cast(field.dataType)
                )
                columns[i] = when(changed, value).otherwise(columns[i])
    return aliased_df.select(*columns).toDF(*docs.columns)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns and add a unique, non-null numeric ``key`` that increases in document order.

    If ``doc_id`` is already unique and non-null, it is used as the key, which avoids shuffling the text.
    """
    aliased_df = alias_passthrough_columns(docs)
    if (
        aliased_df.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .isEmpty()
    ):
        return aliased_df.withColumn("key", col("doc_id").cast("long"))
    # The serial tiebreaker lets duplicate rows spread across the sort's range partitions.
    order = [asc_nulls_last("doc_id"), "text", "serial"]
    numbered_df = with_row_number(
        aliased_df.withColumn("serial", monotonically_increasing_id()), [], order, "key"
    )
    return staged(numbered_df.drop("serial"))


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in _CORE_COLUMNS else f"shelved_{i}"
        for i, name in enumerate(docs.columns)
    ]
