"""Transform raw passenger surveys into model features.

Step order matters. Deduplication runs before the id and ratings are dropped, so two passengers
with identical answers are both retained. The imputation value is computed after deduplication.
Each step is skipped if its source column is absent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from cabinpulse.functions.columns import (
    columns_of_type,
    named,
    nan_to_null,
    text_columns,
)
from cabinpulse.functions.labels import encode_label
from cabinpulse.functions.randomness import fingerprint
from cabinpulse.operators.quantiles import exact_median
from cabinpulse.schema import DELAY_LOG_COLUMNS, LABEL, RATINGS, ROW_ID
from cabinpulse.scratch import checkpoint

_LABELS_TO_NAME = 100
_PACKED_RATINGS = ("_ratings", "_unfit_ratings")

# The dictionary of string combinations is broadcast. These limits cap it at about 2 MB for any input.
_COMBINATIONS_TO_NUMBER = 2_000
_MAX_COMBINATION_BYTES = 1_000


class UnexpectedLabelError(ValueError):
    """Raised when a label is neither of the two accepted values. ``values`` lists the most frequent invalid labels."""

    def __init__(self, column: str, values: list, n_values: int):
        suffix = f" and {n_values - len(values)} more" if n_values > len(values) else ""
        super().__init__(f"Unexpected labels in column '{column}': {values}{suffix}")
        self.values = values


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, treating NaN as null. Partial aggregation reduces duplicates before the shuffle."""
    return nan_to_null(rows).distinct()


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_rows`` and add each row's occurrence count as ``n_copies``."""
    return (
        nan_to_null(rows)
        .groupBy(*map(named, rows.columns))
        .agg(count("*").alias("n_copies"))
    )


def with_packed_ratings(surveys: DataFrame) -> DataFrame:
    """Bit-pack the ratings into two columns that match between rows if and only if all ratings match.

    Ratings are only needed for deduplication, and packing them nearly halves the cost of that shuffle.
    Each rating takes four bits, with 15 for null. Rare rows with out-of-range ratings fall back to a string.
    """
    ratings = [
        name for name in columns_of_type(surveys, IntegralType) if name in RATINGS
    ]
    if not ratings:
        return surveys
    ratings_sql = ", ".join(ratings)
    packed_sql = " | ".join(
        f"shiftleft(coalesce({name}, 15L), {4 * index})"
        for index, name in enumerate(ratings)
    )
    fallback_sql = f"CASE WHEN least({ratings_sql}, 0) < 0 OR greatest({ratings_sql}, 0) >= 15 THEN string(array({ratings_sql})) END"
    return surveys.withColumns(
        dict(zip(_PACKED_RATINGS, map(expr, (packed_sql, fallback_sql))))
    ).drop(*ratings)


def with_dictionary_encoded_strings(rows: DataFrame) -> DataFrame:
    """Dictionary-encode the strings into two columns that match between rows if and only if all strings match.

    Strings are the widest part of a survey, but few combinations are common. One scan of the string
    columns finds those combinations, which are replaced by an integer id. Other rows keep their strings.
    """
    string_columns = [named(name) for name in text_columns(rows)]
    if not string_columns:
        return rows
    combination = struct(*string_columns).alias("_texts")
    dictionary = checkpoint(
        rows.groupBy(*string_columns)
        .agg(count("*").alias("_n_rows"))
        .orderBy(desc("_n_rows"))
        .limit(_COMBINATIONS_TO_NUMBER)
        .filter(octet_length(concat_ws("", *string_columns)) <= _MAX_COMBINATION_BYTES)
        .select(combination, monotonically_increasing_id().alias("_texts_no"))
    )
    encoded = (
        rows.select("*", combination)
        .drop(*string_columns)
        .join(broadcast(dictionary), "_texts", "left")
    )
    return encoded.withColumn("_texts", when(isnull("_texts_no"), col("_texts")))


def deduplicate_surveys(surveys: DataFrame) -> DataFrame:
    """Deduplicate the raw surveys, then drop their ratings."""
    return deduplicate_rows(with_packed_ratings(surveys)).drop(*_PACKED_RATINGS)


def deduplicate_surveys_with_counts(surveys: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_surveys``, adding ``n_copies`` and a ``row_id`` hashed from all raw values."""
    packed = with_packed_ratings(surveys)
    return (
        count_copies(packed)
        .withColumn(ROW_ID, fingerprint(packed.columns))
        .drop(*_PACKED_RATINGS)
    )


def with_label(rows: DataFrame, target: str = LABEL) -> DataFrame:
    """Encode the raw label as 1 or 0, or null if it is invalid."""
    return (
        rows.withColumn(target, encode_label(named(target)))
        if target in rows.columns
        else rows
    )


def filter_valid_labels(rows: DataFrame, target: str = LABEL) -> DataFrame:
    return rows.filter(encode_label(named(target)).isNotNull())


def filter_invalid_labels(rows: DataFrame, target: str = LABEL) -> DataFrame:
    return rows.filter(encode_label(named(target)).isNull())


def validate_labels(rows: DataFrame, target: str = LABEL) -> None:
    """Raise ``UnexpectedLabelError`` if any label is invalid. Only the target column is read."""
    if target not in rows.columns:
        return
    invalid_counts = (
        filter_invalid_labels(rows, target)
        .groupBy(named(target).alias("answer"))
        .count()
    )
    most_frequent = invalid_counts.orderBy(desc("count"), "answer").take(
        _LABELS_TO_NAME
    )
    if most_frequent:
        raise UnexpectedLabelError(
            target, [row["answer"] for row in most_frequent], invalid_counts.count()
        )


def drop_id_and_ratings(surveys: DataFrame) -> DataFrame:
    return surveys.drop("survey_id", *RATINGS)


def compute_median_arrival_delay(deduplicated: DataFrame) -> float | None:
    """Return the exact median of the non-missing arrival delays, or None if there are none."""
    if "arrival_delay" not in deduplicated.columns:
        return None
    return exact_median(
        checkpoint(deduplicated.groupBy("arrival_delay").count()),
        "arrival_delay",
        weight="count",
    )


def log_transform_delays(rows: DataFrame, arrival_fill: float | None) -> DataFrame:
    """Replace both delays with ln(1 + minutes), or null at or below -1. Only the arrival delay is imputed first."""
    rows = nan_to_null(rows)
    if "arrival_delay" in rows.columns:
        rows = rows.withColumn(
            "arrival_delay", coalesce("arrival_delay", lit(arrival_fill).cast("double"))
        )
    log_delays = {
        log_col: log1p(delay_col)
        for delay_col, log_col in DELAY_LOG_COLUMNS.items()
        if delay_col in rows.columns
    }
    return rows.withColumns(log_delays).drop(*DELAY_LOG_COLUMNS)


def audit_preparation(surveys: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicates, missing delays and labels. Invalid labels are reported, not raised."""
    # Keep the raw label alongside the encoded one, because rows that spell it differently are not duplicates.
    labelled = with_label(surveys.withColumn("_answer", col(LABEL)))
    profile = checkpoint(
        deduplicate_surveys_with_counts(with_dictionary_encoded_strings(labelled))
        .groupBy(
            "arrival_delay", LABEL, isnull("departure_delay").alias("no_departure")
        )
        .agg(F.sum("n_copies").alias("n_in"), count("*").alias("n_kept"))
    )

    def count_retained(condition: str, alias: str) -> Column:
        return expr(f"coalesce(sum(n_kept) FILTER (WHERE {condition}), 0) AS {alias}")

    return profile.agg(
        expr("coalesce(sum(n_in), 0) AS rows_in"),
        count_retained("true", "rows_kept"),
        expr("coalesce(sum(n_in - n_kept), 0) AS rows_removed"),
        count_retained("arrival_delay IS NULL", "arrival_missing"),
        count_retained("no_departure", "departure_missing"),
        lit(exact_median(profile, "arrival_delay", weight="n_kept"))
        .cast("double")
        .alias("arrival_median"),
        count_retained(f"{LABEL} = 1", "n_satisfied"),
        count_retained(f"{LABEL} = 0", "n_not_satisfied"),
        expr(f"count_if({LABEL} IS NULL) > 0 AS has_unexpected_label"),
    )


def find_duplicate_ids(surveys: DataFrame) -> DataFrame:
    """Return duplicate survey ids, flagging those that still have conflicting versions after deduplication."""
    by_id = deduplicate_surveys_with_counts(surveys).groupBy("survey_id")
    version_counts = by_id.agg(
        F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return version_counts.filter("n_rows > 1").selectExpr(
        "*", "n_rows - n_versions AS n_removed", "n_versions > 1 AS conflicting"
    )
