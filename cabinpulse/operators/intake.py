"""Validate incoming survey deliveries and upsert them into the stored surveys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from cabinpulse.functions.columns import nan_to_null
from cabinpulse.operators.ordering import get_latest_per_key
from cabinpulse.operators.prepare import (
    deduplicate_rows,
    filter_valid_labels,
    log_transform_delays,
    with_label,
    filter_invalid_labels,
)
from cabinpulse.schema import FEATURES, LABEL
from cabinpulse.scratch import staged
from cabinpulse.sizing import broadcast_if_small


def summarise_invalid_labels(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count, survey count and first delivery id for each invalid raw label."""
    return (
        filter_invalid_labels(deliveries)
        .groupBy(col(LABEL).alias("raw_label"))
        .agg(
            count("*").alias("n_deliveries"),
            count_distinct("survey_id").alias("n_surveys"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
    )


def prepare_deliveries(deliveries: DataFrame, arrival_fill: float | None) -> DataFrame:
    """Return the features and label of each delivery, flagging invalid labels as ``quarantined``."""
    prepared = log_transform_delays(with_label(deliveries), arrival_fill)
    return prepared.select(
        "delivery_id", "survey_id", *FEATURES, LABEL, isnull(LABEL).alias("quarantined")
    )


def upsert_deliveries(surveys: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery with a valid label for each survey id, replacing that id's stored rows.

    ``origin`` records whether a row was 'kept', 'updated' or 'inserted'. Both sides are deduplicated before
    the join, and adaptive query execution handles the skew if one id has many stored versions.
    """
    latest = get_latest_per_key(
        nan_to_null(filter_valid_labels(deliveries)),
        "survey_id",
        ["submitted_at", "delivery_id"],
    )
    upserts = staged(latest.select(*surveys.columns))
    delivered_ids = broadcast_if_small(upserts.select("survey_id"))

    # Avoid an anti join: Spark would run it before deduplication and shuffle all duplicates of a row to one task.
    flagged = deduplicate_rows(surveys).join(
        delivered_ids.withColumn("_delivered", lit(True)), "survey_id", "left"
    )
    unchanged = flagged.filter("_delivered IS NULL").select(
        *surveys.columns, lit("kept").alias("origin")
    )

    existing_ids = (
        surveys.select("survey_id").distinct().withColumn("origin", lit("updated"))
    )
    return unchanged.unionByName(
        upserts.join(existing_ids, "survey_id", "left").fillna({"origin": "inserted"})
    )
