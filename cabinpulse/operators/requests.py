"""Validate logged prediction requests and build reports from the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
)

from cabinpulse.functions.labels import encode_label
from cabinpulse.functions.request_fields import (
    REQUEST_FIELDS,
    TRAINING_AGE_RANGE,
    TRAINING_DISTANCE_RANGE,
    parse_json_objects,
    get_field_text,
)
from cabinpulse.operators.ordering import get_latest_per_key
from cabinpulse.schema import FEATURES, LABEL, SCORE_REQUESTS

MALFORMED_BODY = "body"


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``valid``, ``violations`` and the typed features to each request. Supports streaming.

    A feature is null if its field is missing or invalid. ``violations`` is a comma-separated list of those
    features, or 'body' if the body is not a JSON object. Malformed bodies never raise an error.

    Only invalid requests retain their ``body``, which keeps the deduplication shuffle small.
    """
    # Separate projections evaluate each expression once. Reversing makes duplicate keys resolve to their last value.
    parsed = (
        requests.withColumn("_objects", parse_json_objects(col("body")))
        .withColumn("_members", expr("if(array_size(_objects) = 1, _objects[0], NULL)"))
        .selectExpr(
            "*",
            "reverse(map_keys(_members)) AS _names",
            "reverse(map_values(_members)) AS _values",
        )
        .withColumns(
            {
                field.name: get_field_text("_names", "_values", field.keys)
                for field in REQUEST_FIELDS
            }
        )
        .withColumns(
            {field.name: field.parse(col(field.name)) for field in REQUEST_FIELDS}
        )
        .withColumns(
            {field.name: field.check(col(field.name)) for field in REQUEST_FIELDS}
        )
    )
    invalid_fields = concat_ws(",", *[when(isnull(name), name) for name in FEATURES])
    result = struct(
        when(isnull("_names"), MALFORMED_BODY)
        .otherwise(invalid_fields)
        .alias("violations"),
        *FEATURES,
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the body for every field.
    validated = parsed.select(*requests.columns, inline(array(result)))
    is_valid = col("violations") == ""
    flagged = validated.withColumns(
        {"valid": is_valid, "body": when(~is_valid, col("body"))}
    )
    return flagged.select(*requests.columns, "valid", "violations", *FEATURES)


def filter_invalid_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their original columns and ``violations``."""
    return validated.filter("NOT valid").select(*SCORE_REQUESTS.names, "violations")


def count_violations_by_caller(validated: DataFrame) -> DataFrame:
    """Count the violating requests per caller and rule, with the time of the latest violation."""
    requests = validated.select(
        "request_id", "caller_id", "received_at", "violations"
    ).distinct()
    rule_aggregates = [
        f"struct('{rule}' AS rule, count_if(array_contains(broken, '{rule}')) AS n_requests,"
        f" max(received_at) FILTER (WHERE array_contains(broken, '{rule}')) AS last_seen)"
        for rule in (MALFORMED_BODY, *FEATURES)
    ]
    return (
        requests.withColumn("broken", split("violations", ","))
        .groupBy("caller_id")
        .agg(
            count("*").alias("n_sent"),
            expr(f"array({', '.join(rule_aggregates)}) AS tallies"),
        )
        .select("caller_id", "n_sent", inline("tallies"))
        .filter("n_requests > 0")
        .selectExpr(
            "caller_id",
            "rule",
            "n_requests",
            "n_requests / n_sent AS share",
            "last_seen",
        )
    )


def find_out_of_range_requests(validated: DataFrame) -> DataFrame:
    """Return the valid requests whose age or flight distance is outside the model's training range."""
    flagged = validated.filter("valid").select(
        "request_id",
        "caller_id",
        "age",
        "flight_distance",
        (~col("age").between(*TRAINING_AGE_RANGE)).alias("age_warning"),
        (~col("flight_distance").between(*TRAINING_DISTANCE_RANGE)).alias(
            "distance_warning"
        ),
    )
    return flagged.filter("age_warning OR distance_warning").distinct()


def join_latest_outcomes(validated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Full outer join each request's features to its latest outcome's label. Invalid requests have null features.

    Both sides are deduplicated to one row per request id before the join, which prevents skew.
    """
    features = [when(col("valid"), col(name)).alias(name) for name in FEATURES]
    requests = (
        validated.select("request_id", *features)
        .distinct()
        .withColumn("has_request", lit(True))
    )
    labelled = outcomes.withColumn(LABEL, encode_label(col(LABEL)))
    latest_outcomes = get_latest_per_key(
        labelled, "request_id", ["answered_at", "outcome_id"]
    )
    flagged_outcomes = latest_outcomes.withColumn("has_outcome", lit(True))
    joined = requests.join(flagged_outcomes, "request_id", "full").fillna(
        False, ["has_request", "has_outcome"]
    )
    return joined.select("request_id", "has_request", "has_outcome", *FEATURES, LABEL)
