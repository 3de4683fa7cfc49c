"""Column names and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "satisfaction"
ROW_ID = "row_id"
SPLIT = "split_name"

# Passenger attributes that are available without the post-flight survey.
PASSENGER_FEATURES = (
    "gender",
    "age",
    "customer_type",
    "type_of_travel",
    "travel_class",
    "flight_distance",
)
DELAY_LOG_COLUMNS = {
    "arrival_delay": "arrival_delay_log",
    "departure_delay": "departure_delay_log",
}
FEATURES = (*PASSENGER_FEATURES, *DELAY_LOG_COLUMNS.values())
CATEGORICAL_FEATURES = ("gender", "customer_type", "type_of_travel", "travel_class")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
# Untransformed numeric features from the raw table, with delays in minutes.
MEASURES = ("age", "flight_distance", "departure_delay", "arrival_delay")

# Post-flight ratings, keyed by their header in the airline's export. Using them as features would leak the label.
RATING_HEADERS = {
    "Departure and Arrival Time Convenience": "time_convenience",
    "Ease of Online Booking": "online_booking",
    "Check-in Service": "checkin_service",
    "Online Boarding": "online_boarding",
    "Gate Location": "gate_location",
    "On-board Service": "onboard_service",
    "Seat Comfort": "seat_comfort",
    "Leg Room Service": "leg_room",
    "Cleanliness": "cleanliness",
    "Food and Drink": "food_and_drink",
    "In-flight Service": "inflight_service",
    "In-flight Wifi Service": "inflight_wifi",
    "In-flight Entertainment": "inflight_entertainment",
    "Baggage Handling": "baggage_handling",
}
RATINGS = tuple(RATING_HEADERS.values())

# Maps each header in the airline's export to its internal column name.
EXPORT_HEADERS = {
    "ID": "survey_id",
    "Gender": "gender",
    "Age": "age",
    "Customer Type": "customer_type",
    "Type of Travel": "type_of_travel",
    "Class": "travel_class",
    "Flight Distance": "flight_distance",
    "Departure Delay": "departure_delay",
    "Arrival Delay": "arrival_delay",
    **RATING_HEADERS,
    "Satisfaction": LABEL,
}

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PASSENGER_FIELDS = dict(
    gender=TEXT,
    age=INT,
    customer_type=TEXT,
    type_of_travel=TEXT,
    travel_class=TEXT,
    flight_distance=INT,
)
_SURVEY_FIELDS = dict(
    survey_id=LONG,
    **_PASSENGER_FIELDS,
    departure_delay=INT,
    arrival_delay=DOUBLE,
    **dict.fromkeys(RATINGS, INT),
    satisfaction=TEXT,
)

SURVEYS = build_schema(**_SURVEY_FIELDS)
SURVEY_INTAKE = build_schema(
    delivery_id=LONG, arrived_at=TIME, submitted_at=TIME, **_SURVEY_FIELDS
)
SYNTHETIC_ROWS = build_schema(
    line_id=LONG,
    **_PASSENGER_FIELDS,
    arrival_delay_log=DOUBLE,
    departure_delay_log=DOUBLE,
    satisfaction=INT,
)
SCORE_REQUESTS = build_schema(
    request_id=LONG, received_at=TIME, caller_id=LONG, body=TEXT
)
REQUEST_OUTCOMES = build_schema(
    outcome_id=LONG, request_id=LONG, answered_at=TIME, satisfaction=TEXT
)
