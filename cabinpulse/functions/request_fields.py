"""Field definitions and JSON parsing for prediction requests."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, floor, from_json, lit, when

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


@dataclass(frozen=True)
class ChoiceField:
    """A string field restricted to ``allowed`` values, read from the first of ``keys`` present in the body."""

    name: str
    keys: tuple[str, ...]
    allowed: tuple[str, ...]

    def parse(self, raw_value: Column) -> Column:
        return raw_value

    def check(self, value: Column) -> Column:
        return when(value.isin(*self.allowed), value)


@dataclass(frozen=True)
class NumberField:
    """A numeric field in the range [``least``, ``greatest``]. Accepts numeric strings; 35.0 counts as an integer."""

    name: str
    keys: tuple[str, ...]
    least: int
    greatest: int
    whole: bool = False

    def parse(self, raw_value: Column) -> Column:
        return when(raw_value.rlike(_DECIMAL_NUMBER), raw_value.try_cast("double"))

    def check(self, value: Column) -> Column:
        in_range = value.between(self.least, self.greatest)
        if self.whole:
            return when(in_range & (value == floor(value)), value.cast("int"))
        return when(in_range, value)


# Fields accepted by the prediction service, in model feature order.
REQUEST_FIELDS = (
    ChoiceField("gender", ("Gender",), ("Female", "Male")),
    NumberField("age", ("Age",), 1, 120, whole=True),
    ChoiceField(
        "customer_type", ("Customer Type", "customer_type"), ("First-time", "Returning")
    ),
    ChoiceField(
        "type_of_travel", ("Type of Travel", "type_of_travel"), ("Business", "Personal")
    ),
    ChoiceField("travel_class", ("Class",), ("Business", "Economy", "Economy Plus")),
    NumberField(
        "flight_distance", ("Flight Distance", "flight_distance"), 1, 10000, whole=True
    ),
    NumberField("arrival_delay_log", ("arrival_delay_log",), 0, 10),
    NumberField("departure_delay_log", ("departure_delay_log",), 0, 10),
)

# Value ranges in the training data. Requests outside them are still scored, with a warning.
TRAINING_AGE_RANGE = (7, 85)
TRAINING_DISTANCE_RANGE = (31, 4983)


def parse_json_objects(body: Column) -> Column:
    """Parse a body into an array of string maps. Return null if it contains anything other than JSON objects.

    Spark's parser ignores trailing content after the first value. Wrapping the body in an array makes
    such content a parse error, unless it closes the array itself. To catch that rare case, a body
    containing ``]`` must also parse when wrapped in an object.
    """
    as_array = from_json(
        concat(lit("["), body, lit("]")), "array<map<string,string>>", _STANDARD_JSON
    )
    as_object = from_json(
        concat(lit('{"":'), body, lit("}")), "map<string,string>", _STANDARD_JSON
    )
    return when(~body.contains("]") | as_object.isNotNull(), as_array)


def get_field_text(keys_col: str, values_col: str, keys: tuple[str, ...]) -> Column:
    """Look up ``keys`` in parallel key and value arrays. Return the first match's value, even if it is null."""
    cases = [
        f"WHEN array_contains({keys_col}, '{key}') THEN array_position({keys_col}, '{key}')"
        for key in keys
    ]
    return expr(f"get({values_col}, int(CASE {' '.join(cases)} END) - 1)")
