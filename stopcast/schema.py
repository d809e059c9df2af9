"""Column names, types and groups for visits. A visit is one stop on one bus trip."""

ROW_ID = "row_id"
KEY = "trip_id_unique_station"
TARGET = "passengers_up"
LOAD = "passengers_continue_menupach"

RAW_PREDICTION = "raw_prediction"
PREDICTION = "predicted_up"
HELD_OUT = "held_out"

# Visit column names and types, in source file order.
VISIT_TYPES = {
    "trip_id": "bigint",
    "part": "string",
    "trip_id_unique_station": "string",
    "trip_id_unique": "string",
    "line_id": "bigint",
    "direction": "bigint",
    "alternative": "string",
    "cluster": "string",
    "station_index": "bigint",
    "station_id": "bigint",
    "station_name": "string",
    "arrival_time": "string",
    "door_closing_time": "string",
    "arrival_is_estimated": "boolean",
    "latitude": "double",
    "longitude": "double",
    "passengers_up": "bigint",
    "mekadem_nipuach_luz": "double",
    "passengers_continue_menupach": "double",
}
VISIT_COLUMNS = tuple(VISIT_TYPES)
UNLABELLED_COLUMNS = tuple(name for name in VISIT_COLUMNS if name != TARGET)

# Input columns of the six-feature models, in term order.
MODEL_FEATURES = (
    "latitude",
    "longitude",
    "direction",
    "arrival_is_estimated",
    "mekadem_nipuach_luz",
    "passengers_continue_menupach",
)

# Identifier columns, dropped during feature preparation.
IDENTIFIER_COLUMNS = (
    "trip_id_unique_station",
    "trip_id_unique",
    "station_name",
    "trip_id",
)

# Categorical columns to one-hot encode, in feature matrix order.
CATEGORY_COLUMNS = (
    "part",
    "line_id",
    "alternative",
    "station_id",
    "station_index",
    "cluster",
)

# Columns that remain strings when a table is downcast to 32-bit floats.
TEXT_COLUMNS = (
    "part",
    "trip_id_unique",
    "cluster",
    "station_name",
    "arrival_time",
    "door_closing_time",
    "trip_id_unique_station",
)

# Interaction features of the all-numeric models, mapped to the columns they multiply.
PRODUCTS = {
    "latitude_longitude": ("latitude", "longitude"),
    "arrival_station_product": ("arrival_is_estimated", "station_index"),
}
