"""Column names, keys and schemas of the sensor data model.

A *dataset* holds the readings for one sensor type and day; a *series* holds those for one sensor
type and sensor ID. ``type_key`` is the lowercased sensor type. Timestamps are stored exactly as
sent, as strings without a time zone, so two representations of the same time have distinct row keys.
"""

DATASET_KEY = ("type_key", "day")
DATASET_HOUR_KEY = ("type_key", "day", "hour")
SERIES_KEY = ("type_key", "sensor_id")
ROW_KEY = ("type_key", "day", "hour", "sensor_id", "timestamp")
SUBSET_KEY = ("tenant_id", "subset_name")

# Position of a line or message in its source. Deduplication keeps the highest position per row key.
LINE_POSITION = ("file_id", "line_no")
MESSAGE_POSITION_COLUMNS = ("msg_offset", "partition_no")

# Archive file header, which also defines the field order within each line.
CSV_HEADER = (
    "sensor_id;sensor_type;location;lat;lon;timestamp;"
    "pressure;altitude;pressure_sealevel;temperature;humidity"
)
CSV_FIELDS = tuple(CSV_HEADER.split(";"))

# Column names and data types of a stored reading, in schema order.
STORED_TYPES = {
    "sensor_id": "bigint",
    "sensor_type": "string",
    "location": "float",
    "lat": "float",
    "lon": "float",
    "day": "string",
    "hour": "int",
    "timestamp": "string",
    "pressure": "float",
    "altitude": "float",
    "pressure_sealevel": "float",
    "temperature": "float",
    "humidity": "float",
}
STORED_COLUMNS = tuple(STORED_TYPES)
READING_COLUMNS = ("type_key", *STORED_COLUMNS)
MESSAGE_FIELDS = tuple(name for name in STORED_COLUMNS if name != "hour")
FLOAT_FIELDS = tuple(
    name for name, data_type in STORED_TYPES.items() if data_type == "float"
)
MEASURES = ("temperature", "humidity", "pressure")


def build_schema_ddl(*columns: str) -> str:
    """Return the DDL schema string for the given reading columns."""
    column_types = {"type_key": "string", **STORED_TYPES}
    return ", ".join(f"{name} {column_types[name]}" for name in columns)


ENVELOPE_SCHEMA = "partition_no int, msg_offset bigint, msg_key binary, msg_value binary, sent_at timestamp_ntz"
INGEST_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, worker string, worker_kind string, logged_at timestamp_ntz, "
    "records_read bigint, records_written bigint, records_rejected bigint"
)
TIER_MARK_SCHEMA = (
    "mark_id bigint, type_key string, day string, state string, marked_at timestamp_ntz"
)
