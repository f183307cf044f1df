"""Declared schemas, keys and text limits of the road and registry tables.

Integer ids are ``bigint``; miles are ``decimal(4,1)``; photo times carry no
zone (``timestamp_ntz``, microseconds). State codes, plates, licence ids and
colours are fixed-width codes: a trailing blank on them does not count.
"""

from __future__ import annotations

from pyspark.sql import types as T

MILES = T.DecimalType(4, 1)

HIGHWAYS = T.StructType([
    T.StructField("highway_num", T.LongType()),
    T.StructField("length", MILES),
    T.StructField("speed_limit", T.IntegerType()),
])

EXITS = T.StructType([
    T.StructField("highway_num", T.LongType()),
    T.StructField("exit_num", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("mile_marker", MILES),
    T.StructField("exit_city", T.StringType()),
    T.StructField("exit_state", T.StringType()),
    T.StructField("is_exit_open", T.BooleanType()),
])

INTERCHANGES = T.StructType([
    T.StructField("highway_num1", T.LongType()),
    T.StructField("exit_num1", T.LongType()),
    T.StructField("highway_num2", T.LongType()),
    T.StructField("exit_num2", T.LongType()),
])

CAMERAS = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("highway_num", T.LongType()),
    T.StructField("mile_marker", MILES),
    T.StructField("is_camera_working", T.BooleanType()),
])

OWNERS = T.StructType([
    T.StructField("owner_state", T.StringType()),
    T.StructField("owner_license_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("speeding_violations", T.IntegerType()),
    T.StructField("fine", T.IntegerType()),
])

VEHICLES = T.StructType([
    T.StructField("vehicle_state", T.StringType()),
    T.StructField("vehicle_license_plate", T.StringType()),
    T.StructField("owner_state", T.StringType()),
    T.StructField("owner_license_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("color", T.StringType()),
])

PHOTOS = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("vehicle_state", T.StringType()),
    T.StructField("vehicle_license_plate", T.StringType()),
    T.StructField("photo_timestamp", T.TimestampNTZType()),
])

PHOTO_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

SPEED_ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("highway_num", T.LongType()),
    T.StructField("from_marker", MILES),
    T.StructField("to_marker", MILES),
    T.StructField("speed_limit", T.IntegerType()),
])

CAMERA_DOWNTIME = T.StructType([
    T.StructField("downtime_id", T.LongType()),
    T.StructField("camera_id", T.LongType()),
    T.StructField("starts_at", T.TimestampNTZType()),
    T.StructField("ends_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

REGISTRY_LINES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "highways": HIGHWAYS,
    "exits": EXITS,
    "interchanges": INTERCHANGES,
    "cameras": CAMERAS,
    "owners": OWNERS,
    "vehicles": VEHICLES,
    "photos": PHOTOS,
    "photo_feed": PHOTO_FEED,
    "speed_zones": SPEED_ZONES,
    "camera_downtime": CAMERA_DOWNTIME,
    "registry_lines": REGISTRY_LINES,
}

# The seven road and registry tables, parents before children.
REGISTRY_TABLES = ["highways", "exits", "interchanges", "cameras", "owners", "vehicles", "photos"]

# Primary keys, in the column order used when a key is printed.
PRIMARY_KEYS = {
    "highways": ["highway_num"],
    "exits": ["highway_num", "exit_num"],
    "interchanges": ["highway_num1", "exit_num1", "highway_num2", "exit_num2"],
    "cameras": ["camera_id"],
    "owners": ["owner_state", "owner_license_id"],
    "vehicles": ["vehicle_state", "vehicle_license_plate"],
    "photos": ["camera_id", "photo_timestamp"],
}

# Fixed-width code columns (declared CHAR(n)): trailing blanks
# are not part of the value.
CODE_COLUMNS = {
    "exits": ["exit_state"],
    "owners": ["owner_state", "owner_license_id"],
    "vehicles": ["vehicle_state", "vehicle_license_plate", "owner_state", "owner_license_id", "color"],
    "photos": ["vehicle_state", "vehicle_license_plate"],
}

# Foreign keys: name -> (child, child columns, parent, parent columns).
FOREIGN_KEYS = [
    ("exits_highway", "exits", ["highway_num"], "highways", ["highway_num"]),
    ("interchanges_exit1", "interchanges", ["highway_num1", "exit_num1"], "exits", ["highway_num", "exit_num"]),
    ("interchanges_exit2", "interchanges", ["highway_num2", "exit_num2"], "exits", ["highway_num", "exit_num"]),
    ("cameras_highway", "cameras", ["highway_num"], "highways", ["highway_num"]),
    ("vehicles_owner", "vehicles", ["owner_state", "owner_license_id"], "owners", ["owner_state", "owner_license_id"]),
    ("photos_camera", "photos", ["camera_id"], "cameras", ["camera_id"]),
    ("photos_vehicle", "photos", ["vehicle_state", "vehicle_license_plate"], "vehicles", ["vehicle_state", "vehicle_license_plate"]),
]

# Column length limits in characters, counted after trailing blanks are
# removed: (table, column, limit). These are the declared column widths.
LENGTH_LIMITS = [
    ("exits", "description", 60),
    ("exits", "exit_city", 20),
    ("exits", "exit_state", 2),
    ("owners", "owner_state", 2),
    ("owners", "owner_license_id", 8),
    ("owners", "name", 60),
    ("owners", "address", 60),
    ("vehicles", "vehicle_state", 2),
    ("vehicles", "vehicle_license_plate", 7),
    ("vehicles", "owner_state", 2),
    ("vehicles", "owner_license_id", 8),
    ("vehicles", "color", 2),
    ("photos", "vehicle_state", 2),
    ("photos", "vehicle_license_plate", 7),
]

VEHICLE_KEY = ["vehicle_state", "vehicle_license_plate"]
OWNER_KEY = ["owner_state", "owner_license_id"]
