"""Record schemas and output column orders, kept as data.

The flight feed sends each aircraft as a positional "state vector".  The slot
numbers below are the positions the position table reads; slots 3, 4 and 12
(time of position, last contact, sensors) and anything past 16 are ignored.
"""

from pyspark.sql import types as T

# (column, slot in the state vector, Spark type) for the position table.
STATE_SLOTS = [
    ("icao24", 0, "string"),
    ("callsign", 1, "string"),
    ("origin_country", 2, "string"),
    ("longitude", 5, "double"),
    ("latitude", 6, "double"),
    ("baro_altitude", 7, "double"),
    ("on_ground", 8, "boolean"),
    ("velocity", 9, "double"),
    ("true_track", 10, "double"),
    ("vertical_rate", 11, "double"),
    ("geo_altitude", 13, "double"),
    ("squawk", 14, "string"),
    ("spi", 15, "boolean"),
    ("position_source", 16, "bigint"),
]

PARSED_POSITION_COLUMNS = [name for name, _, _ in STATE_SLOTS]
POSITION_COLUMNS = PARSED_POSITION_COLUMNS + ["ingestion_time"]

_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "bigint": T.LongType(),
}

POSITION_SCHEMA = T.StructType(
    [T.StructField(n, _TYPES[t], True) for n, _, t in STATE_SLOTS]
    + [T.StructField("ingestion_time", T.TimestampType(), True)]
)

FLIGHT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("json_value", T.StringType(), True),
    T.StructField("broker_time", T.TimestampType(), True),
])

AIRPORT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("json_value", T.StringType(), True),
    T.StructField("broker_time", T.TimestampType(), True),
])


def _value_unit(value_type=T.DoubleType()):
    return T.StructType([
        T.StructField("value", value_type, True),
        T.StructField("unit", T.LongType(), True),
    ])


RUNWAY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), True),
    T.StructField("designator", T.StringType(), True),
    T.StructField("trueHeading", T.DoubleType(), True),
    T.StructField("alignedTrueNorth", T.BooleanType(), True),
    T.StructField("operations", T.LongType(), True),
    T.StructField("mainRunway", T.BooleanType(), True),
    T.StructField("turnDirection", T.LongType(), True),
    T.StructField("takeOffOnly", T.BooleanType(), True),
    T.StructField("landingOnly", T.BooleanType(), True),
    T.StructField("surface", T.StructType([
        T.StructField("composition", T.ArrayType(T.LongType()), True),
        T.StructField("mainComposite", T.LongType(), True),
        T.StructField("condition", T.LongType(), True),
    ]), True),
    T.StructField("dimension", T.StructType([
        T.StructField("length", _value_unit(), True),
        T.StructField("width", _value_unit(), True),
    ]), True),
    T.StructField("declaredDistance", T.StructType([
        T.StructField("tora", _value_unit(), True),
        T.StructField("lda", _value_unit(), True),
    ]), True),
    T.StructField("pilotCtrlLighting", T.BooleanType(), True),
])

# The airport document as the feed sends it.  Timestamps arrive as ISO-8601
# text and are converted after parsing so that a bad one nulls only itself.
AIRPORT_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("type", T.LongType(), True),
    T.StructField("trafficType", T.ArrayType(T.LongType()), True),
    T.StructField("magneticDeclination", T.DoubleType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType(), True),
        T.StructField("coordinates", T.ArrayType(T.DoubleType()), True),
    ]), True),
    T.StructField("elevation", T.StructType([
        T.StructField("value", T.DoubleType(), True),
        T.StructField("unit", T.LongType(), True),
        T.StructField("referenceDatum", T.LongType(), True),
    ]), True),
    T.StructField("elevationGeoid", T.StructType([
        T.StructField("geoidHeight", T.DoubleType(), True),
        T.StructField("hae", T.DoubleType(), True),
    ]), True),
    T.StructField("ppr", T.BooleanType(), True),
    T.StructField("private", T.BooleanType(), True),
    T.StructField("skydiveActivity", T.BooleanType(), True),
    T.StructField("winchOnly", T.BooleanType(), True),
    T.StructField("runways", T.ArrayType(RUNWAY_DOCUMENT_SCHEMA), True),
    T.StructField("createdAt", T.StringType(), True),
    T.StructField("updatedAt", T.StringType(), True),
    T.StructField("createdBy", T.StringType(), True),
    T.StructField("updatedBy", T.StringType(), True),
    T.StructField("__v", T.LongType(), True),
])

AIRPORT_COLUMNS = [
    "api_id", "name", "type", "traffic_type", "magnetic_declination", "country",
    "longitude", "latitude", "elevation_value", "elevation_unit",
    "elevation_reference_datum", "elevation_geoid_height", "elevation_hae", "ppr",
    "private", "skydive_activity", "winch_only", "created_at", "updated_at",
    "created_by", "updated_by", "version", "geometry_type",
]

RUNWAY_COLUMNS = [
    "airport_api_id", "runway_api_id", "designator", "true_heading",
    "aligned_true_north", "operations", "main_runway", "turn_direction",
    "take_off_only", "landing_only", "surface_composition", "surface_main_composite",
    "surface_condition", "length_value", "length_unit", "width_value", "width_unit",
    "tora_value", "tora_unit", "lda_value", "lda_unit", "pilot_ctrl_lighting",
]

# Transponder codes that signal an emergency: hijack, radio failure, general emergency.
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]
