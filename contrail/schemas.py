"""Column lists and Spark schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Columns of a raw flight row, in file order, with their Spark types.
FLIGHT_FIELDS = [
    ("id", T.LongType()),
    ("icao24", T.StringType()),
    ("flt_id", T.StringType()),
    ("dof", T.TimestampNTZType()),
    ("adep", T.StringType()),
    ("ades", T.StringType()),
    ("adep_p", T.StringType()),
    ("ades_p", T.StringType()),
    ("registration", T.StringType()),
    ("model", T.StringType()),
    ("typecode", T.StringType()),
    ("icao_aircraft_class", T.StringType()),
    ("icao_operator", T.StringType()),
    ("first_seen", T.TimestampNTZType()),
    ("last_seen", T.TimestampNTZType()),
    ("version", T.StringType()),
    ("unix_time", T.LongType()),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

# A flight row as delivered, with the path of the monthly file it came from.
RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in FLIGHT_FIELDS]
    + [T.StructField("source_file", T.StringType())]
)
RAW_FLIGHT_COLUMNS = FLIGHT_COLUMNS + ["source_file"]

DATE_PARTS = ["year", "month", "day"]

# Columns a flight needs to enter strict silver, in the order they are checked.
REQUIRED_FLIGHT_COLUMNS = [
    "id", "icao24", "dof", "adep", "ades", "first_seen", "last_seen", "unix_time",
]

# Key of one observed flight; repeated keys are collapsed by cleaning.
FLIGHT_KEY = ["id", "first_seen", "last_seen"]

DURATION_COLUMNS = ["flight_duration_sec", "flight_duration_min", "flight_duration_hour"]

STRICT_SILVER_COLUMNS = FLIGHT_COLUMNS + DURATION_COLUMNS + DATE_PARTS
BASIC_SILVER_COLUMNS = RAW_FLIGHT_COLUMNS + DATE_PARTS

AIRPORT_COLUMNS = [
    "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
    "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
    "icao_code", "iata_code", "gps_code", "local_code", "home_link",
    "wikipedia_link", "keywords",
]
AIRPORT_NUMERIC_COLUMNS = ["latitude_deg", "longitude_deg", "elevation_ft"]

# The warehouse flights table and its staging twin.
WAREHOUSE_FLIGHT_SCHEMA = T.StructType([
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("adep", T.StringType()),
    T.StructField("ades", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])
WAREHOUSE_FLIGHT_COLUMNS = [f.name for f in WAREHOUSE_FLIGHT_SCHEMA.fields]
MERGE_KEY = ["icao24", "first_seen"]

# Gold star schema.
GOLD_TABLES = ["dim_airport", "dim_airline", "dim_aircraft", "dim_date", "fact_flights"]
AIRCRAFT_ATTRIBUTES = ["registration", "model", "typecode", "icao_aircraft_class"]

# Manifest of landed source files.
FILE_MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("schema_columns", T.ArrayType(T.StringType())),
])
