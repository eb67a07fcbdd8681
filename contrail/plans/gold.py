"""Gold layer jobs: the star schema tables and their data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.functions.columns import date_key
from contrail.operators import model, quality
from contrail.operators.model import StarSchema
from contrail.plans.inputs import Inputs
from contrail.plans.sql import over_star
from contrail.session import fresh_dir
from contrail.sources import sinks

# Key columns checked by the NOT NULL tests, per gold table.
NOT_NULL_TESTS = {
    "fact_flights": ["flight_id", "departure_airport_id", "arrival_airport_id", "airline_id",
                     "aircraft_id", "date_id"],
    "dim_airport": ["airport_id"],
    "dim_airline": ["airline_id"],
    "dim_aircraft": ["aircraft_id"],
    "dim_date": ["date_id", "date"],
}

# Columns checked by the UNIQUE tests, as (table, column).
UNIQUE_TESTS = [
    ("fact_flights", "flight_id"), ("dim_airport", "airport_id"),
    ("dim_airport", "airport_code"), ("dim_airline", "airline_id"),
    ("dim_aircraft", "aircraft_id"), ("dim_date", "date_id"),
]


def write_star(star: StarSchema, gold_root: str) -> dict[str, str]:
    """Write the five gold tables below ``gold_root``; returns their paths."""
    paths = {}
    for name, df in star.tables().items():
        path = f"{gold_root}/{name}"
        sinks.write_table(df, path)
        paths[name] = path
    return paths


def read_star(spark: SparkSession, paths: dict[str, str]) -> StarSchema:
    return StarSchema(**{name: spark.read.parquet(p) for name, p in paths.items()})


# The stored fact table also keeps what tells one flight from another.
FACT_KEY = ("first_seen", "last_seen")


def start_star(strict: DataFrame, clean_airports: DataFrame, gold_root: str) -> dict[str, str]:
    """Write a star schema that later loads can extend; returns the tables' paths."""
    star = model.build_star(strict, clean_airports)
    star.fact_flights = model.fact_flights(strict, star.dim_airport, star.dim_airline,
                                           star.dim_aircraft, FACT_KEY)
    return write_star(star, gold_root)


def extend_star(spark: SparkSession, strict: DataFrame, clean_airports: DataFrame,
                paths: dict[str, str]) -> None:
    """Add flights to a star schema that ``start_star`` wrote.

    Keys already given never change: new airports, airlines and aircraft get the numbers
    after the highest in use, and days are added without a gap.  Flights that the fact
    table holds are left out, so a load can be repeated, also after it failed half-way.
    Rows are only appended; one load may run at a time.
    """
    star = read_star(spark, paths)
    additions = {
        "dim_airport": model.new_members(star.dim_airport, model.airport_members(clean_airports),
                                         ["airport_code"], "airport_id"),
        "dim_airline": model.new_members(star.dim_airline, model.airline_members(strict),
                                         ["airline_code"], "airline_id"),
        "dim_aircraft": model.new_members(star.dim_aircraft, model.aircraft_members(strict),
                                          S.AIRCRAFT_ATTRIBUTES, "aircraft_id"),
        "dim_date": model.new_dates(star.dim_date, strict)}
    for name, rows in additions.items():
        rows.write.mode("append").parquet(paths[name])
    star = read_star(spark, paths)
    # Only facts of the days that the new flights cover can be the same flights.
    day = date_key("first_seen")
    first, last = strict.agg(F.min(day), F.max(day)).first()
    loaded = star.fact_flights.where(F.col("date_id").between(first, last)).select(
        F.col("flight_id").cast("bigint").alias("id"), *FACT_KEY)
    added = model.fact_flights(strict.join(loaded, S.FLIGHT_KEY, "left_anti"), star.dim_airport,
                               star.dim_airline, star.dim_aircraft, FACT_KEY)
    added.write.mode("append").parquet(paths["fact_flights"])


def star_row_counts(star: StarSchema) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_tests(star: StarSchema) -> DataFrame:
    tables = star.tables()
    parts = [quality.check_not_null(tables[t], t, cols) for t, cols in NOT_NULL_TESTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_tests(star: StarSchema) -> DataFrame:
    tables = star.tables()
    parts = [quality.check_unique(tables[t], t, c) for t, c in UNIQUE_TESTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold star schema to a fresh folder; rows written per table."""
    star = Inputs(spark, root).star
    paths = write_star(star, fresh_dir(spark, "gold"))
    return star_row_counts(read_star(spark, paths))


BUILD_STAR_SCHEMA_SQL = over_star("""
SELECT 'dim_airport' AS table_name, count(*)::BIGINT AS row_count FROM dim_airport
UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_flights', count(*) FROM fact_flights
""")


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).dim_airport


DIM_AIRPORT_SQL = over_star("SELECT * FROM dim_airport")


def dim_airline(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).dim_airline


DIM_AIRLINE_SQL = over_star("SELECT * FROM dim_airline")


def dim_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).dim_aircraft


DIM_AIRCRAFT_SQL = over_star("SELECT * FROM dim_aircraft")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).dim_date


DIM_DATE_SQL = over_star("SELECT * FROM dim_date")


def fact_flights(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).star.fact_flights


FACT_FLIGHTS_SQL = over_star("SELECT * FROM fact_flights")


def gold_not_null_tests(spark: SparkSession, root: str) -> DataFrame:
    return not_null_tests(Inputs(spark, root).star)


def _not_null_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"(count(*) FILTER (WHERE {column} IS NULL))::BIGINT AS null_count FROM {table}")


GOLD_NOT_NULL_TESTS_SQL = over_star(
    "SELECT *, null_count = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_not_null_sql(t, c) for t, cols in NOT_NULL_TESTS.items()
                           for c in cols)
    + "\n)")


def gold_unique_tests(spark: SparkSession, root: str) -> DataFrame:
    return unique_tests(Inputs(spark, root).star)


def _unique_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"count(*)::BIGINT AS repeated_values, coalesce(sum(n), 0)::BIGINT AS rows_involved, "
            f"count(*) = 0 AS passed FROM (SELECT {column}, count(*) AS n FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)")


GOLD_UNIQUE_TESTS_SQL = over_star("\nUNION ALL\n".join(_unique_sql(t, c) for t, c in UNIQUE_TESTS))
