"""The whole flow in one job: land, clean strictly, load the warehouse,
build the star schema and run the data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import airports as airport_ops
from contrail.operators import landing, quality, traffic
from contrail.operators.model import build_star
from contrail.plans import gold
from contrail.plans.cleaning import read_silver, run_clean_strict
from contrail.plans.ingest import read_bronze, run_ingest
from contrail.plans.warehouse import Warehouse, run_load

MEASURES = [
    "bronze_rows", "silver_rows", "inserted_rows", "fact_rows", "dim_airport_rows",
    "dim_airline_rows", "dim_aircraft_rows", "dim_date_rows", "not_null_violations",
    "repeated_flight_ids", "unknown_airport_codes", "invalid_typecodes",
]


def run_flow(spark: SparkSession, flights: DataFrame, files: DataFrame,
             airports_raw: DataFrame, wh: Warehouse, work_root: str,
             year: int = 2024) -> DataFrame:
    """Run every layer below ``work_root``; one (measure, value) row each.

    Empty or malformed source files are reported by landing but do not stop
    the flow.  Every count is read from what was written.
    """
    bronze_root, silver_root, gold_root = (f"{work_root}/{p}" for p in ("bronze", "silver", "gold"))
    try:
        report = run_ingest(spark, flights, files, year, bronze_root)
    except landing.IngestError as failed:
        report = failed.report
    values = {"bronze_rows": report.agg(F.sum("rows_landed")).first()[0] or 0}

    clean = run_clean_strict(read_bronze(spark, bronze_root), silver_root)
    values["silver_rows"] = clean.rows_out
    silver = read_silver(spark, silver_root)

    values["inserted_rows"] = run_load(spark, silver_root, wh).count()

    clean_airports = airport_ops.clean_airports(airports_raw)
    paths = gold.write_star(build_star(silver, clean_airports), gold_root)
    star = gold.read_star(spark, paths)
    for row in gold.star_row_counts(star).collect():
        name = "fact_rows" if row["table_name"] == "fact_flights" else f"{row['table_name']}_rows"
        values[name] = row["row_count"]

    values["not_null_violations"] = gold.not_null_tests(star).agg(
        F.sum("null_count")).first()[0] or 0
    values["repeated_flight_ids"] = (star.fact_flights.groupBy("flight_id").count()
                                     .where(F.col("count") > 1).count())
    values["unknown_airport_codes"] = traffic.unknown_airport_codes(silver, clean_airports).count()
    values["invalid_typecodes"] = silver.agg(quality.invalid_typecodes(silver)).first()[0]
    rows = [(m, int(values[m])) for m in MEASURES]
    return spark.createDataFrame(rows, "measure string, value bigint")
