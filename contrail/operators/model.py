"""The gold star schema: airport, airline, aircraft and date dimensions and
the flight fact table.

Dimension keys number natural keys from 1 in ascending order; id 0 is the
unknown member with NULL attributes, so every fact row finds a key and no
flight is lost.  Keys shift when new values appear, so the fact table and the
dimensions are rebuilt together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas as S
from contrail.functions.columns import date_key
from contrail.operators.airports import airports_by_code
from contrail.operators.numbering import number_rows


def _with_unknown(dim: DataFrame, id_col: str) -> DataFrame:
    spark = dim.sparkSession
    unknown = spark.createDataFrame([(0,)], f"{id_col} int")
    for c in dim.columns:
        if c != id_col:
            unknown = unknown.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return unknown.unionByName(dim.select(id_col, *[c for c in dim.columns if c != id_col]))


def airport_members(clean_airports: DataFrame) -> DataFrame:
    """One row per airport code; the lowest ``id`` wins."""
    return airports_by_code(clean_airports).select(
        F.col("ident").alias("airport_code"),
        F.col("municipality").alias("city"),
        F.col("iso_country").alias("country"))


def airline_members(strict: DataFrame) -> DataFrame:
    """The operator codes seen in strict silver."""
    return (strict.where((F.col("icao_operator") != "") & F.col("icao_operator").isNotNull())
            .select(F.col("icao_operator").alias("airline_code")).distinct())


def aircraft_members(strict: DataFrame) -> DataFrame:
    """The distinct (registration, model, typecode, class), unless all four are null."""
    return strict.select(*S.AIRCRAFT_ATTRIBUTES).dropna("all").distinct()


def dim_airport(clean_airports: DataFrame) -> DataFrame:
    """One row per airport code (lowest ``id`` wins), numbered by code."""
    codes = airport_members(clean_airports)
    numbered = number_rows(codes, [F.col("airport_code").asc()], "airport_id")
    return _with_unknown(numbered, "airport_id").select(
        "airport_id", "airport_code", "city", "country")


def dim_airline(strict: DataFrame) -> DataFrame:
    """One row per operator code seen in strict silver, numbered by code."""
    codes = airline_members(strict)
    numbered = number_rows(codes, [F.col("airline_code").asc()], "airline_id")
    return _with_unknown(numbered, "airline_id").select("airline_id", "airline_code")


def dim_aircraft(strict: DataFrame) -> DataFrame:
    """One row per distinct (registration, model, typecode, class)."""
    attrs = S.AIRCRAFT_ATTRIBUTES
    combos = aircraft_members(strict)
    numbered = number_rows(combos, [F.col(c).asc_nulls_last() for c in attrs], "aircraft_id")
    return _with_unknown(numbered, "aircraft_id").select("aircraft_id", *attrs)


def dim_date(strict: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last flight start."""
    bounds = strict.agg(F.min(F.to_date("first_seen")).alias("lo"),
                        F.max(F.to_date("first_seen")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(date_key("date").alias("date_id"), F.col("date").cast(T.DateType()))


def fact_flights(strict: DataFrame, airports: DataFrame | None, airlines: DataFrame | None,
                 aircraft: DataFrame | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per strict silver flight with dimension keys.

    ``keep`` names silver columns to add after the fact table's own.

    Unmatched codes and the all-NULL aircraft get key 0.  Dimensions are
    joined as Spark sees fit from their size.
    A dimension passed as None is left out together with its key columns,
    for reports that need only some keys.
    """
    f = strict.select("id", "adep", "ades", "icao_operator", *S.AIRCRAFT_ATTRIBUTES,
                      "flight_duration_min", "year", "month", "day", *keep)
    keys = []
    if airports is not None:
        ap = (airports.where(F.col("airport_id") != 0)
                                .select("airport_id", "airport_code"))
        dep = ap.select(F.col("airport_code").alias("_dep_code"),
                        F.col("airport_id").alias("departure_airport_id"))
        arr = ap.select(F.col("airport_code").alias("_arr_code"),
                        F.col("airport_id").alias("arrival_airport_id"))
        f = f.join(dep, f["adep"] == dep["_dep_code"], "left")
        f = f.join(arr, f["ades"] == arr["_arr_code"], "left")
        keys += ["departure_airport_id", "arrival_airport_id"]
    if airlines is not None:
        al = (airlines.where(F.col("airline_id") != 0)
                                .select(F.col("airline_code").alias("_al_code"), "airline_id"))
        f = f.join(al, f["icao_operator"] == al["_al_code"], "left")
        keys.append("airline_id")
    if aircraft is not None:
        ac_cols = {c: f"_ac_{c}" for c in S.AIRCRAFT_ATTRIBUTES}
        ac = (aircraft.select(
            "aircraft_id", *[F.col(c).alias(a) for c, a in ac_cols.items()]))
        ac_cond = None
        for c, a in ac_cols.items():
            cond = f[c].eqNullSafe(ac[a])
            ac_cond = cond if ac_cond is None else ac_cond & cond
        f = f.join(ac, ac_cond, "left")
        keys.append("aircraft_id")
    return f.select(
        F.col("id").cast("string").alias("flight_id"),
        *[F.coalesce(k, F.lit(0)).cast("int").alias(k) for k in keys],
        F.col("flight_duration_min").cast("int").alias("duration_minutes"),
        (F.col("year") * 10000 + F.col("month") * 100 + F.col("day")).cast("int").alias("date_id"),
        *keep,
    )


def new_members(known: DataFrame, members: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """The members whose ``key`` the dimension ``known`` lacks, numbered after its highest id.

    Ids already given stay as they are; null equals null.
    """
    given = known.select(*[F.col(c).alias(f"_known_{c}") for c in key])
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_known_{c}"))
    new = members.join(given, same, "left_anti")
    last = known.agg(F.max(id_col)).first()[0] or 0
    order = [F.col(c).asc_nulls_last() for c in key]
    return number_rows(new, order, id_col, start=last + 1).select(*known.columns)


def new_dates(known: DataFrame, strict: DataFrame) -> DataFrame:
    """The days that ``dim_date`` lacks, so that it has no gap up to the new flights."""
    days = known.select(F.col("date").cast("timestamp_ntz").alias("first_seen")).unionByName(
        strict.select("first_seen"))
    return dim_date(days).join(known.select("date_id"), "date_id", "left_anti")


@dataclass
class StarSchema:
    dim_airport: DataFrame
    dim_airline: DataFrame
    dim_aircraft: DataFrame
    dim_date: DataFrame
    fact_flights: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.GOLD_TABLES}


def build_star(strict: DataFrame, clean_airports: DataFrame) -> StarSchema:
    """All five gold tables from strict silver and the cleaned airport list."""
    airports = dim_airport(clean_airports)
    airlines = dim_airline(strict)
    aircraft = dim_aircraft(strict)
    dates = dim_date(strict)
    fact = fact_flights(strict, airports, airlines, aircraft)
    return StarSchema(airports, airlines, aircraft, dates, fact)
