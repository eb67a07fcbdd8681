"""Traffic reports over strict silver flights (no star schema needed).

Each report aggregates first (partial aggregation before the shuffle keeps a
hub airport or a busy route from overloading one task) and runs windows only
over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import great_circle_km
from contrail.operators.airports import airport_coordinates



def _minutes_if_nonnegative():
    return F.when(F.col("flight_duration_sec") >= 0, F.col("flight_duration_sec") / 60.0)


def route_traffic_monthly(strict: DataFrame) -> DataFrame:
    return (strict.groupBy("year", "month", "adep", "ades")
            .agg(F.count("*").alias("flights"),
                 F.count_distinct("icao24").alias("aircraft"),
                 F.avg(_minutes_if_nonnegative()).alias("mean_duration_minutes"))
            .select("year", "month", "adep", "ades", F.col("flights").cast("bigint"),
                    F.col("aircraft").cast("bigint"),
                    F.col("mean_duration_minutes").cast("double")))


def route_duration_stats(strict: DataFrame) -> DataFrame:
    """Min, max, mean and median minutes per directed route.

    ``percentile`` keeps one counter per distinct duration of a route, which
    stays small because durations are whole seconds of at most a few days.
    """
    m = (F.col("flight_duration_sec") / 60.0).alias("m")
    rows = strict.where(F.col("flight_duration_sec") >= 0).select("adep", "ades", m)
    return (rows.groupBy("adep", "ades")
            .agg(F.count("*").cast("bigint").alias("flights"),
                 F.min("m").alias("min_minutes"), F.max("m").alias("max_minutes"),
                 F.avg("m").alias("mean_minutes"),
                 F.percentile("m", 0.5).alias("median_minutes")))


def approx_duration_quantiles(strict: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of durations per departure airport.

    ``percentile_approx`` keeps a mergeable summary of bounded size per group
    (rank error about 1/accuracy), so a hub costs as little as a small field.
    Reported values are durations that occur at the airport.
    """
    rows = strict.where(F.col("flight_duration_sec") >= 0)
    q = F.percentile_approx("flight_duration_sec", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("adep").agg(F.count("*").alias("flights"), q.alias("q"))
    return agg.select("adep", F.col("flights").cast("bigint"),
                      F.col("q")[0].cast("bigint").alias("p50_sec"),
                      F.col("q")[1].cast("bigint").alias("p90_sec"),
                      F.col("q")[2].cast("bigint").alias("p99_sec"))


def operator_fleet_mix(strict: DataFrame) -> DataFrame:
    rows = strict.where((F.col("icao_operator") != "") & F.col("typecode").isNotNull())
    return (rows.groupBy("icao_operator", "typecode")
            .agg(F.count_distinct("icao24").cast("bigint").alias("aircraft"),
                 F.count("*").cast("bigint").alias("flights")))


def weekday_profile(strict: DataFrame) -> DataFrame:
    per = (strict.groupBy(((F.dayofweek("first_seen") + 5) % 7 + 1).cast("int").alias("weekday"))
           .agg(F.count("*").alias("flights")))
    total = Window.partitionBy()  # seven rows at most
    return per.select("weekday", F.col("flights").cast("bigint"),
                      (F.col("flights") / F.sum("flights").over(total)).alias("share"))


def hourly_departure_profile(strict: DataFrame) -> DataFrame:
    per = (strict.groupBy("adep", F.hour("first_seen").cast("int").alias("hour"))
           .agg(F.count("*").alias("flights")))
    by_airport = Window.partitionBy("adep")
    return per.select("adep", "hour", F.col("flights").cast("bigint"),
                      (F.col("flights") / F.sum("flights").over(by_airport)).alias("share"))


def top_routes_per_airport(strict: DataFrame, k: int = 3) -> DataFrame:
    per = strict.groupBy("adep", "ades").agg(F.count("*").alias("flights"))
    w = Window.partitionBy("adep").orderBy(F.col("flights").desc(), F.col("ades").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "adep", "rank", "ades", F.col("flights").cast("bigint"))


def airport_daily_movements(strict: DataFrame) -> DataFrame:
    dep = (strict.groupBy(F.col("adep").alias("airport_code"),
                          F.to_date("first_seen").alias("date"))
           .agg(F.count("*").alias("departures")))
    arr = (strict.groupBy(F.col("ades").alias("airport_code"),
                          F.to_date("last_seen").alias("date"))
           .agg(F.count("*").alias("arrivals")))
    both = dep.join(arr, ["airport_code", "date"], "full")
    return both.select(
        "airport_code", "date",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
    ).withColumn("movements", F.col("departures") + F.col("arrivals"))


def unknown_airport_codes(strict: DataFrame, clean_airports: DataFrame) -> DataFrame:
    """Codes of strict flights that match no cleaned airport (exact match)."""
    roles = strict.select(F.inline(F.array(
        F.struct(F.lit("departure").alias("role"), F.col("adep").alias("code")),
        F.struct(F.lit("arrival").alias("role"), F.col("ades").alias("code")))))
    per = roles.groupBy("role", "code").agg(F.count("*").cast("bigint").alias("flights"))
    idents = clean_airports.select(F.col("ident").alias("code")).distinct()
    return per.join(idents, "code", "left_anti").select("role", "code", "flights")


def route_distances(strict: DataFrame, clean_airports: DataFrame) -> DataFrame:
    per = strict.groupBy("adep", "ades").agg(F.count("*").cast("bigint").alias("flights"))
    coords = airport_coordinates(clean_airports)
    dep = coords.select(F.col("code").alias("adep"), F.col("lat").alias("lat1"),
                        F.col("lon").alias("lon1"))
    arr = coords.select(F.col("code").alias("ades"), F.col("lat").alias("lat2"),
                        F.col("lon").alias("lon2"))
    j = per.join(dep, "adep").join(arr, "ades")
    return j.select("adep", "ades", "flights",
                    great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"),
                                    F.col("lon2")).alias("distance_km"))


def implausible_speed_flights(strict: DataFrame, clean_airports: DataFrame,
                              max_kmh: float = 1200.0) -> DataFrame:
    coords = airport_coordinates(clean_airports)
    dep = coords.select(F.col("code").alias("adep"), F.col("lat").alias("lat1"),
                        F.col("lon").alias("lon1"))
    arr = coords.select(F.col("code").alias("ades"), F.col("lat").alias("lat2"),
                        F.col("lon").alias("lon2"))
    rows = strict.where(F.col("flight_duration_sec") > 0).select(
        "id", "first_seen", "last_seen", "adep", "ades", "flight_duration_sec")
    j = rows.join(dep, "adep").join(arr, "ades")
    dist = great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    out = j.select("id", "first_seen", "last_seen", "adep", "ades", dist.alias("distance_km"),
                   (dist / (F.col("flight_duration_sec") / 3600.0)).alias("speed_kmh"))
    return out.where(F.col("speed_kmh") > max_kmh)


def country_pair_traffic(strict: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and routes between countries of known airports."""
    per = strict.groupBy("adep", "ades").agg(F.count("*").alias("flights"))
    ap = (airports.where(F.col("airport_id") != 0)
                            .select("airport_code", "country"))
    j = (per.join(ap.select(F.col("airport_code").alias("adep"),
                            F.col("country").alias("departure_country")), "adep")
         .join(ap.select(F.col("airport_code").alias("ades"),
                         F.col("country").alias("arrival_country")), "ades")
         .where(F.col("departure_country").isNotNull() & F.col("arrival_country").isNotNull()))
    return (j.groupBy("departure_country", "arrival_country")
            .agg(F.sum("flights").cast("bigint").alias("flights"),
                 F.count("*").cast("bigint").alias("routes")))


def repeated_flight_ids(strict: DataFrame) -> DataFrame:
    return (strict.groupBy("id").agg(F.count("*").cast("bigint").alias("rows"))
            .where(F.col("rows") > 1))


def operator_monthly_activity(strict: DataFrame) -> DataFrame:
    """Flights, aircraft, airports served and airborne hours per operator and
    month.  Airport sets are bounded by the number of airports."""
    rows = strict.where(F.col("icao_operator") != "")
    sec = F.sum(F.when(F.col("flight_duration_sec") >= 0, F.col("flight_duration_sec")))
    agg = rows.groupBy("icao_operator", "year", "month").agg(
        F.count("*").alias("flights"), F.count_distinct("icao24").alias("aircraft"),
        F.collect_set("adep").alias("deps"), F.collect_set("ades").alias("arrs"),
        sec.alias("sec"))
    return agg.select(
        "icao_operator", "year", "month", F.col("flights").cast("bigint"),
        F.col("aircraft").cast("bigint"),
        F.size(F.array_union("deps", "arrs")).cast("bigint").alias("airports"),
        (F.coalesce(F.col("sec"), F.lit(0)) / 3600.0).alias("block_hours"))
