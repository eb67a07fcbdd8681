"""Traffic and aircraft reports over strict silver, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aircraft, airborne, airports, flight_times, recovery, traffic
from contrail.plans.inputs import Inputs
from contrail.plans.sql import CLEAN_AIRPORTS_CTE, STAR_CTE, STRICT_SILVER_CTE, over_strict, with_ctes
from contrail.sources import tables

_HAVERSINE = """2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude_deg - a.latitude_deg) / 2), 2)
  + cos(radians(a.latitude_deg)) * cos(radians(b.latitude_deg))
  * pow(sin(radians(b.longitude_deg - a.longitude_deg) / 2), 2)))"""

_COORDS_CTE = """coords AS (SELECT ident, latitude_deg, longitude_deg FROM air_by_code
  WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL)"""


def route_traffic_monthly(spark: SparkSession, root: str) -> DataFrame:
    return traffic.route_traffic_monthly(Inputs(spark, root).strict)


ROUTE_TRAFFIC_MONTHLY_SQL = over_strict("""
SELECT year, month, adep, ades, count(*)::BIGINT AS flights,
  count(DISTINCT icao24)::BIGINT AS aircraft,
  avg(CASE WHEN flight_duration_sec >= 0 THEN flight_duration_sec / 60.0 END)::DOUBLE
    AS mean_duration_minutes
FROM strict GROUP BY year, month, adep, ades
""")


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return traffic.route_duration_stats(Inputs(spark, root).strict)


ROUTE_DURATION_STATS_SQL = over_strict("""
SELECT adep, ades, count(*)::BIGINT AS flights, min(m) AS min_minutes, max(m) AS max_minutes,
  avg(m) AS mean_minutes, quantile_cont(m, 0.5) AS median_minutes
FROM (SELECT adep, ades, flight_duration_sec / 60.0 AS m FROM strict
      WHERE flight_duration_sec >= 0)
GROUP BY adep, ades
""")


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_duration_quantiles(Inputs(spark, root).strict)


def operator_fleet_mix(spark: SparkSession, root: str) -> DataFrame:
    return traffic.operator_fleet_mix(Inputs(spark, root).strict)


OPERATOR_FLEET_MIX_SQL = over_strict("""
SELECT icao_operator, typecode, count(DISTINCT icao24)::BIGINT AS aircraft,
       count(*)::BIGINT AS flights
FROM strict WHERE icao_operator <> '' AND typecode IS NOT NULL
GROUP BY icao_operator, typecode
""")


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekday_profile(Inputs(spark, root).strict)


WEEKDAY_PROFILE_SQL = over_strict("""
SELECT CAST(isodow(first_seen) AS INTEGER) AS weekday, count(*)::BIGINT AS flights,
       count(*) / sum(count(*)) OVER () AS share
FROM strict GROUP BY 1
""")


def hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hourly_departure_profile(Inputs(spark, root).strict)


HOURLY_DEPARTURE_PROFILE_SQL = over_strict("""
SELECT adep, CAST(hour(first_seen) AS INTEGER) AS hour, count(*)::BIGINT AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY adep) AS share
FROM strict GROUP BY 1, 2
""")


def top_routes_per_airport(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return traffic.top_routes_per_airport(Inputs(spark, root).strict, k)


TOP_ROUTES_PER_AIRPORT_SQL = over_strict("""
SELECT adep, rank, ades, flights FROM (
  SELECT adep, ades, count(*)::BIGINT AS flights,
    CAST(row_number() OVER (PARTITION BY adep ORDER BY count(*) DESC, ades) AS INTEGER) AS rank
  FROM strict GROUP BY adep, ades)
WHERE rank <= 3
""")


def airport_daily_movements(spark: SparkSession, root: str) -> DataFrame:
    return traffic.airport_daily_movements(Inputs(spark, root).strict)


AIRPORT_DAILY_MOVEMENTS_SQL = over_strict("""
SELECT airport_code, date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(dep) + sum(arr))::BIGINT AS movements
FROM (SELECT adep AS airport_code, CAST(first_seen AS DATE) AS date, 1 AS dep, 0 AS arr FROM strict
      UNION ALL
      SELECT ades, CAST(last_seen AS DATE), 0, 1 FROM strict)
GROUP BY airport_code, date
""")


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return traffic.route_distances(inputs.strict, inputs.airports)


ROUTE_DISTANCES_SQL = with_ctes(STRICT_SILVER_CTE, CLEAN_AIRPORTS_CTE, _COORDS_CTE, select=f"""
SELECT r.adep, r.ades, r.flights, {_HAVERSINE} AS distance_km
FROM (SELECT adep, ades, count(*)::BIGINT AS flights FROM strict GROUP BY adep, ades) r
JOIN coords a ON a.ident = r.adep JOIN coords b ON b.ident = r.ades
""")


def implausible_speed_flights(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return traffic.implausible_speed_flights(inputs.strict, inputs.airports)


IMPLAUSIBLE_SPEED_FLIGHTS_SQL = with_ctes(STRICT_SILVER_CTE, CLEAN_AIRPORTS_CTE, _COORDS_CTE,
                                          select=f"""
SELECT * FROM (
  SELECT s.id, s.first_seen, s.last_seen, s.adep, s.ades, {_HAVERSINE} AS distance_km,
         {_HAVERSINE} / (s.flight_duration_sec / 3600.0) AS speed_kmh
  FROM strict s JOIN coords a ON a.ident = s.adep JOIN coords b ON b.ident = s.ades
  WHERE s.flight_duration_sec > 0)
WHERE speed_kmh > 1200
""")


def country_pair_traffic(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return traffic.country_pair_traffic(inputs.strict, inputs.dim_airport)


COUNTRY_PAIR_TRAFFIC_SQL = with_ctes(STRICT_SILVER_CTE, CLEAN_AIRPORTS_CTE, STAR_CTE, select="""
SELECT d.country AS departure_country, a.country AS arrival_country,
       count(*)::BIGINT AS flights, count(DISTINCT (s.adep, s.ades))::BIGINT AS routes
FROM strict s
JOIN dim_airport d ON d.airport_id <> 0 AND d.airport_code = s.adep
JOIN dim_airport a ON a.airport_id <> 0 AND a.airport_code = s.ades
WHERE d.country IS NOT NULL AND a.country IS NOT NULL
GROUP BY 1, 2
""")


def aircraft_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return aircraft.aircraft_utilisation(Inputs(spark, root).strict)


AIRCRAFT_UTILISATION_SQL = over_strict("""
, u AS (
  SELECT icao24, year, month, count(*)::BIGINT AS flights,
    coalesce(sum(CASE WHEN flight_duration_sec >= 0 THEN flight_duration_sec END), 0) / 3600.0
      AS block_hours
  FROM strict GROUP BY ALL),
c AS (
  SELECT icao24, year, month, count(DISTINCT code)::BIGINT AS airports FROM (
    SELECT icao24, year, month, adep AS code FROM strict
    UNION ALL SELECT icao24, year, month, ades FROM strict) GROUP BY ALL)
SELECT u.icao24, u.year, u.month, flights, block_hours::DOUBLE AS block_hours, airports
FROM u JOIN c USING (icao24, year, month)
""")


def aircraft_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return aircraft.aircraft_attribute_conflicts(tables.flight_list(spark, root))


AIRCRAFT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT icao24, count(DISTINCT registration)::BIGINT AS registrations,
       count(DISTINCT typecode)::BIGINT AS typecodes, count(*)::BIGINT AS flights
FROM flight_list WHERE icao24 IS NOT NULL GROUP BY icao24
HAVING count(DISTINCT registration) > 1 OR count(DISTINCT typecode) > 1
"""

_PAIRS_CTE = """pairs AS (
  SELECT icao24, id, first_seen, last_seen, adep, ades,
    lag(id) OVER w AS prev_id, lag(first_seen) OVER w AS prev_first_seen,
    lag(last_seen) OVER w AS prev_last_seen, lag(ades) OVER w AS prev_ades
  FROM strict
  WINDOW w AS (PARTITION BY icao24 ORDER BY first_seen, last_seen, id))"""


def aircraft_rotation_breaks(spark: SparkSession, root: str) -> DataFrame:
    return aircraft.aircraft_rotation_breaks(Inputs(spark, root).strict)


AIRCRAFT_ROTATION_BREAKS_SQL = with_ctes(STRICT_SILVER_CTE, _PAIRS_CTE, select="""
SELECT icao24, prev_id, prev_first_seen, prev_ades, id AS next_id, first_seen AS next_first_seen,
  adep AS next_adep,
  ((epoch_us(first_seen) - epoch_us(prev_last_seen)) // 1000000) // 60 AS gap_minutes
FROM pairs WHERE prev_first_seen IS NOT NULL AND adep <> prev_ades
""")


def turnaround_times(spark: SparkSession, root: str) -> DataFrame:
    return aircraft.turnaround_times(Inputs(spark, root).strict)


TURNAROUND_TIMES_SQL = with_ctes(STRICT_SILVER_CTE, _PAIRS_CTE, select="""
SELECT prev_ades AS airport_code, count(*)::BIGINT AS turnarounds,
  avg(g)::DOUBLE AS mean_ground_minutes, quantile_cont(g, 0.5)::DOUBLE AS median_ground_minutes
FROM (SELECT prev_ades,
        ((epoch_us(first_seen) - epoch_us(prev_last_seen)) // 1000000) // 60 AS g
      FROM pairs WHERE prev_first_seen IS NOT NULL AND adep = prev_ades)
WHERE g >= 0 GROUP BY prev_ades
""")


def overlapping_aircraft_flights(spark: SparkSession, root: str) -> DataFrame:
    return aircraft.overlapping_aircraft_flights(Inputs(spark, root).strict)


OVERLAPPING_AIRCRAFT_FLIGHTS_SQL = over_strict("""
, f AS (SELECT icao24, id, first_seen, last_seen FROM strict WHERE last_seen >= first_seen)
SELECT a.icao24, a.id AS first_id, a.first_seen AS first_first_seen, a.last_seen AS first_last_seen,
  b.id AS second_id, b.first_seen AS second_first_seen, b.last_seen AS second_last_seen,
  (epoch_us(least(a.last_seen, b.last_seen)) - epoch_us(b.first_seen)) // 1000000 AS overlap_seconds
FROM f a JOIN f b ON a.icao24 = b.icao24
  AND (a.first_seen, a.last_seen, a.id) < (b.first_seen, b.last_seen, b.id)
WHERE a.first_seen < b.last_seen AND b.first_seen < a.last_seen
""")


def operator_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Flights, aircraft, airports served and airborne hours per operator and month."""
    return traffic.operator_monthly_activity(Inputs(spark, root).strict)


OPERATOR_MONTHLY_ACTIVITY_SQL = over_strict("""
, f AS (SELECT * FROM strict WHERE icao_operator <> ''),
u AS (SELECT icao_operator, year, month, count(*)::BIGINT AS flights,
        count(DISTINCT icao24)::BIGINT AS aircraft,
        coalesce(sum(CASE WHEN flight_duration_sec >= 0 THEN flight_duration_sec END), 0) / 3600.0
          AS block_hours
      FROM f GROUP BY ALL),
c AS (SELECT icao_operator, year, month, count(DISTINCT code)::BIGINT AS airports FROM (
        SELECT icao_operator, year, month, adep AS code FROM f
        UNION ALL SELECT icao_operator, year, month, ades FROM f) GROUP BY ALL)
SELECT icao_operator, year, month, flights, aircraft, airports, block_hours::DOUBLE AS block_hours
FROM u JOIN c USING (icao_operator, year, month)
""")


def aircraft_daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """The airport where each aircraft ends each day it flies."""
    return aircraft.aircraft_daily_positions(Inputs(spark, root).strict)


AIRCRAFT_DAILY_POSITIONS_SQL = over_strict("""
SELECT icao24, date, flights, last_id, end_airport, last_seen FROM (
  SELECT icao24, CAST(first_seen AS DATE) AS date, id AS last_id, ades AS end_airport, last_seen,
    count(*) OVER (PARTITION BY icao24, CAST(first_seen AS DATE))::BIGINT AS flights,
    row_number() OVER (PARTITION BY icao24, CAST(first_seen AS DATE)
                       ORDER BY first_seen DESC, last_seen DESC, id DESC) AS rn
  FROM strict)
WHERE rn = 1
""")


def daily_peak_airborne(spark: SparkSession, root: str) -> DataFrame:
    return airborne.daily_peak_airborne(Inputs(spark, root).strict)


DAILY_PEAK_AIRBORNE_SQL = over_strict(""", flown AS (SELECT * FROM strict WHERE last_seen > first_seen),
changes AS (
  SELECT first_seen AS moment, 1 AS change FROM flown
  UNION ALL SELECT last_seen, -1 FROM flown
  UNION ALL SELECT unnest(generate_series(
    (SELECT min(first_seen)::DATE::TIMESTAMP FROM flown),
    (SELECT max(last_seen)::DATE::TIMESTAMP FROM flown), INTERVAL 1 DAY)), 0
),
counted AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS flying FROM changes GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, CAST(flying AS BIGINT) AS peak_flights, moment AS peak_at
FROM counted WHERE flying > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY flying DESC, moment) = 1
""")


def recover_missing_airports(spark: SparkSession, root: str) -> DataFrame:
    return recovery.recover_airports(tables.flight_list(spark, root))


# Strict silver that keeps flights without a whole route, and what their neighbours know.
RECOVER_MISSING_AIRPORTS_SQL = with_ctes(
    STRICT_SILVER_CTE.replace("AND adep IS NOT NULL AND ades IS NOT NULL", "")
    .replace("AND upper(adep) <> upper(ades)", ""), select=""", near AS (
  SELECT id, first_seen, last_seen, icao24, adep, ades, upper(adep_p) AS adep_p, upper(ades_p) AS ades_p,
    lag(coalesce(ades, upper(ades_p))) OVER flights AS came_from,
    lead(coalesce(adep, upper(adep_p))) OVER flights AS goes_on_from
  FROM strict WINDOW flights AS (PARTITION BY icao24 ORDER BY first_seen, last_seen, id)
)
SELECT id, first_seen, last_seen, icao24, coalesce(adep, adep_p, came_from) AS departure,
  CASE WHEN adep IS NOT NULL THEN 'observed' WHEN adep_p IS NOT NULL THEN 'probable'
       WHEN came_from IS NOT NULL THEN 'neighbour' END AS departure_source,
  coalesce(ades, ades_p, goes_on_from) AS arrival,
  CASE WHEN ades IS NOT NULL THEN 'observed' WHEN ades_p IS NOT NULL THEN 'probable'
       WHEN goes_on_from IS NOT NULL THEN 'neighbour' END AS arrival_source
FROM near
""")


def expected_flight_duration(spark: SparkSession, root: str, since: str = "2024-11-01") -> DataFrame:
    """Flights from ``since`` on against what flights before it lead to expect."""
    inputs = Inputs(spark, root)
    return flight_times.expected_durations(inputs.strict, inputs.airports, since)


def airports_listed_twice(spark: SparkSession, root: str) -> DataFrame:
    """Airports that the list may hold under two codes, as they lie in one place."""
    return airports.airports_nearby(Inputs(spark, root).airports)


AIRPORTS_LISTED_TWICE_SQL = with_ctes(CLEAN_AIRPORTS_CTE, select=f""", placed AS (
  SELECT * FROM clean_air WHERE latitude_deg BETWEEN -90 AND 90 AND longitude_deg BETWEEN -180 AND 180
)
SELECT * FROM (
  SELECT a.id AS first_id, a.ident AS first_ident, b.id AS second_id, b.ident AS second_ident,
    {_HAVERSINE} AS distance_km
  FROM placed a JOIN placed b ON a.ident < b.ident) WHERE distance_km <= 5.0
""")
