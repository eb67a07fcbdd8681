"""Reports over the gold star schema, as jobs over a data folder.

Each job cleans the flights of ``root`` strictly, builds the star schema and
runs one report from ``contrail.operators.analytics``.  The ``*_SQL``
constants restate each report for DuckDB over the same input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import analytics, cleaning
from contrail.plans.inputs import Inputs
from contrail.plans.sql import over_star, over_strict
from contrail.session import fresh_dir
from contrail.sources import sinks, tables

_EXCESS_CTE = """
elig AS (
  SELECT * FROM fact_flights
  WHERE departure_airport_id <> 0 AND arrival_airport_id <> 0 AND duration_minutes >= 0
),
med AS (
  SELECT departure_airport_id, arrival_airport_id,
         quantile_cont(duration_minutes, 0.5) AS route_median
  FROM elig GROUP BY ALL
),
exc AS (
  SELECT e.*, m.route_median,
         greatest(e.duration_minutes - m.route_median, 0) AS excess
  FROM elig e JOIN med m USING (departure_airport_id, arrival_airport_id)
)"""


def busiest_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top airports by departures plus arrivals in the flight fact table."""
    inputs = Inputs(spark, root)
    return analytics.busiest_airports(inputs.fact(airports=True), inputs.dim_airport, k)


BUSIEST_AIRPORTS_SQL = over_star("""
, moves AS (
  SELECT airport_id, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
  FROM (SELECT departure_airport_id AS airport_id, 1 AS dep, 0 AS arr FROM fact_flights
        UNION ALL
        SELECT arrival_airport_id, 0, 1 FROM fact_flights)
  WHERE airport_id <> 0 GROUP BY airport_id
)
SELECT CAST(row_number() OVER (ORDER BY departures + arrivals DESC, airport_code) AS INTEGER) AS rank,
       airport_code, city, country, departures, arrivals, departures + arrivals AS movements
FROM moves JOIN dim_airport USING (airport_id)
WHERE departures + arrivals > 0
ORDER BY rank LIMIT 10
""")


def approx_busiest_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top airports by movements with movement estimates."""
    inputs = Inputs(spark, root)
    return analytics.approx_busiest_airports(inputs.fact(airports=True), inputs.dim_airport, k)


def airline_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per airline: flights, routes, aircraft, mean duration and mean excess."""
    inputs = Inputs(spark, root)
    return analytics.airline_performance(inputs.fact(True, True, True), inputs.dim_airline)


AIRLINE_PERFORMANCE_SQL = over_star(", " + _EXCESS_CTE.strip() + """
, base AS (
  SELECT airline_id, count(*)::BIGINT AS flights,
    count(DISTINCT CASE WHEN departure_airport_id <> 0 AND arrival_airport_id <> 0
          THEN departure_airport_id::VARCHAR || '-' || arrival_airport_id::VARCHAR END)::BIGINT AS routes,
    count(DISTINCT CASE WHEN aircraft_id <> 0 THEN aircraft_id END)::BIGINT AS aircraft,
    avg(CASE WHEN duration_minutes >= 0 THEN duration_minutes END)::DOUBLE AS mean_duration_minutes
  FROM fact_flights WHERE airline_id <> 0 GROUP BY airline_id
),
ex AS (SELECT airline_id, avg(excess)::DOUBLE AS mean_excess_minutes FROM exc
       WHERE airline_id <> 0 GROUP BY airline_id)
SELECT airline_code, flights, routes, aircraft, mean_duration_minutes, mean_excess_minutes
FROM base LEFT JOIN ex USING (airline_id) JOIN dim_airline USING (airline_id)
""")


def most_delayed_routes(spark: SparkSession, root: str, k: int = 10,
                        min_flights: int = 5) -> DataFrame:
    """Directed routes ranked by mean excess minutes over their median."""
    inputs = Inputs(spark, root)
    return analytics.most_delayed_routes(inputs.fact(airports=True), inputs.dim_airport, k,
                                          min_flights)


MOST_DELAYED_ROUTES_SQL = over_star(", " + _EXCESS_CTE.strip() + """
, r AS (
  SELECT departure_airport_id, arrival_airport_id, count(*)::BIGINT AS flights,
         any_value(route_median)::DOUBLE AS median_duration_minutes,
         avg(excess)::DOUBLE AS mean_excess_minutes
  FROM exc GROUP BY ALL HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY mean_excess_minutes DESC, d.airport_code, a.airport_code)
            AS INTEGER) AS rank,
       d.airport_code AS departure_code, a.airport_code AS arrival_code, flights,
       median_duration_minutes, mean_excess_minutes
FROM r JOIN dim_airport d ON d.airport_id = r.departure_airport_id
       JOIN dim_airport a ON a.airport_id = r.arrival_airport_id
ORDER BY rank LIMIT 10
""")


def seasonal_trends(spark: SparkSession, root: str) -> DataFrame:
    """Flights per month with season, share of the year and monthly change."""
    inputs = Inputs(spark, root)
    return analytics.seasonal_trends(inputs.fact(), inputs.dim_date)


SEASONAL_TRENDS_SQL = over_star("""
, months AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year,
                             CAST(month(date) AS INTEGER) AS month FROM dim_date),
per AS (SELECT CAST(date_id // 10000 AS INTEGER) AS year,
               CAST((date_id // 100) % 100 AS INTEGER) AS month, count(*) AS flights
        FROM fact_flights GROUP BY ALL),
j AS (SELECT year, month, coalesce(flights, 0)::BIGINT AS flights
      FROM months LEFT JOIN per USING (year, month))
SELECT year, month,
  CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
       WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
  flights,
  CASE WHEN sum(flights) OVER (PARTITION BY year) <> 0
       THEN flights / sum(flights) OVER (PARTITION BY year) END::DOUBLE AS share_of_year,
  (flights - lag(flights) OVER (ORDER BY year, month))::BIGINT AS change_from_previous_month
FROM j
""")


def airport_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked by movements within each month."""
    inputs = Inputs(spark, root)
    return analytics.airport_monthly_rank(inputs.fact(airports=True), inputs.dim_airport)


AIRPORT_MONTHLY_RANK_SQL = over_star("""
, m AS (
  SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month,
         airport_id, count(*)::BIGINT AS movements
  FROM (SELECT date_id, departure_airport_id AS airport_id FROM fact_flights
        UNION ALL SELECT date_id, arrival_airport_id FROM fact_flights)
  WHERE airport_id <> 0 GROUP BY ALL
)
SELECT year, month, airport_code, movements,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY movements DESC) AS INTEGER) AS rank
FROM m JOIN dim_airport USING (airport_id)
""")


def airline_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of all flights per month."""
    inputs = Inputs(spark, root)
    return analytics.airline_monthly_share(inputs.fact(airlines=True), inputs.dim_airline)


AIRLINE_MONTHLY_SHARE_SQL = over_star("""
, p AS (
  SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month,
         airline_id, count(*) AS flights
  FROM fact_flights GROUP BY ALL
),
s AS (SELECT *, flights / sum(flights) OVER (PARTITION BY year, month) AS share FROM p)
SELECT year, month, airline_code, flights::BIGINT AS flights, share::DOUBLE AS share
FROM s JOIN dim_airline USING (airline_id) WHERE airline_id <> 0
""")


def busiest_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The calendar days with the most flights."""
    inputs = Inputs(spark, root)
    return analytics.busiest_days(inputs.fact(), inputs.dim_date, k)


BUSIEST_DAYS_SQL = over_star("""
, p AS (SELECT date_id, count(*)::BIGINT AS flights FROM fact_flights GROUP BY date_id)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, date) AS INTEGER) AS rank, date, flights
FROM p JOIN dim_date USING (date_id) ORDER BY rank LIMIT 10
""")


def airport_pair_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether a route's flights take longer, month by month, than its median."""
    inputs = Inputs(spark, root)
    return analytics.airport_pair_delay_trend(inputs.fact(airports=True), inputs.dim_airport)


AIRPORT_PAIR_DELAY_TREND_SQL = over_star(", " + _EXCESS_CTE.strip() + """
SELECT d.airport_code AS departure_code, a.airport_code AS arrival_code,
       CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month,
       count(*)::BIGINT AS flights, avg(excess)::DOUBLE AS mean_excess_minutes
FROM exc JOIN dim_airport d ON d.airport_id = departure_airport_id
JOIN dim_airport a ON a.airport_id = arrival_airport_id GROUP BY ALL
""")


def route_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal flights of each route over this year's and the last year's lists."""
    both = tables.flight_list(spark, root).unionByName(
        tables.read_table(spark, root, tables.EARLIER))
    return analytics.route_seasonality(cleaning.clean_strict(both))


ROUTE_SEASONALITY_SQL = over_strict("""
, s AS (
  SELECT adep, ades, CAST(year(first_seen) + (month(first_seen) = 12)::INT AS INTEGER) AS season_year,
    CASE WHEN month(first_seen) IN (12, 1, 2) THEN 'winter' WHEN month(first_seen) <= 5 THEN 'spring'
         WHEN month(first_seen) <= 8 THEN 'summer' ELSE 'autumn' END AS season, count(*)::BIGINT AS flights
  FROM strict GROUP BY ALL)
SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM s o WHERE o.season = s.season AND o.season_year = s.season_year - 1)
  THEN s.flights - coalesce(e.flights, 0) END AS change_from_year_earlier
FROM s LEFT JOIN s e ON e.adep = s.adep AND e.ades = s.ades AND e.season = s.season
  AND e.season_year = s.season_year - 1
""").replace("FROM flight_list", """FROM (
  SELECT * FROM flight_list UNION ALL BY NAME SELECT * FROM earlier_flight_list)""")


def dashboard_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Write the traffic totals as a gold table and read it back."""
    inputs = Inputs(spark, root)
    folder = fresh_dir(spark, "traffic-totals")
    sinks.write_table(analytics.traffic_totals(inputs.fact(True, True, True), inputs.dim_airport,
                                               inputs.dim_airline), folder)
    return spark.read.parquet(folder)


DASHBOARD_TRAFFIC_TOTALS_SQL = over_star("""
, named AS (
  SELECT f.*, d.country AS departure_country, airline_code,
    substr(date_id::VARCHAR, 1, 4) || '-' || substr(date_id::VARCHAR, 5, 2) AS month
  FROM fact_flights f LEFT JOIN dim_airport d ON d.airport_id = departure_airport_id
  LEFT JOIN dim_airline USING (airline_id))
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
    CASE WHEN grouping(departure_country) = 0 THEN 'departure_country' END,
    CASE WHEN grouping(airline_code) = 0 THEN 'airline_code' END), ''), 'total') AS grouped_by,
  month, departure_country, airline_code, count(*)::BIGINT AS flights,
  count(DISTINCT nullif(aircraft_id, 0))::BIGINT AS aircraft,
  coalesce(sum(duration_minutes) FILTER (WHERE duration_minutes >= 0) / 60, 0)::DOUBLE AS airborne_hours
FROM named GROUP BY CUBE (month, departure_country, airline_code)
""")
