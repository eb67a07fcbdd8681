"""Reference SQL of the cleaning and modelling layers, for DuckDB.

These fragments restate what ``clean_strict``, ``clean_airports`` and the
star schema compute, over views named like the input tables.  Report queries
append their own ``SELECT`` to them; the tests run both engines and compare.
"""

# Strict silver as common table expressions ending in ``strict``.
STRICT_SILVER_CTE = r"""
cand AS (
  SELECT id, icao24, flt_id, dof, upper(adep) AS adep, upper(ades) AS ades,
         adep_p, ades_p, registration,
         nullif(upper(trim(regexp_replace(model, '\s+', ' ', 'g'))), '') AS model,
         typecode, icao_aircraft_class, coalesce(icao_operator, '') AS icao_operator,
         first_seen, last_seen, version, unix_time, source_file,
         adep AS raw_adep, ades AS raw_ades, model AS raw_model,
         icao_operator AS raw_icao_operator
  FROM flight_list
  WHERE id IS NOT NULL AND icao24 IS NOT NULL AND dof IS NOT NULL
    AND adep IS NOT NULL AND ades IS NOT NULL AND first_seen IS NOT NULL
    AND last_seen IS NOT NULL AND unix_time IS NOT NULL
    AND upper(adep) <> upper(ades)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, first_seen, last_seen
    ORDER BY version DESC NULLS LAST, icao24 NULLS LAST, flt_id NULLS LAST,
      dof NULLS LAST, adep NULLS LAST, ades NULLS LAST, adep_p NULLS LAST,
      ades_p NULLS LAST, registration NULLS LAST, model NULLS LAST,
      typecode NULLS LAST, icao_aircraft_class NULLS LAST, icao_operator NULLS LAST,
      unix_time NULLS LAST, source_file NULLS LAST, raw_adep NULLS LAST,
      raw_ades NULLS LAST, raw_model NULLS LAST, raw_icao_operator NULLS LAST) AS rn
  FROM cand
),
strict AS (
  SELECT id, icao24, flt_id, dof, adep, ades, adep_p, ades_p, registration, model,
         typecode, icao_aircraft_class, icao_operator, first_seen, last_seen,
         version, unix_time,
         (epoch_us(last_seen) - epoch_us(first_seen)) // 1000000 AS flight_duration_sec,
         ((epoch_us(last_seen) - epoch_us(first_seen)) // 1000000) // 60 AS flight_duration_min,
         ((epoch_us(last_seen) - epoch_us(first_seen)) // 1000000) // 3600 AS flight_duration_hour,
         CAST(year(first_seen) AS INTEGER) AS year,
         CAST(month(first_seen) AS INTEGER) AS month,
         CAST(day(first_seen) AS INTEGER) AS day
  FROM ranked WHERE rn = 1
)"""

# Cleaned airports as ``clean_air``.
CLEAN_AIRPORTS_CTE = r"""
clean_air AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, ident, type, name,
    CASE WHEN regexp_full_match(latitude_deg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(latitude_deg AS DOUBLE) END AS latitude_deg,
    CASE WHEN regexp_full_match(longitude_deg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(longitude_deg AS DOUBLE) END AS longitude_deg,
    CASE WHEN regexp_full_match(elevation_ft, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(elevation_ft AS DOUBLE) END AS elevation_ft,
    continent, iso_country, iso_region, municipality, scheduled_service, icao_code,
    iata_code, gps_code, local_code, home_link, wikipedia_link, keywords
  FROM airport_list WHERE ident IS NOT NULL AND name IS NOT NULL
),
air_by_code AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ident ORDER BY id NULLS FIRST) AS rn
    FROM clean_air) WHERE rn = 1
)"""

# The star schema as ``dim_airport``, ``dim_airline``, ``dim_aircraft``,
# ``dim_date`` and ``fact_flights``; needs STRICT_SILVER_CTE and CLEAN_AIRPORTS_CTE.
STAR_CTE = r"""
dim_airport AS (
  SELECT 0 AS airport_id, NULL::VARCHAR AS airport_code, NULL::VARCHAR AS city,
         NULL::VARCHAR AS country
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY ident) AS INTEGER), ident, municipality, iso_country
  FROM air_by_code
),
dim_airline AS (
  SELECT 0 AS airline_id, NULL::VARCHAR AS airline_code
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY icao_operator) AS INTEGER), icao_operator
  FROM (SELECT DISTINCT icao_operator FROM strict WHERE icao_operator <> '')
),
dim_aircraft AS (
  SELECT 0 AS aircraft_id, NULL::VARCHAR AS registration, NULL::VARCHAR AS model,
         NULL::VARCHAR AS typecode, NULL::VARCHAR AS icao_aircraft_class
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY registration NULLS LAST, model NULLS LAST,
              typecode NULLS LAST, icao_aircraft_class NULLS LAST) AS INTEGER),
         registration, model, typecode, icao_aircraft_class
  FROM (SELECT DISTINCT registration, model, typecode, icao_aircraft_class FROM strict
        WHERE NOT (registration IS NULL AND model IS NULL AND typecode IS NULL
                   AND icao_aircraft_class IS NULL))
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
         CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(min(CAST(first_seen AS DATE)),
                                      max(CAST(first_seen AS DATE)),
                                      INTERVAL 1 DAY)) AS d FROM strict)
),
fact_flights AS (
  SELECT CAST(s.id AS VARCHAR) AS flight_id,
         coalesce(dep.airport_id, 0) AS departure_airport_id,
         coalesce(arr.airport_id, 0) AS arrival_airport_id,
         coalesce(al.airline_id, 0) AS airline_id,
         coalesce(ac.aircraft_id, 0) AS aircraft_id,
         CAST(s.flight_duration_min AS INTEGER) AS duration_minutes,
         CAST(s.year * 10000 + s.month * 100 + s.day AS INTEGER) AS date_id
  FROM strict s
  LEFT JOIN dim_airport dep ON dep.airport_id <> 0 AND dep.airport_code = s.adep
  LEFT JOIN dim_airport arr ON arr.airport_id <> 0 AND arr.airport_code = s.ades
  LEFT JOIN dim_airline al ON al.airline_id <> 0 AND al.airline_code = s.icao_operator
  LEFT JOIN dim_aircraft ac ON ac.registration IS NOT DISTINCT FROM s.registration
       AND ac.model IS NOT DISTINCT FROM s.model
       AND ac.typecode IS NOT DISTINCT FROM s.typecode
       AND ac.icao_aircraft_class IS NOT DISTINCT FROM s.icao_aircraft_class
)"""


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH`` the given fragments, then ``select``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select.strip()


def over_star(select: str) -> str:
    return with_ctes(STRICT_SILVER_CTE, CLEAN_AIRPORTS_CTE, STAR_CTE, select=select)


def over_strict(select: str) -> str:
    return with_ctes(STRICT_SILVER_CTE, select=select)
