"""Loads that extend a star schema, and airports from their CSV file."""

from __future__ import annotations

from contrail import schemas as S
from contrail.operators.airports import clean_airports
from contrail.operators.cleaning import clean_strict
from contrail.plans import gold
from contrail.plans.airports import load_airports_csv
from tests.rows import flight, flights_df, ts


def airports(spark):
    rows = [tuple({"id": str(i), "ident": code, "name": code}.get(c) for c in S.AIRPORT_COLUMNS)
            for i, code in enumerate(["EDDF", "EGLL", "LFPG"])]
    return clean_airports(spark.createDataFrame(
        rows, ", ".join(f"{c} string" for c in S.AIRPORT_COLUMNS)))


def rows_of(table) -> list:
    return sorted(map(tuple, table.collect()), key=repr)


def test_later_loads_keep_keys_and_add_new_ones(spark, tmp_path):
    first = [flight(id=1, icao_operator="KLM", registration="R2"),
             flight(id=2, icao_operator="DLH", registration="R3", adep="EGLL")]
    later = [flight(id=3, icao_operator="BAW", registration="R1", first_seen=ts("2024-05-04 10:00:00"),
                    last_seen=ts("2024-05-04 11:00:00")),
             flight(id=4, icao_operator="KLM", registration=None, model=None, typecode=None,
                    icao_aircraft_class=None, ades="ZZZZ")]
    paths = gold.start_star(clean_strict(flights_df(spark, first)), airports(spark), str(tmp_path))
    new = clean_strict(flights_df(spark, later))
    gold.extend_star(spark, new, airports(spark), paths)
    star = gold.read_star(spark, paths)
    airlines = {r.airline_code: r.airline_id for r in star.dim_airline.collect()}
    assert airlines == {None: 0, "DLH": 1, "KLM": 2, "BAW": 3}
    aircraft = {r.registration: r.aircraft_id for r in star.dim_aircraft.collect()}
    assert aircraft == {None: 0, "R2": 1, "R3": 2, "R1": 3}
    # 2 and 3 May have no flight of their own.
    assert [r.date_id for r in star.dim_date.orderBy("date_id").collect()] == [
        20240501, 20240502, 20240503, 20240504]
    facts = {r.flight_id: tuple(r)[1:7] for r in star.fact_flights.collect()}
    assert facts == {"1": (1, 3, 2, 1, 90, 20240501), "2": (2, 3, 1, 2, 90, 20240501),
                     "3": (1, 3, 3, 3, 60, 20240504), "4": (1, 0, 2, 0, 90, 20240501)}
    before = {name: rows_of(table) for name, table in star.tables().items()}
    gold.extend_star(spark, new, airports(spark), paths)
    gold.extend_star(spark, new.limit(0), airports(spark), paths)
    assert {name: rows_of(t) for name, t in gold.read_star(spark, paths).tables().items()} == before


def test_airports_keep_the_text_of_their_csv(spark, tmp_path):
    # Made up for the test: quotes, line breaks, backslashes and spaces, as such lists hold them.
    (tmp_path / "list.csv").write_text(
        'ident,id,name,continent,elevation_ft,municipality,keywords\n'
        'A1,1," O""Hare, ""old"" ",NA,12.5,"Zürich\\","one\r\ntwo"\n'
        'A1,2,"line\nbreak",EU,unknown,,""\n'
        ',3,no code,EU,1,,\n'
        'A4,4,,EU,1,,\n'
        'A5,5,#x,EU,"7\n",\' ,\t\n', newline="")
    found = load_airports_csv(spark, str(tmp_path / "list.csv"), str(tmp_path / "airports"))
    assert found.columns == S.AIRPORT_COLUMNS
    columns = ["id", "ident", "name", "continent", "elevation_ft", "municipality", "keywords", "type"]
    assert rows_of(found.select(*columns)) == [
        (1, "A1", ' O"Hare, "old" ', "NA", 12.5, "Zürich\\", "one\r\ntwo", None),
        (2, "A1", "line\nbreak", "EU", None, None, None, None),
        (5, "A5", "#x", "EU", None, "' ", "\t", None)]
