"""One run of every layer over small made-up files."""

from __future__ import annotations

from contrail import schemas as S
from contrail.plans import end_to_end, warehouse
from tests.rows import flight, flights_df, ts


def test_flow_counts(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(f"f{m:02d}", 2024, m, 10, ts("2024-12-01 00:00:00"), S.FLIGHT_COLUMNS)
         for m in range(1, 13)], S.FILE_MANIFEST_SCHEMA)
    rows = [
        flight(id=1, source_file="f05"),
        flight(id=1, source_file="f05"),
        flight(id=2, source_file="f05", adep="XXXX", typecode="bad code"),
        flight(id=3, source_file="f06", ades=None),
    ] + [flight(id=10 + m, source_file=f"f{m:02d}", icao24=f"a{m}")
         for m in (1, 2, 3, 4, 7, 8, 9, 10, 11, 12)]
    airports = spark.createDataFrame(
        [("1", "EDDF", "large_airport", "Frankfurt", "50.03", "8.57", "364", "EU", "DE", "DE-HE",
          "Frankfurt", "yes", None, None, None, None, None, None, None),
         ("2", "LFPG", "large_airport", "Paris", "49.0", "2.55", "392", "EU", "FR", "FR-IDF",
          "Paris", "yes", None, None, None, None, None, None, None)],
        ", ".join(f"{c} string" for c in S.AIRPORT_COLUMNS))
    wh = warehouse.open_warehouse(spark, str(tmp_path / "wh"))
    values = {r["measure"]: r["value"] for r in end_to_end.run_flow(
        spark, flights_df(spark, rows), manifest, airports, wh, str(tmp_path / "flow")).collect()}
    assert values["bronze_rows"] == 14
    assert values["silver_rows"] == 12  # the copy collapses, the NULL destination goes
    assert values["inserted_rows"] == 12 and values["fact_rows"] == 12
    assert values["dim_airport_rows"] == 3 and values["dim_airline_rows"] == 2
    assert values["not_null_violations"] == 0
    assert values["repeated_flight_ids"] == 0
    assert values["unknown_airport_codes"] == 1 and values["invalid_typecodes"] == 1
