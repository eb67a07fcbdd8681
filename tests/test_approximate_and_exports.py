"""Queries without one exact answer, checked against their error bounds, and
exports checked as round trips."""

from __future__ import annotations

import pytest

from contrail.plans import cleaning, gold_reports, traffic
from contrail.plans.sql import over_star, over_strict
from tests.conftest import duck_over

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles_within_rank_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = traffic.approx_duration_quantiles(spark, root).toPandas()
    durations = duck_over(root).sql(over_strict(
        "SELECT adep, flight_duration_sec AS d FROM strict WHERE flight_duration_sec >= 0"
    )).fetchdf()
    by_airport = {a: sorted(g["d"]) for a, g in durations.groupby("adep")}
    assert sorted(got["adep"]) == sorted(by_airport)
    for row in got.itertuples():
        values = by_airport[row.adep]
        n = len(values)
        assert row.flights == n
        for q, v in ((0.5, row.p50_sec), (0.9, row.p90_sec), (0.99, row.p99_sec)):
            assert v in values
            # With repeated durations a value's rank is a range: from the
            # values below it to the values at or below it.
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_busiest_airport_estimates_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = gold_reports.approx_busiest_airports(spark, root).toPandas()
    exact = duck_over(root).sql(over_star("""
        SELECT airport_code, count(*) AS m FROM (
          SELECT departure_airport_id AS airport_id FROM fact_flights
          UNION ALL SELECT arrival_airport_id FROM fact_flights)
        JOIN dim_airport USING (airport_id) WHERE airport_id <> 0 GROUP BY airport_code
    """)).fetchdf()
    counts = dict(zip(exact["airport_code"], exact["m"]))
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) == min(10, len(counts))
    for row in got.itertuples():
        assert abs(row.movements_estimate - counts[row.airport_code]) <= 0.001 * total
        assert counts[row.airport_code] >= tenth - 0.002 * total


def test_bronze_strings_cast_back(spark, data_root):
    root = f"{data_root}/odd"
    text = cleaning.bronze_as_strings(spark, root)
    from contrail.operators.cleaning import type_flights
    back = type_flights(text).exceptAll(spark.read.parquet(f"{root}/flight_list.parquet"))
    assert back.count() == 0
