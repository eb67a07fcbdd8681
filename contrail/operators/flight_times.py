"""How long a flight should take, learnt from earlier flights.

The expected time starts from the distance between the airports.  Then each group that a
flight belongs to (its aircraft type, operator, hour, airports and route) adds what its
earlier flights took beyond that.  A group counts the less, the fewer flights it has and
the less such groups differ at all, so that rare routes lean on what is known in general.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import great_circle_km
from contrail.operators.airports import airport_coordinates
from contrail.session import ensure_checkpoint_dir

# From the general to the special; each takes up what the ones before leave.
GROUPS = [["typecode"], ["icao_operator"], ["hour"], ["adep"], ["ades"], ["adep", "ades"]]


def with_distance(flights: DataFrame, clean_airports: DataFrame) -> DataFrame:
    """Add ``km``, the great-circle distance; null if an airport's position isn't known."""
    places = airport_coordinates(clean_airports)
    ends = [places.select(*[F.col(c).alias(f"{end}_{c}") for c in ("code", "lat", "lon")])
            for end in ("from", "to")]
    km = great_circle_km(*[F.col(c) for c in ("from_lat", "from_lon", "to_lat", "to_lon")])
    return (flights.join(ends[0], F.col("adep") == F.col("from_code"), "left")
            .join(ends[1], F.col("ades") == F.col("to_code"), "left")
            .withColumn("km", km).select(*flights.columns, "km"))


def by_distance(flights: DataFrame) -> DataFrame:
    """Add ``expected``: the least-squares line through the learning flights' distances.

    Flights of unknown distance expect the mean.  The line's slope isn't taken below zero.
    """
    slope, start, mean = flights.where("learning").agg(
        F.regr_slope("actual_minutes", "km"), F.regr_intercept("actual_minutes", "km"),
        F.avg("actual_minutes")).first()
    mean = F.lit(mean or 0.0)
    if slope is None or not slope > 0:
        return flights.withColumn("expected", mean)
    return flights.withColumn("expected", F.coalesce(start + slope * F.col("km"), mean))


def correct_by_group(flights: DataFrame, group: list[str]) -> DataFrame:
    """Add to ``expected`` what the learning flights of the same group took beyond it.

    The mean excess of a group of n flights counts by n / (n + k), where k is the variance
    inside the groups over that between them, as estimated from all groups.
    """
    rest = F.col("actual_minutes") - F.col("expected")
    groups = flights.where("learning").groupBy(*group).agg(
        F.count("*").alias("n"), F.avg(rest).alias("mean"), F.var_pop(rest).alias("var"))
    n, kinds, squares, inside, between = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * F.col("var")),
        F.sum(F.col("n") * F.pow("mean", F.lit(2)))).first()
    if not n or n <= kinds or n * n <= squares:
        return flights
    inside = inside / (n - kinds)
    between = (between - kinds * inside) / (n - squares / n)
    if between <= 0:
        return flights
    share = F.col("n") / (F.col("n") + F.lit(inside / between))
    effects = groups.select(*[F.col(c).alias(f"_group_{c}") for c in group],
                            (F.col("mean") * share).alias("effect"))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    return (flights.join(effects, same, "left")
            .withColumn("expected", F.col("expected") + F.coalesce("effect", F.lit(0.0)))
            .select(*flights.columns))


def expected_durations(strict: DataFrame, clean_airports: DataFrame, since: str) -> DataFrame:
    """Actual, expected and excess minutes of each flight that starts at ``since`` or later.

    All earlier flights are learnt from.  A prediction uses the airports, the hour of the
    start, the aircraft type and the operator; none of them needs to have been seen before.
    Flights that end before they start are left out.
    """
    ensure_checkpoint_dir(strict.sparkSession)
    flights = strict.where("flight_duration_sec >= 0").select(
        "id", "first_seen", "last_seen", "adep", "ades", "typecode", "icao_operator",
        F.hour("first_seen").alias("hour"),
        (F.col("first_seen") < F.lit(since).cast("timestamp_ntz")).alias("learning"),
        (F.col("flight_duration_sec") / 60).alias("actual_minutes"))
    flights = by_distance(with_distance(flights, clean_airports).checkpoint())
    for group in GROUPS:
        # Each group looks at what the one before has left, so that is written down.
        flights = correct_by_group(flights, group).checkpoint()
    excess = F.greatest(F.col("actual_minutes") - F.col("expected"), F.lit(0.0))
    return flights.where("NOT learning").select(
        "id", "first_seen", "last_seen", "actual_minutes", F.col("expected").alias("expected_minutes"),
        excess.alias("excess_minutes"))
