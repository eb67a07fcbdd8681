"""Airports of flights that were observed without them.

About half of all flights lack their departure or their destination.  Often a probable
airport is given, and else the aircraft's own flights tell: it leaves from where it
landed before, and lands where it leaves from next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import upper_code
from contrail.operators.cleaning import strict_candidates, strict_pick
from contrail.operators.numbering import number_rows


def _first_known(name: str, sources: dict[str, Column]) -> list[Column]:
    """The first source that isn't null as ``name``, and which one it was."""
    which = F.coalesce(*[F.when(c.isNotNull(), F.lit(s)) for s, c in sources.items()])
    return [F.coalesce(*sources.values()).alias(name), which.alias(f"{name}_source")]


def recover_airports(bronze: DataFrame) -> DataFrame:
    """Each flight's departure and arrival, with the source of each.

    Flights are cleaned by the strict rules, but those without a whole route stay.  Sources
    are 'observed', 'probable' and 'neighbour', in this order: the aircraft's flight just
    before for the departure, the one just after for the arrival, by their observed or
    probable airports only.  Flights are ordered by aircraft and time over all tasks, so
    neighbours meet by their places and a busy aircraft needs no task of its own.
    """
    flights = strict_pick(strict_candidates(bronze, whole_routes=False)).select(
        "id", "first_seen", "last_seen", "icao24", "adep", "ades",
        upper_code("adep_p").alias("adep_p"), upper_code("ades_p").alias("ades_p"))
    order = [F.col(c).asc() for c in ("icao24", "first_seen", "last_seen", "id")]
    placed = number_rows(flights, order, "place", id_type="bigint")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("icao24").alias("before"),
                           F.coalesce("ades", "ades_p").alias("came_from"))
    after = placed.select((F.col("place") - 1).alias("place"), F.col("icao24").alias("after"),
                          F.coalesce("adep", "adep_p").alias("goes_on_from"))
    departure = _first_known("departure", {
        "observed": F.col("adep"), "probable": F.col("adep_p"),
        "neighbour": F.when(F.col("before") == F.col("icao24"), F.col("came_from"))})
    arrival = _first_known("arrival", {
        "observed": F.col("ades"), "probable": F.col("ades_p"),
        "neighbour": F.when(F.col("after") == F.col("icao24"), F.col("goes_on_from"))})
    return placed.join(before, "place", "left").join(after, "place", "left").select(
        "id", "first_seen", "last_seen", "icao24", *departure, *arrival)
