"""Per-aircraft reports: utilisation, attribute conflicts, rotations,
turnarounds and overlapping flights.

Flights of one aircraft are ordered by (first_seen, last_seen, id).  No
window here spans all flights of an aircraft: ordering work is split by
aircraft and hour, and a small table with one row per aircraft and hour
carries counts across hours.  A very busy aircraft is therefore spread over
many tasks, and pairs are found with equi-joins on positions, whose output
grows with the number of pairs reported, never with the square of an
aircraft's flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import epoch_micros, truncated_div, whole_seconds_between

_FLIGHT = ["id", "first_seen", "last_seen"]


def aircraft_utilisation(strict: DataFrame) -> DataFrame:
    """Flights, airborne hours and airports visited per aircraft and month.

    The airport sets are bounded by the number of airports, so collecting
    them per group is safe even for a very busy aircraft.
    """
    sec = F.sum(F.when(F.col("flight_duration_sec") >= 0, F.col("flight_duration_sec")))
    agg = strict.groupBy("icao24", "year", "month").agg(
        F.count("*").alias("flights"),
        sec.alias("sec"),
        F.collect_set("adep").alias("deps"),
        F.collect_set("ades").alias("arrs"))
    return agg.select(
        "icao24", "year", "month", F.col("flights").cast("bigint"),
        (F.coalesce(F.col("sec"), F.lit(0)) / 3600.0).alias("block_hours"),
        F.size(F.array_union("deps", "arrs")).cast("bigint").alias("airports"))


def aircraft_attribute_conflicts(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("icao24").isNotNull())
    agg = rows.groupBy("icao24").agg(
        F.count_distinct("registration").alias("registrations"),
        F.count_distinct("typecode").alias("typecodes"),
        F.count("*").alias("flights"))
    return agg.where((F.col("registrations") > 1) | (F.col("typecodes") > 1)).select(
        "icao24", F.col("registrations").cast("bigint"), F.col("typecodes").cast("bigint"),
        F.col("flights").cast("bigint"))


def running_starts(events: DataFrame) -> DataFrame:
    """For each event, the number of flight starts of its aircraft before it.

    ``events`` has ``icao24``, a time ``t``, ``kind`` (1 for a flight start,
    0 for a query point) and tie-breaking ``last_seen`` and ``id``; a query
    point sorts before starts at the same instant.  The count is summed per
    (aircraft, hour) and offset by the starts of earlier hours, taken from a
    table with one row per aircraft and hour (at most 8,784 a year for any
    aircraft).
    """
    # Wall-clock hour number, independent of the session time zone.
    ev = events.withColumn("_hour", truncated_div(epoch_micros("t"), 3_600_000_000))
    order = [F.col("t"), F.col("kind"), F.col("last_seen"), F.col("id")]
    local_w = Window.partitionBy("icao24", "_hour").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ev.withColumn("_local", F.sum("kind").over(local_w))
    per_day = ev.groupBy("icao24", "_hour").agg(F.sum("kind").alias("_n"))
    before_w = Window.partitionBy("icao24").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_day.select("icao24", "_hour",
                             F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_before"))
    return (local.join(offsets, ["icao24", "_hour"])
            .withColumn("started", F.col("_before") + F.col("_local"))
            .drop("_hour", "_local", "_before"))


def flight_positions(strict: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each flight with ``pos``, its 1-based place among its aircraft's flights."""
    cols = ["icao24", *_FLIGHT, *(extra or [])]
    starts = strict.select(*cols, F.col("first_seen").alias("t"), F.lit(1).alias("kind"))
    return running_starts(starts).withColumnRenamed("started", "pos").drop("t", "kind")


def consecutive_flights(strict: DataFrame) -> DataFrame:
    """Pairs of consecutive flights of each aircraft, joined on position."""
    pos = flight_positions(strict, ["adep", "ades"])
    prev = pos.select("icao24", (F.col("pos") + 1).alias("pos"),
                      *[F.col(c).alias(f"prev_{c}") for c in [*_FLIGHT, "adep", "ades"]])
    return pos.join(prev, ["icao24", "pos"])


def aircraft_rotation_breaks(strict: DataFrame) -> DataFrame:
    pairs = consecutive_flights(strict).where(
        ~F.col("adep").eqNullSafe(F.col("prev_ades")))
    gap = truncated_div(whole_seconds_between("prev_last_seen", "first_seen"), 60)
    return pairs.select(
        "icao24", "prev_id", "prev_first_seen", "prev_ades",
        F.col("id").alias("next_id"), F.col("first_seen").alias("next_first_seen"),
        F.col("adep").alias("next_adep"), gap.alias("gap_minutes"))


def turnaround_times(strict: DataFrame) -> DataFrame:
    """Ground minutes between arrival and the next departure from the same
    airport, per airport; ``percentile`` memory is bounded by distinct
    ground times."""
    pairs = consecutive_flights(strict).where(F.col("adep") == F.col("prev_ades"))
    ground = truncated_div(whole_seconds_between("prev_last_seen", "first_seen"), 60)
    rows = pairs.select(F.col("prev_ades").alias("airport_code"), ground.alias("g"))
    return (rows.where(F.col("g") >= 0).groupBy("airport_code")
            .agg(F.count("*").cast("bigint").alias("turnarounds"),
                 F.avg("g").alias("mean_ground_minutes"),
                 F.percentile("g", 0.5).alias("median_ground_minutes")))


# Width of the partner blocks: a flight overlapping many later flights emits
# its partner positions in blocks, so no single array grows with the data.
_BLOCK = 1024


def overlapping_aircraft_flights(strict: DataFrame) -> DataFrame:
    """Pairs of flights of one aircraft whose observed spans overlap.

    A flight overlaps exactly the later flights that start before it ends,
    and those sit in a run of positions right after it.  The number of starts
    before each flight's end gives the last position of that run; partners
    are then fetched by position.
    """
    rows = strict.where(F.col("last_seen") >= F.col("first_seen")).select("icao24", *_FLIGHT)
    starts = rows.select("icao24", *_FLIGHT, F.col("first_seen").alias("t"), F.lit(1).alias("kind"))
    ends = rows.select("icao24", *_FLIGHT, F.col("last_seen").alias("t"), F.lit(0).alias("kind"))
    counted = running_starts(starts.unionByName(ends))
    pos = counted.where(F.col("kind") == 1).select("icao24", *_FLIGHT, F.col("started").alias("pos"))
    last = counted.where(F.col("kind") == 0).select("icao24", *_FLIGHT,
                                                     F.col("started").alias("last_pos"))
    spans = pos.join(last, ["icao24", *_FLIGHT]).where(F.col("last_pos") > F.col("pos"))
    blocks = spans.select(
        "icao24", *_FLIGHT, "last_pos",
        F.explode(F.sequence(F.col("pos") + 1, F.col("last_pos"), F.lit(_BLOCK))).alias("b0"))
    partners = blocks.select(
        "icao24", *_FLIGHT,
        F.explode(F.sequence(F.col("b0"),
                             F.least(F.col("b0") + _BLOCK - 1, F.col("last_pos")))).alias("pos"))
    other = pos.select("icao24", "pos", F.col("id").alias("second_id"),
                       F.col("first_seen").alias("second_first_seen"),
                       F.col("last_seen").alias("second_last_seen"))
    pairs = partners.join(other, ["icao24", "pos"]).where(
        (F.col("first_seen") < F.col("second_last_seen"))
        & (F.col("second_first_seen") < F.col("last_seen")))
    overlap = whole_seconds_between("second_first_seen", F.least("last_seen", "second_last_seen"))
    return pairs.select(
        "icao24", F.col("id").alias("first_id"), F.col("first_seen").alias("first_first_seen"),
        F.col("last_seen").alias("first_last_seen"), "second_id", "second_first_seen",
        "second_last_seen", overlap.alias("overlap_seconds"))


def aircraft_daily_positions(strict: DataFrame) -> DataFrame:
    """Where each aircraft ends each day: the destination of its last flight
    starting that day, in (first_seen, last_seen, id) order.

    One aggregation per (aircraft, day) keeps the greatest flight, combining
    partial results before the shuffle.
    """
    last = F.max(F.struct("first_seen", "last_seen", "id", "ades"))
    agg = strict.groupBy("icao24", F.to_date("first_seen").alias("date")).agg(
        F.count("*").alias("flights"), last.alias("f"))
    return agg.select("icao24", "date", F.col("flights").cast("bigint"),
                      F.col("f.id").alias("last_id"), F.col("f.ades").alias("end_airport"),
                      F.col("f.last_seen").alias("last_seen"))
