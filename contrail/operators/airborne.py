"""How many flights are in the air at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.numbering import place_rows


def daily_peak_airborne(strict: DataFrame) -> DataFrame:
    """Per day, the most flights in the air at any moment, and the first such moment.

    A flight is in the air from its first observation up to, but not including, its last.
    Starts and ends are summed per moment, and each moment takes over what is still in the
    air from all moments before it; each midnight counts as one, so that flights across it
    count on both days.  Moments are dealt out in ranges of time, so neither a busy day
    nor a busy hour has to fit into one task.
    """
    flights = strict.where(F.col("last_seen") > F.col("first_seen"))
    changes = flights.select(F.inline(F.array(
        F.struct(F.col("first_seen").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("last_seen").alias("moment"), F.lit(-1).alias("change")))))
    span = flights.agg(F.min(F.to_date("first_seen")).alias("first"),
                       F.max(F.to_date("last_seen")).alias("last"))
    midnights = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("moment")).select(
        F.col("moment").cast("timestamp_ntz"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
    counted = place_rows(moments, [F.col("moment").asc()], "change", "before").select(
        "moment", F.to_date("moment").alias("day"), (F.col("before") + F.col("change")).alias("flying"))
    # The greatest count wins, then the earliest moment.
    peak = F.min(F.struct((-F.col("flying")).alias("less"), "moment"))
    return (counted.where("flying > 0").groupBy("day").agg(peak.alias("peak"))
            .select("day", (-F.col("peak.less")).cast("bigint").alias("peak_flights"),
                    F.col("peak.moment").alias("peak_at")))
