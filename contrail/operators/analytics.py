"""Reports over the gold star schema.

All reports leave out the unknown member of the dimension they group by.
Durations below zero are not used in duration statistics.  The "excess
minutes" of a flight is how much longer it took than the median of its
directed route; the data has no schedule, so this is a delay proxy, not a
schedule delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` keeps a k-row heap per partition; the numbering
    window then sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def airport_movements(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per known airport id."""
    roles = fact.select(F.inline(F.array(
        F.struct(F.col("departure_airport_id").alias("airport_id"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("arrival_airport_id").alias("airport_id"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    return (roles.where(F.col("airport_id") != 0)
            .groupBy("airport_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("movements", F.col("departures") + F.col("arrivals")))


def busiest_airports(fact: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` airports by departures plus arrivals, then by code."""
    moves = airport_movements(fact).where(F.col("movements") > 0)
    named = moves.join(airports.where(F.col("airport_id") != 0),
                       "airport_id")
    top = _top_k(named, [F.col("movements").desc(), F.col("airport_code").asc()], k)
    return top.select("rank", "airport_code", "city", "country",
                      "departures", "arrivals", "movements")


def approx_busiest_airports(fact: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` airports by movements, with movement estimates.

    Counting per airport combines partial counts map-side, so the shuffle
    carries at most (airports x map tasks) rows whatever the input size: the
    exact count costs no more than a sketch and its estimates have no error.
    """
    top = busiest_airports(fact, airports, k)
    return top.select("rank", "airport_code", F.col("movements").alias("movements_estimate"))


def route_excess(fact: DataFrame) -> DataFrame:
    """Fact rows eligible for excess, with their route median and excess.

    Eligible rows have two known airports and a duration of zero or more.
    The median averages the two middle values for even counts; ``percentile``
    keeps one counter per distinct duration, which is small for minutes.
    """
    eligible = fact.where((F.col("departure_airport_id") != 0)
                          & (F.col("arrival_airport_id") != 0)
                          & (F.col("duration_minutes") >= 0))
    route = ["departure_airport_id", "arrival_airport_id"]
    medians = eligible.groupBy(*route).agg(
        F.percentile("duration_minutes", 0.5).alias("route_median"))
    joined = eligible.join(medians, route)
    return joined.withColumn(
        "excess", F.greatest(F.col("duration_minutes") - F.col("route_median"), F.lit(0.0)))


def airline_performance(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    known = fact.where(F.col("airline_id") != 0)
    base = known.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(F.when((F.col("departure_airport_id") != 0)
                                & (F.col("arrival_airport_id") != 0),
                                F.struct("departure_airport_id", "arrival_airport_id"))
                         ).alias("routes"),
        F.count_distinct(F.when(F.col("aircraft_id") != 0, F.col("aircraft_id"))).alias("aircraft"),
        F.avg(F.when(F.col("duration_minutes") >= 0, F.col("duration_minutes"))
              ).alias("mean_duration_minutes"))
    excess = (route_excess(fact).where(F.col("airline_id") != 0).groupBy("airline_id")
              .agg(F.avg("excess").alias("mean_excess_minutes")))
    out = (base.join(excess, "airline_id", "left")
           .join(airlines.where(F.col("airline_id") != 0), "airline_id"))
    return out.select("airline_code", F.col("flights").cast("bigint"),
                      F.col("routes").cast("bigint"), F.col("aircraft").cast("bigint"),
                      F.col("mean_duration_minutes").cast("double"),
                      F.col("mean_excess_minutes").cast("double"))


def most_delayed_routes(fact: DataFrame, airports: DataFrame, k: int = 10,
                        min_flights: int = 5) -> DataFrame:
    routes = (route_excess(fact)
              .groupBy("departure_airport_id", "arrival_airport_id")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.first("route_median").alias("median_duration_minutes"),
                   F.avg("excess").alias("mean_excess_minutes"))
              .where(F.col("flights") >= min_flights))
    ap = airports.where(F.col("airport_id") != 0)
    named = (routes
             .join(ap.select(F.col("airport_id").alias("departure_airport_id"),
                             F.col("airport_code").alias("departure_code")),
                   "departure_airport_id")
             .join(ap.select(F.col("airport_id").alias("arrival_airport_id"),
                             F.col("airport_code").alias("arrival_code")),
                   "arrival_airport_id"))
    top = _top_k(named, [F.col("mean_excess_minutes").desc(), F.col("departure_code").asc(),
                         F.col("arrival_code").asc()], k)
    return top.select("rank", "departure_code", "arrival_code",
                      F.col("flights").cast("bigint"),
                      F.col("median_duration_minutes").cast("double"),
                      F.col("mean_excess_minutes").cast("double"))


def season_of(month):
    return (F.when(month.isin(12, 1, 2), "winter").when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer").otherwise("autumn"))


def seasonal_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Flights per month of the date range, with season, share and change."""
    months = (dates.select(F.year("date").alias("year"), F.month("date").alias("month"))
              .distinct())
    per_month = (fact.groupBy((F.col("date_id") / 10000).cast("int").alias("year"),
                              ((F.col("date_id") / 100).cast("int") % 100).alias("month"))
                 .agg(F.count(F.lit(1)).alias("flights")))
    # Both sides have one row per month of the range: tiny.
    joined = months.join(F.broadcast(per_month), ["year", "month"], "left").withColumn(
        "flights", F.coalesce("flights", F.lit(0)).cast("bigint"))
    by_year = Window.partitionBy("year")
    in_order = Window.orderBy("year", "month")
    year_total = F.sum("flights").over(by_year)
    return joined.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        season_of(F.col("month")).alias("season"), "flights",
        F.when(year_total != 0, F.col("flights") / year_total).cast("double").alias("share_of_year"),
        (F.col("flights") - F.lag("flights").over(in_order)).cast("bigint")
        .alias("change_from_previous_month"))


def _month_cols():
    return [(F.col("date_id") / 10000).cast("int").alias("year"),
            ((F.col("date_id") / 100).cast("int") % 100).alias("month")]


def airport_monthly_rank(fact: DataFrame, airports: DataFrame) -> DataFrame:
    roles = fact.select(*_month_cols(), F.explode(F.array(
        "departure_airport_id", "arrival_airport_id")).alias("airport_id"))
    moves = (roles.where(F.col("airport_id") != 0)
             .groupBy("year", "month", "airport_id").agg(F.count(F.lit(1)).alias("movements")))
    named = moves.join(airports.where(F.col("airport_id") != 0), "airport_id")
    # The window sees one row per (month, airport): aggregated, bounded.
    w = Window.partitionBy("year", "month").orderBy(F.col("movements").desc())
    return named.select("year", "month", "airport_code",
                        F.col("movements").cast("bigint"),
                        F.dense_rank().over(w).cast("int").alias("rank"))


def airline_monthly_share(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    per = fact.groupBy(*_month_cols(), "airline_id").agg(F.count(F.lit(1)).alias("flights"))
    total = Window.partitionBy("year", "month")
    shared = per.withColumn("share", F.col("flights") / F.sum("flights").over(total))
    named = shared.where(F.col("airline_id") != 0).join(
        airlines.where(F.col("airline_id") != 0), "airline_id")
    return named.select("year", "month", "airline_code", F.col("flights").cast("bigint"),
                        F.col("share").cast("double"))


def busiest_days(fact: DataFrame, dates: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("flights"))
    dated = per.join(dates, "date_id")
    top = _top_k(dated, [F.col("flights").desc(), F.col("date").asc()], k)
    return top.select("rank", "date", F.col("flights").cast("bigint"))


def airport_pair_delay_trend(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean excess minutes over the route's median, per directed route and month."""
    ap = airports.where(F.col("airport_id") != 0)
    months = (route_excess(fact)
              .groupBy("departure_airport_id", "arrival_airport_id",
                       F.floor(F.col("date_id") / 100).alias("ym"))
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("excess").alias("mean_excess_minutes")))
    return (months
            .join(ap.select(F.col("airport_id").alias("departure_airport_id"),
                            F.col("airport_code").alias("departure_code")), "departure_airport_id")
            .join(ap.select(F.col("airport_id").alias("arrival_airport_id"),
                            F.col("airport_code").alias("arrival_code")), "arrival_airport_id")
            .select("departure_code", "arrival_code", F.floor(F.col("ym") / 100).cast("int").alias("year"),
                    (F.col("ym") % 100).cast("int").alias("month"), "flights",
                    F.col("mean_excess_minutes").cast("double")))


def route_seasonality(strict: DataFrame) -> DataFrame:
    """Flights per directed route and season, and the change from a year earlier.

    December counts to the next year's winter.  The change is NULL where no route
    has a flight in the season a year earlier.
    """
    month = F.month("first_seen")
    year = F.year("first_seen") + F.when(month == 12, 1).otherwise(0)
    seasons = (strict.groupBy("adep", "ades", year.cast("int").alias("season_year"),
                              season_of(month).alias("season"))
               .agg(F.count(F.lit(1)).alias("flights")))
    earlier = seasons.select("adep", "ades", (F.col("season_year") + 1).alias("season_year"),
                             "season", F.col("flights").alias("before"))
    covered = earlier.select("season_year", "season").distinct().withColumn("covered", F.lit(True))
    change = F.when(F.col("covered"), F.col("flights") - F.coalesce("before", F.lit(0)))
    return (seasons.join(earlier, ["adep", "ades", "season_year", "season"], "left")
            .join(covered, ["season_year", "season"], "left")
            .select("adep", "ades", "season_year", "season", "flights",
                    change.alias("change_from_year_earlier")))


def traffic_totals(fact: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights, aircraft and airborne hours for every subset of three axes.

    The axes are month, departure country and airline; ``grouped_by`` names those in
    use.  Flights of unknown members count under NULL.
    """
    axes = ["month", "departure_country", "airline_code"]
    text = F.col("date_id").cast("string")
    named = (fact.join(airports.select(F.col("airport_id").alias("departure_airport_id"),
                                       F.col("country").alias("departure_country")),
                       "departure_airport_id", "left")
             .join(airlines, "airline_id", "left")
             .withColumn("month", F.concat_ws("-", text.substr(1, 4), text.substr(5, 2))))
    minutes = F.when(F.col("duration_minutes") >= 0, F.col("duration_minutes"))
    used = F.concat_ws("+", *(F.when(F.grouping(a) == 0, F.lit(a)) for a in axes))
    return (named.cube(*axes)
            .agg(used.alias("used"), F.count(F.lit(1)).alias("flights"),
                 F.count_distinct(F.when(F.col("aircraft_id") != 0, F.col("aircraft_id")))
                 .alias("aircraft"), F.coalesce(F.sum(minutes) / 60, F.lit(0.0)).alias("airborne_hours"))
            .select(F.when(F.col("used") == "", "total").otherwise(F.col("used")).alias("grouped_by"),
                    *axes, "flights", "aircraft", F.col("airborne_hours").cast("double")))
