"""Typing and cleaning of the airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.functions.columns import EARTH_RADIUS_KM, great_circle_km, is_plain_decimal


def type_airports(df: DataFrame) -> DataFrame:
    """``id`` as bigint; coordinates and elevation as double.

    Text that is not a plain decimal number (an empty string, 'unknown')
    becomes NULL.  Other columns keep their text exactly, including case,
    surrounding spaces and the continent code 'NA'.
    """
    changes = {"id": F.col("id").try_cast("bigint")}
    for c in S.AIRPORT_NUMERIC_COLUMNS:
        changes[c] = F.when(is_plain_decimal(c), F.col(c).try_cast("double"))
    return df.withColumns(changes)


def drop_invalid_airports(df: DataFrame) -> DataFrame:
    """An airport needs a code and a name (empty strings are kept)."""
    return df.dropna(subset=["ident", "name"])


def clean_airports(raw: DataFrame) -> DataFrame:
    return drop_invalid_airports(type_airports(raw)).select(*S.AIRPORT_COLUMNS)


def airports_by_code(clean: DataFrame) -> DataFrame:
    """One airport per ``ident``: the row with the lowest ``id``."""
    others = [c for c in clean.columns if c not in ("ident", "id")]
    best = (clean.groupBy("ident")
            .agg(F.min(F.struct("id", *others)).alias("a")))
    return best.select("ident", *[F.col(f"a.{c}").alias(c) for c in ["id"] + others])


def airport_coordinates(clean: DataFrame) -> DataFrame:
    """Code, latitude and longitude of airports with both coordinates."""
    return (airports_by_code(clean)
            .where(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
            .select(F.col("ident").alias("code"), F.col("latitude_deg").alias("lat"),
                    F.col("longitude_deg").alias("lon")))


def airports_nearby(clean: DataFrame, km: float = 5.0) -> DataFrame:
    """Pairs of airports with different codes at most ``km`` apart.

    Places are dealt into cubes of space a little wider than ``km``, so that an airport meets
    only those in its own cube and the ones around it, at the poles and the 180th meridian
    too.  Every row counts, also where a code is repeated; rows without a valid position don't.
    """
    lat, lon = F.radians("latitude_deg"), F.radians("longitude_deg")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    here = clean.where("latitude_deg BETWEEN -90 AND 90 AND longitude_deg BETWEEN -180 AND 180").select(
        "id", "ident", F.col("latitude_deg").alias("lat"), F.col("longitude_deg").alias("lon"),
        *[F.floor(c * EARTH_RADIUS_KM / (km * 1.001)).alias(axis) for axis, c in place.items()])
    around = here
    for axis in place:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    first, second = (side.select(*[F.col(c).alias(f"{name}_{c}") for c in ("id", "ident", "lat", "lon")],
                                 *place) for name, side in (("first", here), ("second", around)))
    distance = great_circle_km(*[F.col(c) for c in ("first_lat", "first_lon", "second_lat", "second_lon")])
    return (first.join(second, list(place)).where("first_ident < second_ident")
            .withColumn("distance_km", distance).where(F.col("distance_km") <= km)
            .select("first_id", "first_ident", "second_id", "second_ident", "distance_km"))
