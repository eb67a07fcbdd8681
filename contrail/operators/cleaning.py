"""Cleaning of raw flight rows into silver.

Two variants exist.  ``clean_basic`` is the light job: it keeps every row
with a first observation time, upper-cases the airport codes and adds date
parts.  ``clean_strict`` applies the written rules: required columns, no
self-loops, a null policy, standard model names, one row per observed flight
and integer durations.  It is the input of the warehouse model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from contrail import schemas as S
from contrail.functions.columns import (
    standard_model, truncated_div, upper_code, whole_seconds_between,
)
from contrail.operators.dedup import ROW_TAG, keep_preferred, tag_rows

_FLIGHT_TYPES = dict(S.FLIGHT_FIELDS)


# -- single-step operators ---------------------------------------------------

def parse_timestamp(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse ``column`` to ``timestamp_ntz``; unparseable text becomes NULL."""
    return df.withColumn(out or column, F.col(column).try_cast(T.TimestampNTZType()))


def drop_null_timestamp(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def cast_if_present(df: DataFrame, columns: list[str], dtype: str | T.DataType) -> DataFrame:
    """Cast the listed columns that exist; absent ones are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).cast(dtype) for c in present})


def uppercase_codes(df: DataFrame, columns: tuple[str, ...] = ("adep", "ades")) -> DataFrame:
    return df.withColumns({c: upper_code(c) for c in columns})


def add_date_parts(df: DataFrame, column: str = "first_seen") -> DataFrame:
    """Add int ``year``, ``month`` and ``day`` (of month) of ``column``."""
    ts = F.col(column)
    return df.withColumns({
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    })


def filter_day(df: DataFrame, ds: str) -> DataFrame:
    """Rows of one ``YYYY-MM-DD`` day, by the date-part columns."""
    y, m, d = (int(p) for p in ds.split("-"))
    return df.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to ``schema`` by case-insensitive name.

    Extra columns are dropped and missing ones filled with NULL, so the result
    can be inserted into a table by position.
    """
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = lower.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def to_raw_strings(df: DataFrame) -> DataFrame:
    """Every column as text with the same name; NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def type_flights(df: DataFrame) -> DataFrame:
    """Give flight columns their types; text that does not parse becomes NULL."""
    changes = {}
    for name in df.columns:
        want = _FLIGHT_TYPES.get(name)
        if want is not None and df.schema[name].dataType != want:
            changes[name] = F.col(name).try_cast(want)
    return df.withColumns(changes) if changes else df


def drop_missing_required(df: DataFrame,
                          required: list[str] = S.REQUIRED_FLIGHT_COLUMNS) -> DataFrame:
    return df.dropna(subset=required)


def drop_self_loops(df: DataFrame) -> DataFrame:
    return df.where(F.col("adep") != F.col("ades"))


def apply_null_policy(df: DataFrame) -> DataFrame:
    """A missing operator code becomes ''; other optional columns keep NULL."""
    return df.fillna({"icao_operator": ""})


def standardize_model(df: DataFrame) -> DataFrame:
    return df.withColumn("model", standard_model("model"))


def add_durations(df: DataFrame) -> DataFrame:
    """Whole seconds, minutes and hours from first to last observation.

    Values are truncated toward zero and negative spans are kept.
    """
    sec = whole_seconds_between("first_seen", "last_seen")
    return df.withColumn("flight_duration_sec", sec).withColumns({
        "flight_duration_min": truncated_div("flight_duration_sec", 60),
        "flight_duration_hour": truncated_div("flight_duration_sec", 3600),
    })


# -- the two cleaning jobs ---------------------------------------------------

def clean_basic(bronze: DataFrame) -> DataFrame:
    """Silver as the light cleaning job makes it.

    Rows without a parseable ``first_seen`` are dropped; everything else,
    including repeats, self-loops and NULL codes, is kept.  No shuffle.
    """
    df = parse_timestamp(bronze, "first_seen")
    df = drop_null_timestamp(df, "first_seen")
    df = uppercase_codes(df)
    return add_date_parts(df)


# Columns that order rows sharing a flight key, after the preferred version.
_STRICT_TIEBREAK = [c for c in S.FLIGHT_COLUMNS if c not in S.FLIGHT_KEY + ["version"]]
_RAW = "_raw_"
_CHANGED = ["adep", "ades", "model", "icao_operator"]


def strict_candidates(bronze: DataFrame, whole_routes: bool = True) -> DataFrame:
    """Typed rows that pass the strict row rules, before deduplication.

    Without ``whole_routes``, rows that lack an airport or return to where they
    started stay too.

    The raw values of the columns cleaning changes are kept as ``_raw_*`` so
    that ties between rows that become equal can still be broken.
    """
    df = type_flights(bronze)
    raw = {f"{_RAW}{c}": F.col(c) for c in _CHANGED if c in df.columns}
    df = df.withColumns(raw)
    df = uppercase_codes(df)
    if whole_routes:
        df = drop_self_loops(drop_missing_required(df))
    else:
        df = drop_missing_required(
            df, [c for c in S.REQUIRED_FLIGHT_COLUMNS if c not in ("adep", "ades")])
    df = apply_null_policy(df)
    return standardize_model(df)


def strict_pick(candidates: DataFrame) -> DataFrame:
    """One row per flight key: newest version, then smallest remaining columns."""
    extra = [c for c in ["source_file"] + [f"{_RAW}{c}" for c in _CHANGED] + [ROW_TAG]
             if c in candidates.columns]
    return keep_preferred(candidates, S.FLIGHT_KEY, "version", _STRICT_TIEBREAK + extra)


def finish_strict(picked: DataFrame) -> DataFrame:
    df = add_durations(picked)
    df = add_date_parts(df)
    return df.select(*S.STRICT_SILVER_COLUMNS)


def clean_strict(bronze: DataFrame) -> DataFrame:
    """Silver by the written rules: typed, required, deduplicated, with durations.

    ``bronze`` may be typed or all-text.  Output columns are the flight
    columns (without ``source_file``), the three durations and the date parts
    of ``first_seen``; ``(id, first_seen, last_seen)`` is unique.
    """
    return finish_strict(strict_pick(strict_candidates(bronze)))


def rejection_reason(df: DataFrame) -> Column:
    """The first strict row rule a raw row breaks, or NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(S.REQUIRED_FLIGHT_COLUMNS):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
    return F.coalesce(
        reason,
        F.when(upper_code("adep") == upper_code("ades"), F.lit("self_loop")))


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Every raw row strict cleaning removes, with the first rule it breaks.

    Repeats of a flight key are 'duplicate' except the one row cleaning keeps,
    so each group contributes one row less than its size.
    """
    typed = tag_rows(type_flights(bronze))
    reason = rejection_reason(typed)
    with_reason = typed.withColumn("reject_reason", reason)
    broken = with_reason.where(F.col("reject_reason").isNotNull())
    survivors = with_reason.where(F.col("reject_reason").isNull()).drop("reject_reason")
    kept = strict_pick(strict_candidates(survivors)).select(ROW_TAG)
    duplicates = (survivors.join(kept, ROW_TAG, "left_anti")
                  .withColumn("reject_reason", F.lit("duplicate")))
    out_cols = bronze.columns + ["reject_reason"]
    return broken.select(*out_cols).unionByName(duplicates.select(*out_cols))


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """Rows surviving each cleaning stage, from raw input to strict silver."""
    df = type_flights(bronze)
    required = F.lit(True)
    for c in S.REQUIRED_FLIGHT_COLUMNS:
        required = required & F.col(c).isNotNull()
    no_loop = required & (upper_code("adep") != upper_code("ades"))
    counts = df.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("first_seen").isNotNull()).alias("basic"),
        F.count_if(required).alias("required"),
        F.count_if(no_loop).alias("no_self_loops"),
    )
    staged = counts.select(F.inline(F.array(
        *[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                   F.col(name).alias("rows"))
          for i, name in enumerate(["raw", "basic", "required", "no_self_loops"])])))
    strict = clean_strict(bronze).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(5).alias("stage_order"), F.lit("deduplicated").alias("stage"), "rows")
    return (staged.unionByName(strict)
            .select(F.col("stage_order").cast("int"), "stage", F.col("rows").cast("bigint")))


def flight_durations(bronze: DataFrame) -> DataFrame:
    df = type_flights(bronze).where(
        F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull())
    return add_durations(df).select("id", "first_seen", "last_seen", *S.DURATION_COLUMNS)


def deduplicate_flights(bronze: DataFrame) -> DataFrame:
    """One raw row per (id, first_seen, last_seen), preferring the newest release."""
    rest = [c for c in bronze.columns if c not in S.FLIGHT_KEY + ["version"]]
    return keep_preferred(bronze, S.FLIGHT_KEY, "version", rest)


def model_spellings(bronze: DataFrame) -> DataFrame:
    """Each raw model spelling, its standard form and how many rows use it."""
    return (bronze.where(F.col("model").isNotNull())
            .groupBy(F.col("model").alias("raw_model"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_model", standard_model("raw_model").alias("standard_model"), "rows"))
