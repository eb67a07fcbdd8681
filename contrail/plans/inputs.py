"""Shared, lazily built inputs of the jobs over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import airports as airport_ops
from contrail.operators import cleaning
from contrail.operators import model
from contrail.operators.model import StarSchema
from contrail.session import ensure_checkpoint_dir
from contrail.sources import tables


class Inputs:
    """The input tables of ``root`` and the layers derived from them.

    The star schema is built by several jobs over strict silver, so for it
    strict silver is checkpointed (written to the shared checkpoint folder)
    once per ``Inputs``; this also cuts the lineage, so a lost executor
    recomputes from the checkpoint rather than from the raw scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def flights(self) -> DataFrame:
        return tables.flight_list(self.spark, self.root)

    @cached_property
    def airports_raw(self) -> DataFrame:
        return tables.airport_list(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        return tables.flight_files(self.spark, self.root)

    @cached_property
    def loaded(self) -> DataFrame:
        return tables.loaded_flights(self.spark, self.root)

    @cached_property
    def strict(self) -> DataFrame:
        """Strict silver as a plan; within one query Spark reuses its shuffle."""
        return cleaning.clean_strict(self.flights)

    @cached_property
    def shared_strict(self) -> DataFrame:
        """Strict silver written once, for the several jobs of the star schema."""
        ensure_checkpoint_dir(self.spark)
        return self.strict.checkpoint(eager=True)

    @cached_property
    def airports(self) -> DataFrame:
        return airport_ops.clean_airports(self.airports_raw)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return model.dim_airport(self.airports)

    @cached_property
    def dim_airline(self) -> DataFrame:
        return model.dim_airline(self.shared_strict)

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return model.dim_aircraft(self.shared_strict)

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.shared_strict)

    def fact(self, airports: bool = False, airlines: bool = False,
             aircraft: bool = False) -> DataFrame:
        """Fact rows with only the requested dimension keys.

        Key values do not depend on which other keys are present, so reports
        that need a few keys skip building the other dimensions.
        """
        return model.fact_flights(
            self.shared_strict,
            self.dim_airport if airports else None,
            self.dim_airline if airlines else None,
            self.dim_aircraft if aircraft else None)

    @cached_property
    def star(self) -> StarSchema:
        return StarSchema(self.dim_airport, self.dim_airline, self.dim_aircraft,
                          self.dim_date, self.fact(True, True, True))
