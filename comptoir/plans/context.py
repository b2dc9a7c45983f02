"""The raw inputs of one run and the layers derived from them, built lazily.

A ``SalesRun`` names the input folder and the run clock. Its properties are plain
DataFrame plans (nothing is computed until an action), except the two keyed
dimensions, whose surrogate keys are written once to the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import as_utc, materialize, small_splits
from comptoir.sources.catalog import Layers
from comptoir.sources.landing import landed_sales_lines, read_landing_listing, read_sales_feed
from comptoir.sources.rates import read_rate_payloads


def input_path(data_dir: str, name: str) -> str:
    """Path of the raw table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class SalesRun:
    """One run over the raw tables of ``data_dir``: the inputs, the layers derived from
    them (built lazily, silver cut once) and the run clock ``at``."""

    spark: SparkSession
    data_dir: str
    at: _dt.datetime | None = None
    layers: Layers = field(default_factory=Layers)

    def __post_init__(self) -> None:
        self.at = as_utc(self.at)

    # raw inputs -------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return read_sales_feed(self.spark, input_path(self.data_dir, "sales_feed"))

    @cached_property
    def listing(self) -> DataFrame:
        return read_landing_listing(self.spark, input_path(self.data_dir, "landing_files"))

    @cached_property
    def payloads(self) -> DataFrame:
        return read_rate_payloads(self.spark, input_path(self.data_dir, "rate_payloads"))

    @cached_property
    def lines(self) -> DataFrame:
        """Landed lines of finished .csv files."""
        return landed_sales_lines(self.feed, self.listing)

    # layers -----------------------------------------------------------------
    @cached_property
    def bronze(self) -> DataFrame:
        from comptoir.plans.bronze import bronze_sales

        return bronze_sales(self.lines, self.at)

    @cached_property
    def silver_rows(self) -> DataFrame:
        """Silver rows as a plan, for reports that read them once: only the columns they
        name are typed, and nothing is written."""
        from comptoir.plans.silver import silver_sales

        return silver_sales(self.bronze, self.at)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows, written once to the checkpoint folder, for jobs that read them
        several times, as the dimensions and the fact do."""
        with small_splits(self.spark):
            return materialize(self.silver_rows)

    @cached_property
    def dim_client(self) -> DataFrame:
        from comptoir.plans.star import dim_client

        return dim_client(self.silver)

    @cached_property
    def dim_product(self) -> DataFrame:
        from comptoir.plans.star import dim_product

        return dim_product(self.silver)

    @cached_property
    def dim_date(self) -> DataFrame:
        from comptoir.plans.star import dim_date

        return dim_date(self.silver)

    @cached_property
    def fact(self) -> DataFrame:
        from comptoir.plans.star import fact_sales

        return fact_sales(self.silver, self.dim_client, self.dim_product)

    @cached_property
    def rate_history(self) -> DataFrame:
        from comptoir.plans.rates import bronze_rates

        return bronze_rates(self.payloads, self.at)


class CatalogRun(SalesRun):
    """A run over the tables a previous build wrote (``plans.build.run_sales_build``):
    silver, the dimensions and the fact are read from the catalog instead of being
    derived again."""

    def _table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.layers.table(layer, name))

    @cached_property
    def silver_rows(self) -> DataFrame:
        return self._table("silver", "ventes_clean")

    @cached_property
    def silver(self) -> DataFrame:
        return self.silver_rows

    @cached_property
    def dim_client(self) -> DataFrame:
        return self._table("gold", "dim_client")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table("gold", "dim_produit")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("gold", "dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        from comptoir.plans.star import FACT_COLUMNS

        return self._table("gold", "fact_ventes").select(*FACT_COLUMNS)
