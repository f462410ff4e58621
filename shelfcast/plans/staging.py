"""The forecast's first phase: parse dates, assign weeks and stage the two fact tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators.catalog import filter_target_traffic
from shelfcast.operators.staging import (
    is_staged,
    read_staged,
    stage_table,
    summarize_staged_weeks,
)
from shelfcast.plans.shop import ShopDataset
from shelfcast.session import run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.inputs import fingerprint
from shelfcast.sources.scratch import create_scratch_dir
from shelfcast.sources.store import TableStore

logger = logging.getLogger(__name__)

SALES_FACT = "sales"
TRAFFIC_FACT = "traffic"

# Source tables for each staged fact table.
_INPUT_TABLES_BY_FACT = {
    SALES_FACT: [schemas.SALES],
    TRAFFIC_FACT: [schemas.TRAFFIC, schemas.SKU_MAP, schemas.TARGETS],
}


@dataclass(frozen=True)
class StagedShopDataset(ShopDataset):
    """A dataset that reads `sales` and `traffic` from staging instead of the raw exports."""

    staging_dir: str = field(kw_only=True)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        staging_dir: str | None,
        config: ForecastConfig,
    ) -> StagedShopDataset:
        """Create a dataset that stages to `staging_dir`, defaulting to a scratch directory."""
        resolved_dir = staging_dir or create_scratch_dir(spark, "staging")
        return cls(spark, data_dir, config, staging_dir=resolved_dir)

    @cached_property
    def sales(self) -> DataFrame:
        """The staged sales."""
        return read_staged(self.store(SALES_FACT), self.config.anchor)

    @cached_property
    def traffic(self) -> DataFrame:
        """The staged traffic, which covers target products only."""
        return read_staged(self.store(TRAFFIC_FACT), self.config.anchor)

    def store(self, fact: str) -> TableStore:
        """Return the store for a fact table's staged and quarantined rows."""
        return TableStore(self.spark, f"{self.staging_dir}/{fact}")

    def stage(
        self, *facts: str, strict: bool = False, resume: bool = False
    ) -> StagedShopDataset:
        """Stage `facts` concurrently, overwriting their previously staged tables.

        With `resume`, skip any table that was fully written from the same input files.
        """

        def stage_fact(fact: str) -> None:
            store = self.store(fact)
            anchor = self.config.anchor
            input_fingerprint = fingerprint(
                self.spark, self.data_dir, _INPUT_TABLES_BY_FACT[fact]
            )
            if (
                resume
                and store.notes.get("inputs") == input_fingerprint
                and is_staged(store, anchor)
            ):
                logger.info("Resuming from the staged %s in %s", fact, store.root.path)
            else:
                stage_table(
                    store,
                    self._rows_to_stage(fact),
                    anchor,
                    strict,
                    inputs=input_fingerprint,
                )

        run_concurrently(self.spark, stage_fact, facts)
        return self

    def _rows_to_stage(self, fact: str) -> DataFrame:
        if fact == SALES_FACT:
            return self.raw_sales
        return filter_target_traffic(self.raw_traffic, self.target_goods())


def stage_sales(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stage sales with a week index, quarantining rows with invalid dates."""
    return (
        StagedShopDataset.at(spark, data_dir, staging_dir, config)
        .stage(SALES_FACT)
        .sales
    )


def stage_traffic(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stage target product traffic with a week index, quarantining rows with invalid dates."""
    return (
        StagedShopDataset.at(spark, data_dir, staging_dir, config)
        .stage(TRAFFIC_FACT)
        .traffic
    )


def preprocess_facts(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Stage both fact tables for later model runs and return a weekly summary of the output.

    With `strict`, a malformed date fails the run instead of being quarantined.
    """
    shop = StagedShopDataset.at(spark, data_dir, staging_dir, config)
    shop.stage(SALES_FACT, TRAFFIC_FACT, strict=strict)
    sales_summary_df = summarize_staged_weeks(shop.sales, SALES_FACT, "goods_num")
    return sales_summary_df.unionByName(
        summarize_staged_weeks(shop.traffic, TRAFFIC_FACT, "goods_click")
    )
