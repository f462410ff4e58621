"""The tables in an input directory and the derived views shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators.catalog import sku_catalog, target_goods
from shelfcast.operators.cleaning import filter_valid_dates, filter_week_range
from shelfcast.operators.features import model_features
from shelfcast.operators.panel import build_sku_panel
from shelfcast.operators.weekly import (
    sales_pivot,
    summarize_sales,
    traffic_pivot,
    summarize_traffic,
)
from shelfcast.sources import schemas
from shelfcast.sources.inputs import read_table, validate_primary_keys


@dataclass(frozen=True)
class ShopDataset:
    """Lazy access to an input directory, so a job reads only the tables it uses."""

    spark: SparkSession
    data_dir: str
    config: ForecastConfig = DEFAULT_CONFIG

    @cached_property
    def raw_sales(self) -> DataFrame:
        """One row per booked sale, as exported."""
        return read_table(self.spark, self.data_dir, schemas.SALES)

    @cached_property
    def timed_sales(self) -> DataFrame:
        """Raw sales for jobs that use load time. Raises if the export has no `loaded_at`."""
        return read_table(self.spark, self.data_dir, schemas.TIMED_SALES)

    @cached_property
    def raw_traffic(self) -> DataFrame:
        """Daily traffic per product, as exported."""
        return read_table(self.spark, self.data_dir, schemas.TRAFFIC)

    @cached_property
    def sku_map(self) -> DataFrame:
        """The mapping from SKU to product (`goods_id`)."""
        return read_table(self.spark, self.data_dir, schemas.SKU_MAP)

    @cached_property
    def goods_info(self) -> DataFrame:
        """The categories, brand and season of each product."""
        return read_table(self.spark, self.data_dir, schemas.GOODS_INFO)

    @cached_property
    def targets(self) -> DataFrame:
        """The SKUs to forecast."""
        return read_table(self.spark, self.data_dir, schemas.TARGETS)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales rows with valid dates, tagged with their week index."""
        return filter_valid_dates(self.raw_sales, self.config.anchor)

    @cached_property
    def traffic(self) -> DataFrame:
        """Traffic rows with valid dates, tagged with their week index."""
        return filter_valid_dates(self.raw_traffic, self.config.anchor)

    def sales_within(
        self, newest_week: int, oldest_week: int | None = None
    ) -> DataFrame:
        """Return the sales in a week range, using a filter that supports predicate pushdown."""
        return filter_week_range(
            self.raw_sales, self.config.anchor, newest_week, oldest_week
        )

    def catalog(self) -> DataFrame:
        """Return every catalog SKU with its product attributes."""
        return sku_catalog(self.sku_map, self.goods_info)

    def target_goods(self) -> DataFrame:
        """Return the products that have a target SKU."""
        return target_goods(self.targets, self.sku_map)

    def sales_pivot(self) -> DataFrame:
        """Pivot sales history by week for every SKU with any sales."""
        return sales_pivot(self.sales, self.config.history_weeks)

    def traffic_pivot(
        self, measures: Sequence[str] = schemas.TRAFFIC_MEASURES
    ) -> DataFrame:
        """Pivot traffic history by week for every product with any traffic."""
        return traffic_pivot(self.traffic, self.config.history_weeks, measures)

    def target_sales(self, how: str = "left") -> DataFrame:
        """Join target SKUs to their weekly sales history; `inner` excludes SKUs with no sales."""
        return self.targets.join(self.sales_pivot(), "sku_id", how)

    def panel(
        self, by_sku: Sequence[DataFrame] = (), by_goods: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Join target SKUs to their catalog columns and the given tables."""
        return build_sku_panel(
            self.targets, self.sku_map, self.goods_info, by_sku, by_goods
        )

    def sales_panel(self, *by_goods: DataFrame) -> DataFrame:
        """Build the panel with weekly sales history."""
        return self.panel([self.sales_pivot()], by_goods)

    def model_panel(self, traffic_measures: Sequence[str] = ()) -> DataFrame:
        """Build the panel with weekly sales, mean prices, launch dates and any weekly traffic."""
        weeks = self.config.history_weeks
        return self.panel(
            by_sku=[summarize_sales(self.sales, weeks)],
            by_goods=[summarize_traffic(self.traffic, weeks, traffic_measures)],
        )

    def model_features(self, passthrough_columns: Sequence[str] = ()) -> DataFrame:
        """Build the training and scoring rows, retaining `passthrough_columns` from the panel."""
        return model_features(self.model_panel(), self.config, passthrough_columns)

    def check_keys(self) -> None:
        """Raise if the SKU map, catalog or targets have a null or duplicate primary key."""
        validate_primary_keys(
            [
                (schemas.SKU_MAP, self.sku_map),
                (schemas.GOODS_INFO, self.goods_info),
                (schemas.TARGETS, self.targets),
            ]
        )
