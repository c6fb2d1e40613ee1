"""Standalone entry points that build each dashboard table from a directory of Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartload.dashboard import pages
from cartload.dashboard.selection import Selection
from cartload.models.warehouse import Warehouse

# Default filters, used when the caller passes none. ZZ is a dummy code that matches no state.
ALL_STATES = Selection()
FOCUS_STATES = Selection(states=("LU", "KE"))
SAVED_SELECTIONS = {
    "all": ALL_STATES,
    "states": FOCUS_STATES,
    "nowhere": Selection(states=("ZZ",)),
}


def rpt_kpis(
    spark: SparkSession,
    source_dir: str,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Compute order count, revenue, average order value and late rate for each filter."""
    return pages.kpis(
        Warehouse.from_exports(spark, source_dir), selections or SAVED_SELECTIONS
    )


def rpt_monthly(
    spark: SparkSession, source_dir: str, selection: Selection = FOCUS_STATES
) -> DataFrame:
    """Aggregate the selected orders and their revenue by month."""
    return pages.monthly(Warehouse.from_exports(spark, source_dir), selection)


def rpt_status(
    spark: SparkSession, source_dir: str, selection: Selection = FOCUS_STATES
) -> DataFrame:
    """Aggregate the selected orders and their revenue by status, with display labels."""
    return pages.statuses(Warehouse.from_exports(spark, source_dir), selection)


def rpt_segments(
    spark: SparkSession, source_dir: str, selection: Selection = ALL_STATES
) -> DataFrame:
    """Compute totals and shares of one-time and returning customers for the selected orders."""
    return pages.segments(Warehouse.from_exports(spark, source_dir), selection)


def rpt_top_customers(
    spark: SparkSession, source_dir: str, selection: Selection = FOCUS_STATES
) -> DataFrame:
    """Return the top ten customers by spend on the selected orders, omitting their IDs."""
    return pages.top_customers(Warehouse.from_exports(spark, source_dir), selection)


def rpt_customers_by_state(
    spark: SparkSession, source_dir: str, selection: Selection = ALL_STATES
) -> DataFrame:
    """Count unique customers by their latest state."""
    return pages.customers_by_state(
        Warehouse.from_exports(spark, source_dir), selection
    )


def rpt_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the options for the state filter."""
    return pages.state_choices(Warehouse.from_exports(spark, source_dir))


def rpt_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top fifteen categories by revenue and the revenue share of the top three."""
    return pages.top_categories(Warehouse.from_exports(spark, source_dir))


def rpt_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the catalogue's product count and total revenue."""
    return pages.catalogue_totals(Warehouse.from_exports(spark, source_dir))


def rpt_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return pages.top_products(Warehouse.from_exports(spark, source_dir))


def rpt_product_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every product with its label, units sold and revenue formatted for display."""
    return pages.format_product_list(Warehouse.from_exports(spark, source_dir))


def rpt_late_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank high-volume categories by descending late rate, with their review scores."""
    return pages.late_by_category(Warehouse.from_exports(spark, source_dir))


def rpt_worst_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fifteen categories with the highest late rate, in bar chart order."""
    late_rates = pages.late_by_category(Warehouse.from_exports(spark, source_dir))
    return pages.worst_categories(late_rates)


def rpt_late_score_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation between late rate and review score across categories."""
    late_rates = pages.named_category_late_rates(
        Warehouse.from_exports(spark, source_dir)
    )
    return pages.late_score_correlation(late_rates)


def rpt_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reviews by score."""
    return pages.review_scores(Warehouse.from_exports(spark, source_dir))


def rpt_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue and their most common state."""
    return pages.top_sellers(Warehouse.from_exports(spark, source_dir))


def rpt_sellers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate seller counts and revenue by seller state."""
    return pages.sellers_by_state(Warehouse.from_exports(spark, source_dir))
