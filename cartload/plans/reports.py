"""Reports: sets of result tables that are computed from one warehouse and published together."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartload.analyses import business, exploration
from cartload.dashboard import pages
from cartload.dashboard.selection import Selection
from cartload.dashboard.tiles import headline_tiles
from cartload.models.warehouse import MARTS, Warehouse
from cartload.operators.frames import union_all
from cartload.plans.build import write_models
from cartload.session import run_concurrently
from cartload.sources.exports import read_export
from cartload.storage.store import Store

Analysis = Callable[[Warehouse], DataFrame]

EXPLORATIONS: dict[str, Analysis] = {
    "source_metrics": exploration.source_metrics,
    "eda_cardinality_histograms": exploration.cardinality_histograms,
    "eda_status_profile": exploration.status_profile,
    "eda_split_payments": exploration.split_payments,
    "eda_nonpositive_payments": exploration.nonpositive_payments,
    "eda_top_repeat_customer": exploration.top_repeat_customer,
    "eda_untranslated_categories": exploration.untranslated_categories,
    "eda_geo_top_zips": exploration.geo_top_zips,
}

# Each business analysis, and the column whose sum serves as its control total.
BUSINESS_ANALYSES: dict[str, tuple[Analysis, str]] = {
    "monthly_revenue": (business.monthly_revenue, "revenue"),
    "revenue_by_status": (business.revenue_by_status, "revenue"),
    "revenue_by_customer_type": (business.revenue_by_customer_type, "revenue"),
    "top_customers": (business.top_customers, "revenue"),
    "top_categories": (business.top_categories, "revenue"),
    "dormant_products": (business.dormant_products, "never_sold"),
    "late_rate_by_category": (business.late_rate_by_category, "nb_orders"),
    "top_sellers": (business.top_sellers, "total_revenue"),
}


class MartWithheldError(RuntimeError):
    """Raised when a report requires a mart that a quality gate blocked from being published."""


def publish_exploration(warehouse: Warehouse, store: Store) -> DataFrame:
    """Publish the source data profile and return its scalar metrics as metric/value rows."""
    results = _write_results(warehouse, store, EXPLORATIONS)
    store.publish()
    return results["source_metrics"]


def publish_business(warehouse: Warehouse, store: Store) -> DataFrame:
    """Publish the business analyses and return the row count and control total of each."""
    analyses = {name: analysis for name, (analysis, _) in BUSINESS_ANALYSES.items()}
    results = _write_results(warehouse, store, analyses)
    store.publish()
    return union_all(
        results[name].selectExpr(
            f"'{name}' AS analysis",
            "count(*) AS nb_rows",
            f"double(zeroifnull(sum({control_col}))) AS control_total",
        )
        for name, (_, control_col) in BUSINESS_ANALYSES.items()
    )


def publish_dashboard(
    warehouse: Warehouse, store: Store, selection: Selection = Selection()
) -> DataFrame:
    """Publish the tables of all dashboard pages for one filter and return the KPI tiles."""
    selection_name = "states" if selection.states else "all"
    analyses = {
        "rpt_late_by_category": pages.late_by_category,
        "rpt_kpis": partial(pages.kpis, selections={selection_name: selection}),
        "rpt_monthly": partial(pages.monthly, selection=selection),
        "rpt_status": partial(pages.statuses, selection=selection),
        "rpt_segments": partial(pages.segments, selection=selection),
        "rpt_top_customers": partial(pages.top_customers, selection=selection),
        "rpt_customers_by_state": partial(
            pages.customers_by_state, selection=selection
        ),
        "rpt_states": pages.state_choices,
        "rpt_top_categories": pages.top_categories,
        "rpt_top_products": pages.top_products,
        "rpt_review_scores": pages.review_scores,
        "rpt_top_sellers": pages.top_sellers,
        "rpt_sellers_by_state": pages.sellers_by_state,
    }
    results = _write_results(warehouse, store, analyses)
    correlation = pages.late_score_correlation(results["rpt_late_by_category"])
    results["rpt_late_score_correlation"] = store.replace(
        "rpt_late_score_correlation", correlation
    )
    tiles = store.replace("headline_tiles", headline_tiles(results))
    store.publish()
    return tiles


def exploration_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the exports before modelling: volumes, keys, gaps, anomalies and lateness."""
    return publish_exploration(
        Warehouse.from_exports(spark, source_dir), Store(spark, output_dir)
    )


def business_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the business analyses from the stored marts, without modifying the marts.

    Marts are read from ``warehouse_dir``, which defaults to ``output_dir``. See
    ``stored_warehouse``.
    """
    tables = [*MARTS, "stg_customers"]
    warehouse = stored_warehouse(spark, source_dir, warehouse_dir or output_dir, tables)
    return publish_business(warehouse, Store(spark, output_dir))


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard tables from the stored marts, without modifying the marts.

    Marts are read from ``warehouse_dir``, which defaults to ``output_dir``. See
    ``stored_warehouse``.
    """
    tables = [*MARTS, "stg_customers", "stg_reviews"]
    warehouse = stored_warehouse(spark, source_dir, warehouse_dir or output_dir, tables)
    labels = {"category_labels": read_export(spark, source_dir, "category_labels")}
    return publish_dashboard(
        warehouse.with_tables(labels), Store(spark, output_dir), selection
    )


def stored_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    needed: Sequence[str],
) -> Warehouse:
    """Open a snapshot of the warehouse in ``warehouse_dir`` without modifying it.

    Missing ``needed`` tables are built from the exports into a separate store. Marts withheld by a
    quality gate are never built here: if no earlier version exists, ``MartWithheldError`` is
    raised.
    """
    store = Store(spark, warehouse_dir)
    missing = [name for name in needed if name not in store]
    if not missing:
        return Warehouse.from_store(store)
    if withheld := [
        name for name in missing if name in store.properties.get("withheld", ())
    ]:
        raise MartWithheldError(
            f"The inputs of {', '.join(withheld)} failed their checks"
        )
    existing = {name: store.read(name) for name in store.names()}
    sources = Warehouse.from_exports(spark, source_dir, unique_keys=False).with_tables(
        existing
    )
    return sources.with_tables(write_models(sources, Store(spark), missing))


def _write_results(
    warehouse: Warehouse, store: Store, analyses: Mapping[str, Analysis]
) -> dict[str, DataFrame]:
    return run_concurrently(
        store.spark,
        analyses,
        lambda name: store.replace(name, analyses[name](warehouse)),
    )
