"""Dashboard KPI tiles and their display formats."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct

from cartload.functions.display import CURRENCY, count_text, decimal_text, money_text
from cartload.operators.frames import union_all

MISSING_TEXT = "n.d."


class Tile(NamedTuple):
    """A KPI definition: a SQL aggregate over one page table and its display formatter."""

    value: str
    display: Callable[[Column], Column]


_format_whole_percent = partial(decimal_text, places=0, unit="%")

TILES_BY_TABLE = {
    "rpt_kpis": {
        "nb_orders": Tile("max(nb_orders)", count_text),
        "revenue": Tile("max(revenue)", money_text),
        "avg_basket": Tile(
            "max(avg_basket)", partial(decimal_text, places=0, unit=CURRENCY)
        ),
        "pct_late": Tile("max(pct_late)", partial(decimal_text, places=1, unit="%")),
    },
    "rpt_segments": {
        "pct_customers": Tile(
            "sum(IF(customer_type = 'one_time', pct_customers, 0))",
            _format_whole_percent,
        ),
    },
    "rpt_top_categories": {
        "catalogue_size": Tile("max(catalogue_size)", count_text),
        "pct_top3": Tile("max(pct_top3)", _format_whole_percent),
    },
    "rpt_late_score_correlation": {
        "correlation": Tile(
            "max(correlation)", partial(decimal_text, places=2, point=".")
        ),
    },
    "rpt_sellers_by_state": {
        "pct_revenue": Tile("min_by(pct_revenue, rank)", _format_whole_percent),
    },
}


def headline_tiles(page_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per tile with its name (``tile``), nullable ``value`` and ``display`` text."""

    def build_tile_struct(name: str, tile: Tile) -> Column:
        value = expr(f"double({tile.value})")
        text = coalesce(tile.display(value), lit(MISSING_TEXT))
        return struct(
            lit(name).alias("tile"), value.alias("value"), text.alias("display")
        )

    return union_all(
        page_tables[table].agg(
            array(*(build_tile_struct(*tile) for tile in tiles.items())).alias("tiles")
        )
        for table, tiles in TILES_BY_TABLE.items()
    ).select(inline("tiles"))
