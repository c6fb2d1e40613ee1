"""Registry of queries and jobs by name. Each takes a SparkSession and a source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartload.analyses import queries as analyses
from cartload.dashboard import queries as dashboard
from cartload.learning import (
    categories,
    delivery,
    forecast,
    recommendations,
    reviews,
    zones,
)
from cartload.models import queries as models
from cartload.plans import build, changes, compare, erasure, load, publish, reports
from cartload.quality import queries as quality
from cartload.streaming import feed, ingest, orders

_MODULES = (
    *(load, build, reports, changes, publish, compare, erasure),
    *(models, quality, analyses, dashboard),
    *(ingest, feed, orders),
    *(zones, delivery, reviews, categories, recommendations, forecast),
)


def _is_query(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_query_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return has_query_params and signature.return_annotation is DataFrame


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_query(function)
}
