"""Access to warehouse tables by name, whether stored or derived on demand."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartload.models import marts, staging
from cartload.models.orders import PURCHASE_MONTH, sorted_by_purchase_date
from cartload.sources.exports import read_export
from cartload.sources.schemas import COLUMNS
from cartload.storage.scratch import materialize
from cartload.storage.store import Store


class Model(NamedTuple):
    """A table definition: its build function and input tables."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    takes_unique_keys: bool = False
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df
    """Partitioning and sorting to apply before writing."""
    layout: Mapping[str, str] = {}
    """Layout options for the stored table."""
    build_in_steps: Callable[..., DataFrame] | None = None
    """Equivalent builder that runs Spark jobs eagerly; faster when writing the full table."""


STAGING = {
    "stg_orders": Model(staging.stage_orders, ("raw_orders",)),
    "stg_customers": Model(staging.stage_customers, ("raw_customers",)),
    "stg_order_items": Model(staging.stage_order_items, ("raw_order_items",)),
    "stg_payments": Model(staging.stage_payments, ("raw_payments",)),
    "stg_reviews": Model(staging.stage_reviews, ("raw_reviews",)),
    "stg_products": Model(staging.stage_products, ("raw_products", "raw_translation")),
    "stg_sellers": Model(staging.stage_sellers, ("raw_sellers",)),
    "stg_geolocation": Model(staging.stage_geolocation, ("raw_geolocation",)),
}

MARTS = {
    "dim_customers": Model(
        marts.dim_customers, ("stg_customers", "stg_orders"), takes_unique_keys=True
    ),
    "dim_products": Model(marts.dim_products, ("stg_products", "stg_order_items")),
    "dim_sellers": Model(
        marts.dim_sellers,
        ("stg_sellers", "stg_order_items"),
        build_in_steps=marts.dim_sellers_in_steps,
    ),
    "fct_orders": Model(
        marts.fct_orders,
        ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews"),
        takes_unique_keys=True,
        arrange=sorted_by_purchase_date,
        layout={"partition_by": PURCHASE_MONTH},
    ),
    "fct_order_items": Model(marts.fct_order_items, ("stg_order_items", "stg_orders")),
}

MODELS = STAGING | MARTS


class Warehouse:
    """Resolves tables by name, as in ``warehouse["fct_orders"]``.

    Registered tables are read directly; any other model is derived from its inputs as part of the
    caller's query plan. This lets the same analysis run on raw exports and on a built warehouse.

    ``unique_keys`` declares that order ids and customer ids are unique in their tables. Orders are
    then counted with a plain row count, which avoids the shuffle of a distinct count.
    """

    def __init__(
        self,
        names: Iterable[str],
        read: Callable[[str], DataFrame],
        unique_keys: bool = False,
    ):
        self.unique_keys = unique_keys
        self._held = frozenset(names)
        self._read = read
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_exports(
        cls, spark: SparkSession, source_dir: str, unique_keys: bool = True
    ) -> Warehouse:
        """Derive all models from a directory of Parquet exports, assuming unique ids by default."""
        return cls(
            COLUMNS, lambda name: read_export(spark, source_dir, name), unique_keys
        )

    @classmethod
    def from_store(cls, store: Store) -> Warehouse:
        """Read the tables of one published build, even while the next one is being written."""
        return cls(
            store.names(), store.read, store.properties.get("unique_keys", False)
        )

    @classmethod
    def from_frames(cls, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Create a warehouse from DataFrames keyed by source table or model name."""
        return cls(tables, tables.__getitem__)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Return a warehouse with these tables added, overriding any with the same names."""
        return Warehouse(
            self._held | set(tables),
            lambda name: tables[name] if name in tables else self._read(name),
            self.unique_keys,
        )

    def without_assumptions(self) -> Warehouse:
        """Return a copy that does not assume any ids are unique."""
        return Warehouse(self._held, self._read)

    def with_unique_keys(self) -> Warehouse:
        """Return a copy that assumes order ids and customer ids are unique."""
        return Warehouse(self._held, self._read, unique_keys=True)

    def holding(self, name: str) -> Warehouse:
        """Return a warehouse with the model eagerly materialized for reuse, unless registered."""
        return (
            self
            if self.holds(name)
            else self.with_tables({name: materialize(self[name])})
        )

    def holds(self, name: str) -> bool:
        """Return whether a table is registered and can be read without deriving it."""
        return name in self._held

    def derive(self, name: str) -> DataFrame:
        """Build a model from its inputs, even if a version of it is already registered."""
        model = MODELS[name]
        options = {"unique_keys": self.unique_keys} if model.takes_unique_keys else {}
        return model.build(*(self[table] for table in model.inputs), **options)

    def for_storage(self, name: str) -> DataFrame:
        """Rebuild a model and apply its storage layout."""
        model = MODELS[name]
        if model.build_in_steps:
            return model.arrange(
                model.build_in_steps(*(self[table] for table in model.inputs))
            )
        return model.arrange(self.derive(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if not self.holds(name) and name not in MODELS:
                raise KeyError(f"The warehouse has no table {name}")
            self._frames[name] = (
                self._read(name) if self.holds(name) else self.derive(name)
            )
        return self._frames[name]
