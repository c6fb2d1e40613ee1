"""Date range and state filters for the dashboard."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartload.models.orders import (
    PURCHASE_DATE,
    PURCHASE_MONTH,
    with_customer,
    with_purchase_date,
)
from cartload.models.warehouse import Warehouse


@dataclass(frozen=True)
class Selection:
    """A filter on an inclusive purchase date range and, optionally, customer states.

    The default range excludes the months with sparse data at the start and end of the dataset.
    """

    first_day: dt.date = dt.date(2017, 1, 1)
    last_day: dt.date = dt.date(2018, 8, 31)
    states: tuple[str, ...] = ()

    def in_period(self) -> Column:
        """Return the ``purchase_date`` predicate, with a month filter for partition pruning."""
        month_filter = col(PURCHASE_MONTH).between(
            self.first_day.replace(day=1), self.last_day
        )
        return month_filter & col(PURCHASE_DATE).between(self.first_day, self.last_day)

    def in_states(self) -> Column:
        """Return the ``customer_state`` predicate. Empty ``states`` matches all, including nulls."""
        return col("customer_state").isin(*self.states) if self.states else lit(True)

    def orders_with_person(self, warehouse: Warehouse) -> DataFrame:
        """Return the filtered order facts inner-joined to their customer rows."""
        orders = with_purchase_date(warehouse["fct_orders"]).where(self.in_period())
        return with_customer(orders, warehouse["stg_customers"].where(self.in_states()))

    def orders(self, warehouse: Warehouse) -> DataFrame:
        """Return the filtered order facts, using the order's state, not the customer's latest."""
        orders = with_purchase_date(warehouse["fct_orders"]).where(self.in_period())
        if not self.states:
            return orders
        customer_ids = (
            warehouse["stg_customers"].where(self.in_states()).select("customer_id")
        )
        return with_customer(orders, customer_ids, "left_semi")
