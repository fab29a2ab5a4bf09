"""The marketplace model: silver and gold tables composed lazily from raw sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketlake.plans import gold, silver
from marketlake.sources.raw import RawTables

SILVER_TABLES = ["silver_orders", "silver_order_items", "silver_products", "silver_customers",
                 "silver_sellers", "silver_payments", "silver_reviews"]
GOLD_TABLES = ["gold_dim_date", "gold_dim_product", "gold_dim_customer", "gold_dim_seller",
               "gold_fact_order_items", "gold_orders_enriched",
               "gold_revenue_by_category_month", "gold_seller_performance"]


class MarketModel:
    """Silver and gold tables of one landing, each built on first use.

    ``model.table("gold_fact_order_items")`` returns the lazily planned
    DataFrame. :meth:`bind` replaces a table by a published copy, so tables
    built afterwards read the stored table instead of re-deriving it.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw
        self._tables: dict[str, DataFrame] = {}
        r = raw
        t = self.table
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "silver_orders": lambda: silver.silver_orders(r.order_headers),
            "silver_order_items": lambda: silver.silver_order_items(r.order_items),
            "silver_products": lambda: silver.silver_products(r.products, r.category_translation),
            "silver_customers": lambda: silver.silver_customers(r.customers),
            "silver_sellers": lambda: silver.silver_sellers(r.sellers),
            "silver_payments": lambda: silver.silver_payments(r.order_payments),
            "silver_reviews": lambda: silver.silver_reviews(r.order_reviews),
            "gold_dim_date": lambda: gold.gold_dim_date(t("silver_orders")),
            "gold_dim_product": lambda: t("silver_products"),
            "gold_dim_customer": lambda: t("silver_customers"),
            "gold_dim_seller": lambda: t("silver_sellers"),
            "gold_fact_order_items": lambda: self._item_fact(gold.FACT_COLUMNS),
            "gold_orders_enriched": lambda: gold.gold_orders_enriched(
                t("silver_orders"), t("silver_order_items"), t("silver_payments"),
                t("silver_reviews"), t("silver_customers")),
            "gold_revenue_by_category_month": lambda: gold.gold_revenue_by_category_month(
                self.item_lines("purchase_date", "category_english")),
            "gold_seller_performance": lambda: gold.gold_seller_performance(
                self.item_lines("seller_state")),
        }

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._builders[name]()
        return self._tables[name]

    def _item_fact(self, columns: Sequence[str]) -> DataFrame:
        t = self.table
        return gold.gold_fact_order_items(t("silver_order_items"), t("silver_orders"), t("silver_products"),
                                          t("silver_customers"), t("silver_sellers"), columns)

    def item_lines(self, *attached: str) -> DataFrame:
        """The item fact with only the named attached columns, so that no other table is joined."""
        columns = [*gold.LINE_COLUMNS, *attached]
        stored = self._tables.get("gold_fact_order_items")
        return stored.select(*columns) if stored is not None else self._item_fact(columns)

    def bind(self, name: str, df: DataFrame) -> None:
        self._tables[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.__dict__.get("_builders", {}):
            raise AttributeError(name)
        return self.table(name)
