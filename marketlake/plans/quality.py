"""Data-quality gates and profiles over the raw sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import is_valid_time
from marketlake.operators.ordering import running_total
from marketlake.operators.scalars import attach_one_row
from marketlake.plans.silver import SILVER_VIEWS
from marketlake.plans.sqltext import with_views

#: Order time fields in the order they are checked.
ORDER_TIME_FIELDS = ["order_purchase_timestamp", "order_approved_at",
                     "order_delivered_carrier_date", "order_delivered_customer_date",
                     "order_estimated_delivery_date"]


def order_time_check(orders: DataFrame) -> DataFrame:
    """Raw order rows with ``bad_column``: the first time field that is not a valid time.

    A field is valid when NULL or an exact ``yyyy-MM-dd HH:mm:ss`` real time;
    the purchase time must also be present. ``bad_column`` is NULL for rows
    that pass.
    """
    first_bad = None
    for name in ORDER_TIME_FIELDS:
        bad = ~is_valid_time(name)
        if name == "order_purchase_timestamp":
            bad = bad | F.col(name).isNull()
        first_bad = F.when(bad, F.lit(name)) if first_bad is None else first_bad.when(bad, F.lit(name))
    return orders.withColumn("bad_column", first_bad)


def quarantined_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("bad_column").isNotNull())


def valid_orders(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("bad_column").isNull()).drop("bad_column")


def raw_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table column: rows, NULLs and distinct values, plus repeated whole rows.

    Every table is unpivoted into (column, value) pairs and profiled with one
    aggregation; values are compared as their exact text form. Counts combine
    on the map side, so a hot value never gathers in one task.
    """
    stacked, repeats = [], []
    for table, df in tables.items():
        cols = df.columns
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols]))
        stacked.append(df.select(F.lit(table).alias("table_name"), pairs.alias("p"))
                         .select("table_name", "p.column_name", "p.value"))
        distinct_rows = df.groupBy(*cols).count().agg(F.count(F.lit(1)).alias("_d"))
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        repeats.append(attach_one_row(total, distinct_rows)
                            .select(F.lit(table).alias("table_name"), "rows",
                                    (F.col("rows") - F.col("_d")).alias("repeated_rows")))
    allpairs = stacked[0]
    for s in stacked[1:]:
        allpairs = allpairs.unionByName(s)
    per_value = allpairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    rowstats = repeats[0]
    for r in repeats[1:]:
        rowstats = rowstats.unionByName(r)
    spark = rowstats.sparkSession
    every = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                  "table_name string, column_name string")
    counted = ["nulls", "distinct_values"]
    return (every.join(per_column, ["table_name", "column_name"], "left").na.fill(0, counted)
                      .join(rowstats, "table_name")
                      .select("table_name", "column_name", "rows", "nulls", "distinct_values",
                              "repeated_rows"))


#: (child table, child column, parent table, parent column) of every reference.
RELATIONS = [
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def referential_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: child rows with a value, orphan rows and distinct orphan values.

    Child rows are counted per value before the join, so a value held by very
    many rows is one row of it.
    """
    out = None
    for child, ccol, parent, pcol in RELATIONS:
        values = (tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v"))
                               .agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(pcol).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        flagged = values.join(parents.withColumn("_hit", F.lit(True)), "_v", "left")
        row = flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(F.col("_hit").isNull()).alias("orphan_keys"))
        row = row.select(F.lit(f"{child}.{ccol}").alias("relation"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def sampled_order_audit(orders: DataFrame, seed: int = 7, fraction_per_100: int = 1) -> DataFrame:
    """Stratified random sample: ceil(n/100) distinct orders of each status.

    Each order gets a pseudo-random key from a hash of its id and the seed;
    the orders of each status are ranked by that key with the distributed
    running count (a status holding most orders is still spread over many
    tasks), and the first ceil(n/100) of each status are kept.
    """
    keyed = orders.select("order_status", "order_id", "purchase_date",
                          F.xxhash64("order_id", F.lit(seed)).alias("_key"),
                          F.lit(1).alias("_one"))
    ranked = running_total(keyed, [F.col("order_status").asc_nulls_first(), F.col("_key"),
                                   F.col("order_id")], {"_one": "_pos"})
    per_status = ranked.groupBy(F.col("order_status").alias("_status")).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    joined = ranked.join(per_status, F.col("order_status").eqNullSafe(F.col("_status")))
    rank = F.col("_pos") - F.col("_start") + 1
    quota = F.ceil(F.col("_n") * fraction_per_100 / F.lit(100))
    return joined.where(rank <= quota).select("order_status", "order_id", "purchase_date")


# Reference SQL (DuckDB over the raw tables as views).

_TIME_OK = ("({c} IS NULL OR (regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
            " AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))")

ORDER_TIME_VALIDATION_SQL = f"""
SELECT * FROM (SELECT *, CASE
  WHEN order_purchase_timestamp IS NULL OR NOT {_TIME_OK.format(c='order_purchase_timestamp')}
    THEN 'order_purchase_timestamp'
  WHEN NOT {_TIME_OK.format(c='order_approved_at')} THEN 'order_approved_at'
  WHEN NOT {_TIME_OK.format(c='order_delivered_carrier_date')} THEN 'order_delivered_carrier_date'
  WHEN NOT {_TIME_OK.format(c='order_delivered_customer_date')} THEN 'order_delivered_customer_date'
  WHEN NOT {_TIME_OK.format(c='order_estimated_delivery_date')} THEN 'order_estimated_delivery_date'
  END AS bad_column
FROM order_headers) WHERE bad_column IS NOT NULL
"""


def _ri_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        parts.append(f"""
SELECT '{child}.{ccol}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
       count(DISTINCT c.{ccol}) FILTER (WHERE p.v IS NULL) AS orphan_keys
FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {parent}) p ON c.{ccol} = p.v
WHERE c.{ccol} IS NOT NULL""")
    return "\nUNION ALL".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _ri_sql()

SAMPLED_ORDER_AUDIT_COUNTS_SQL = with_views("""
SELECT order_status, CAST(ceil(count(*) / 100.0) AS BIGINT) AS sampled
FROM silver_orders GROUP BY 1
""", silver_orders=SILVER_VIEWS["silver_orders"])
