"""Revenue, payment and order analyses over the silver tables and the item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.money import SCALE, exact_sum, exact_sum_or_zero, money_units
from marketlake.functions.times import month_index, utc_hour, utc_weekday, year_month
from marketlake.operators.calendar import date_bounds
from marketlake.operators.ordering import running_total, top_k_per_group
from marketlake.operators.scalars import attach_one_row
from marketlake.plans.gold import FACT_VIEWS
from marketlake.plans.silver import SILVER_VIEWS
from marketlake.plans.sqltext import with_views


def freight_share_by_category(fact: DataFrame) -> DataFrame:
    """Per category: item revenue, freight and freight's share of what buyers pay."""
    per = fact.groupBy("category_english").agg(
        F.coalesce(F.sum(money_units("price")), F.lit(0)).alias("_rev"),
        F.coalesce(F.sum(money_units("freight_value")), F.lit(0)).alias("_fr"))
    paid = F.col("_rev") + F.col("_fr")
    return per.select(
        "category_english",
        (F.col("_rev") / SCALE).alias("revenue"),
        (F.col("_fr") / SCALE).alias("freight"),
        F.when(paid != 0, F.col("_fr") / paid).alias("freight_share"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from item price plus freight by more than 0.01, or lack a side."""
    due = items.groupBy("order_id").agg(
        F.sum(F.coalesce(money_units("price"), F.lit(0))
              + F.coalesce(money_units("freight_value"), F.lit(0))).alias("_due"))
    paid = payments.groupBy("order_id").agg(F.sum(money_units("payment_value")).alias("_paid"))
    joined = (orders.select("order_id")
                    .join(due, "order_id", "left")
                    .join(paid, "order_id", "left"))
    diff = F.col("_paid") - F.col("_due")
    issue = (F.when(F.col("_paid").isNull(), F.lit("missing_payment"))
              .when(F.col("_due").isNull(), F.lit("missing_items"))
              .when(diff > 0, F.lit("overpaid"))
              .otherwise(F.lit("underpaid")))
    flagged = joined.where(
        (F.col("_due").isNull() & F.col("_paid").isNotNull())
        | (F.col("_due").isNotNull() & F.col("_paid").isNull())
        | (F.abs(diff) > F.lit(SCALE // 100)))
    return flagged.select(
        "order_id", (F.col("_due") / SCALE).alias("due"), (F.col("_paid") / SCALE).alias("paid"),
        (diff / SCALE).alias("difference"), issue.alias("issue"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have no item line at all."""
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
                  .select("order_id", "order_status", "purchase_date"))


def top_sellers_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest item revenue in each purchase month.

    Ranks are taken with a per-group limit (map-side cut to ``k`` rows), and
    each month's total comes from a separate per-month aggregate, so no month
    is gathered into one task.
    """
    dated = fact.where(F.col("purchase_date").isNotNull() & F.col("price").isNotNull()) \
                .withColumn("year_month", year_month("purchase_date"))
    per_seller = dated.groupBy("year_month", "seller_id").agg(F.sum(money_units("price")).alias("_u"))
    per_month = per_seller.groupBy("year_month").agg(F.sum("_u").alias("_total"))
    ranked = top_k_per_group(per_seller, ["year_month"],
                             [F.col("_u").desc(), F.col("seller_id").asc_nulls_last()], k)
    return (ranked.join(per_month, "year_month")
                  .select("year_month", F.col("rank").cast("int").alias("rank"), "seller_id",
                          (F.col("_u") / SCALE).alias("revenue"),
                          F.try_divide(F.col("_u"), F.col("_total")).alias("share")))


def product_abc_classes(items: DataFrame) -> DataFrame:
    """Pareto classes of products by item revenue: A to 80%, B to 95%, C the rest.

    The running share comes from the distributed running total over the
    products sorted by revenue, so no single task sees all products. Class
    limits are compared in exact integer money units.
    """
    per = (items.groupBy("product_id").agg(F.sum(money_units("price")).alias("_u"))
                .where(F.col("_u").isNotNull())
                .withColumn("_one", F.lit(1)))
    ran = running_total(per, [F.col("_u").desc(), F.col("product_id").asc()],
                        {"_u": "_run", "_one": "_pos"})
    withtot = attach_one_row(ran, per.agg(F.sum("_u").alias("_total")))
    run, total = F.col("_run"), F.col("_total")
    cls = (F.when((F.col("_pos") == 1) | (run * 10 <= total * 8), "A")
            .when(run * 100 <= total * 95, "B")
            .otherwise("C"))
    return withtot.select(
        "product_id", (F.col("_u") / SCALE).alias("revenue"),
        F.try_divide(run, total).alias("cum_share"), cls.alias("class"))


def seller_customer_state_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix of item lines and revenue from seller to customer state."""
    return fact.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), exact_sum("price").alias("revenue"),
        (F.sum(money_units("freight_value")) / F.count("freight_value") / SCALE).alias("avg_freight"))


def seller_concentration(fact: DataFrame) -> DataFrame:
    """Per seller state: distinct sellers, revenue, top seller share and Herfindahl index."""
    per_seller = (fact.where(F.col("price").isNotNull())
                      .groupBy("seller_state", "seller_id")
                      .agg(F.sum(money_units("price")).alias("_u")))
    per_state = per_seller.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("_u").alias("_total"), F.max("_u").alias("_top"),
        F.sum(F.col("_u").cast("double") * F.col("_u").cast("double")).alias("_sq"))
    nonzero = F.col("_total") != 0
    return per_state.select(
        "seller_state", "sellers", (F.col("_total") / SCALE).alias("revenue"),
        F.when(nonzero, F.col("_top") / F.col("_total")).alias("top_share"),
        F.when(nonzero, F.col("_sq") / (F.col("_total").cast("double") ** 2)).alias("hhi"))


def daily_revenue_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Item revenue, orders and lines for every calendar day, zero on days without sales."""
    daily = (fact.where(F.col("purchase_date").isNotNull())
                 .groupBy(F.col("purchase_date").alias("Date"))
                 .agg(F.sum(money_units("price")).alias("_u"),
                      F.count_distinct("order_id").alias("orders"),
                      F.count(F.lit(1)).alias("items")))
    return (dim_date.select("Date").join(daily, "Date", "left")
                    .select("Date", (F.coalesce(F.col("_u"), F.lit(0)) / SCALE).alias("revenue"),
                            F.coalesce("orders", F.lit(0)).alias("orders"),
                            F.coalesce("items", F.lit(0)).alias("items")))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Item revenue per non-NULL purchase month, as ``_u`` money units."""
    return (fact.where(F.col("purchase_date").isNotNull())
                .groupBy(year_month("purchase_date").alias("year_month"))
                .agg(F.sum(money_units("price")).alias("_u")))


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per purchase month with the previous calendar month's revenue and growth."""
    m = monthly_revenue(fact).withColumn("_idx", month_index("year_month"))
    prev = m.select((F.col("_idx") + 1).alias("_idx"), F.col("_u").alias("_pu"))
    out = m.join(prev, "_idx", "left")
    growth = F.when(F.col("_pu") != 0, (F.col("_u") - F.col("_pu")) * 100.0 / F.col("_pu"))
    return out.select("year_month", (F.col("_u") / SCALE).alias("revenue"),
                      (F.col("_pu") / SCALE).alias("prev_revenue"), growth.alias("growth_pct"))


def cumulative_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Running total of item revenue by purchase month.

    The window runs over the monthly aggregate, whose size is bounded by the
    calendar span rather than by the data.
    """
    m = monthly_revenue(fact)
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("year_month", (F.col("_u") / SCALE).alias("revenue"),
                    (F.coalesce(F.sum("_u").over(w), F.lit(0)) / SCALE).alias("cumulative_revenue"))


def revenue_rollup_month_category(fact: DataFrame) -> DataFrame:
    """Item revenue at (month, category), month, year and grand-total levels in one table."""
    src = fact.select(F.year("purchase_date").alias("year"),
                      year_month("purchase_date").alias("year_month"),
                      "category_english", "price")
    rolled = src.rollup("year", "year_month", "category_english").agg(
        F.grouping_id().alias("_g"), exact_sum("price").alias("revenue"),
        F.count(F.lit(1)).alias("items"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1)
              .when(F.col("_g") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "year", "year_month",
                         "category_english", "revenue", "items")


PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


def payment_type_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment value per purchase month pivoted into one column per payment type."""
    dated = payments.join(orders.select("order_id", year_month("purchase_date").alias("year_month")),
                          "order_id", "inner")
    units = money_units("payment_value")
    known = F.col("payment_type").isin(PAYMENT_TYPES)
    cols = [(F.coalesce(F.sum(F.when(F.col("payment_type") == t, units)), F.lit(0)) / SCALE).alias(t)
            for t in PAYMENT_TYPES]
    other = F.when(F.col("payment_type").isNull() | ~known, units)
    return dated.groupBy("year_month").agg(
        *cols, (F.coalesce(F.sum(other), F.lit(0)) / SCALE).alias("other"),
        (F.coalesce(F.sum(units), F.lit(0)) / SCALE).alias("total"))


def installment_distribution(payments: DataFrame) -> DataFrame:
    """How payments of each type spread over instalment counts, with value and share.

    The share's denominator is a window over the (type, instalments)
    aggregate, whose size is bounded by the distinct pairs, not the rows.
    """
    per = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum("payment_value").alias("value"))
    per_type = Window.partitionBy("payment_type")
    return per.select("payment_type", "payment_installments", "payments", "value",
                      (F.col("payments") / F.sum("payments").over(per_type)).alias("share"))


def purchase_hour_weekday_heatmap(orders: DataFrame) -> DataFrame:
    """Orders by ISO weekday and UTC hour of purchase, all 168 cells, zeros included."""
    ts = F.col("order_purchase_timestamp")
    counts = (orders.where(ts.isNotNull())
                    .groupBy(utc_weekday(ts).alias("weekday"), utc_hour(ts).alias("hour"))
                    .agg(F.count(F.lit(1)).alias("orders")))
    grid = orders.sparkSession.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left")
                .select("weekday", "hour", F.coalesce("orders", F.lit(0)).alias("orders")))


def purchase_date_bounds(orders: DataFrame) -> DataFrame:
    """One row: the first and last purchase day."""
    return date_bounds(orders, "purchase_date")


def category_price_bands(fact: DataFrame) -> DataFrame:
    """Per category: price quartiles, and each quartile band's share of revenue.

    Lines are first counted per category and price, so the running counts
    read distinct prices and not lines. Equal prices share a band.
    """
    prices = fact.where(F.col("price").isNotNull()).groupBy("category_english", "price").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money_units("price")).alias("units"))
    category = Window.partitionBy("category_english")
    ranked = prices.withColumns({"upto": F.sum("n").over(category.orderBy("price")),
                                 "total": F.sum("n").over(category)})
    names = ["price_q1", "price_median", "price_q3"]
    ranked = ranked.withColumns({name: F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("price")))
                                 .over(category) for k, name in enumerate(names, 1)})
    band = sum(((F.col("price") > F.col(name)).cast("int") for name in names), F.lit(1))
    share = [(F.sum(F.when(F.col("band") == k, F.col("units")).otherwise(0))
              / F.nullif(F.sum("units"), F.lit(0))).alias(f"share_{k}") for k in range(1, 5)]
    return ranked.withColumn("band", band).groupBy("category_english").agg(
        F.sum("n").alias("items"), *[F.first(name).alias(name) for name in names], *share)


# Reference SQL (DuckDB over the raw tables as views).

FREIGHT_SHARE_BY_CATEGORY_SQL = with_views("""
SELECT category_english, coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight,
       CASE WHEN coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) <> 0
            THEN coalesce(sum(freight_value), 0)
                 / (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0)) END AS freight_share
FROM gold_fact_order_items GROUP BY category_english
""", **FACT_VIEWS)

PAYMENT_RECONCILIATION_SQL = with_views("""
WITH due AS (SELECT order_id, sum(CAST(coalesce(price, 0) AS DECIMAL(18,4))
                                  + CAST(coalesce(freight_value, 0) AS DECIMAL(18,4))) AS due
             FROM order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,4))) AS paid
         FROM order_payments GROUP BY order_id),
j AS (SELECT o.order_id, d.due, p.paid FROM silver_orders o
      LEFT JOIN due d ON o.order_id = d.order_id LEFT JOIN paid p ON o.order_id = p.order_id)
SELECT order_id, CAST(due AS DOUBLE) AS due, CAST(paid AS DOUBLE) AS paid,
       CAST(paid - due AS DOUBLE) AS difference,
       CASE WHEN paid IS NULL THEN 'missing_payment' WHEN due IS NULL THEN 'missing_items'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS issue
FROM j
WHERE (due IS NULL AND paid IS NOT NULL) OR (due IS NOT NULL AND paid IS NULL)
   OR abs(paid - due) > 0.01
""", silver_orders=SILVER_VIEWS["silver_orders"])

ORDERS_WITHOUT_ITEMS_SQL = with_views("""
SELECT order_id, order_status, purchase_date FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
""", silver_orders=SILVER_VIEWS["silver_orders"])

TOP_SELLERS_PER_MONTH_SQL = with_views("""
WITH s AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, seller_id,
                  sum(CAST(price AS DECIMAL(18,4))) AS revenue
           FROM gold_fact_order_items WHERE purchase_date IS NOT NULL AND price IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, seller_id) AS rank,
             sum(revenue) OVER (PARTITION BY year_month) AS total FROM s)
SELECT year_month, CAST(rank AS INTEGER) AS rank, seller_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 10
""", **FACT_VIEWS)

PRODUCT_ABC_CLASSES_SQL = """
WITH p AS (SELECT product_id, sum(CAST(price AS DECIMAL(18,4))) AS revenue
           FROM order_items GROUP BY product_id HAVING count(price) > 0),
c AS (SELECT product_id, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(revenue) OVER () AS total,
             row_number() OVER (ORDER BY revenue DESC, product_id) AS pos
      FROM p)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN run * 10 <= total * 8 OR pos = 1 THEN 'A'
            WHEN run * 100 <= total * 95 THEN 'B' ELSE 'C' END AS class
FROM c
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = with_views("""
SELECT seller_state, customer_state, count(*) AS items, sum(price) AS revenue,
       avg(freight_value) AS avg_freight
FROM gold_fact_order_items GROUP BY 1, 2
""", **FACT_VIEWS)

SELLER_CONCENTRATION_SQL = with_views("""
WITH s AS (SELECT seller_state, seller_id, sum(CAST(price AS DECIMAL(18,4))) AS r
           FROM gold_fact_order_items WHERE price IS NOT NULL GROUP BY 1, 2),
t AS (SELECT seller_state, count(DISTINCT seller_id) AS sellers, sum(r) AS total, max(r) AS top,
             sum(CAST(r AS DOUBLE) * CAST(r AS DOUBLE)) AS sq FROM s GROUP BY 1)
SELECT seller_state, sellers, CAST(total AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(top AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share,
       CASE WHEN total <> 0 THEN sq / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) END AS hhi
FROM t
""", **FACT_VIEWS)

_DIM_DATE_BODY = """
SELECT CAST(d AS DATE) AS "Date"
FROM (SELECT min(purchase_date) AS dmin, max(purchase_date) AS dmax FROM silver_orders) b,
     unnest(generate_series(CAST(b.dmin AS TIMESTAMP), CAST(b.dmax AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE b.dmin IS NOT NULL
"""

DAILY_REVENUE_CALENDAR_SQL = with_views("""
SELECT d."Date", coalesce(sum(f.price), 0) AS revenue, count(DISTINCT f.order_id) AS orders,
       count(f.order_id) AS items
FROM days d LEFT JOIN gold_fact_order_items f ON f.purchase_date = d."Date"
GROUP BY d."Date"
""", **FACT_VIEWS, days=_DIM_DATE_BODY)

_MONTHLY = """
SELECT strftime(purchase_date, '%Y-%m') AS year_month, sum(price) AS revenue
FROM gold_fact_order_items WHERE purchase_date IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_GROWTH_SQL = with_views("""
SELECT m.year_month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN 100 * (m.revenue - p.revenue) / p.revenue END AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON strftime(CAST(strptime(m.year_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m')
     = p.year_month
""", **FACT_VIEWS, monthly=_MONTHLY)

CUMULATIVE_REVENUE_BY_MONTH_SQL = with_views("""
SELECT year_month, revenue,
       coalesce(sum(revenue) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS cumulative_revenue
FROM monthly
""", **FACT_VIEWS, monthly=_MONTHLY)

REVENUE_ROLLUP_MONTH_CATEGORY_SQL = with_views("""
SELECT CAST(CASE grouping(y, year_month, category_english) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       CAST(y AS INTEGER) AS year, year_month, category_english, sum(price) AS revenue,
       count(*) AS items
FROM (SELECT year(purchase_date) AS y, strftime(purchase_date, '%Y-%m') AS year_month,
             category_english, price FROM gold_fact_order_items)
GROUP BY ROLLUP (y, year_month, category_english)
""", **FACT_VIEWS)

PAYMENT_TYPE_MIX_BY_MONTH_SQL = with_views("""
SELECT strftime(o.purchase_date, '%Y-%m') AS year_month,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type = 'credit_card'), 0) AS credit_card,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type = 'boleto'), 0) AS boleto,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type = 'voucher'), 0) AS voucher,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type = 'debit_card'), 0) AS debit_card,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type = 'not_defined'), 0) AS not_defined,
       coalesce(sum(p.payment_value) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN
                ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')), 0) AS other,
       coalesce(sum(p.payment_value), 0) AS total
FROM order_payments p JOIN silver_orders o ON p.order_id = o.order_id
GROUP BY 1
""", silver_orders=SILVER_VIEWS["silver_orders"])

INSTALLMENT_DISTRIBUTION_SQL = """
SELECT payment_type, payment_installments, count(*) AS payments, sum(payment_value) AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share
FROM order_payments GROUP BY 1, 2
"""

PURCHASE_HOUR_WEEKDAY_HEATMAP_SQL = with_views("""
WITH grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
              FROM range(1, 8) a(w), range(0, 24) b(h)),
c AS (SELECT isodow(order_purchase_timestamp) AS weekday, hour(order_purchase_timestamp) AS hour,
             count(*) AS n FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.n, 0) AS orders
FROM grid g LEFT JOIN c ON g.weekday = c.weekday AND g.hour = c.hour
""", silver_orders=SILVER_VIEWS["silver_orders"])

PURCHASE_DATE_BOUNDS_SQL = with_views("""
SELECT min(purchase_date) AS dmin, max(purchase_date) AS dmax FROM silver_orders
""", silver_orders=SILVER_VIEWS["silver_orders"])

CATEGORY_PRICE_BANDS_SQL = with_views("""
WITH f AS (SELECT category_english, price FROM gold_fact_order_items WHERE price IS NOT NULL),
q AS (SELECT category_english, count(*) AS items, quantile_disc(price, 0.25) AS q1,
             quantile_disc(price, 0.5) AS q2, quantile_disc(price, 0.75) AS q3, nullif(sum(price), 0) AS s
      FROM f GROUP BY 1)
SELECT q.category_english, any_value(items) AS items, any_value(q1) AS price_q1, any_value(q2) AS price_median,
       any_value(q3) AS price_q3, sum(CASE WHEN price <= q1 THEN price ELSE 0 END) / any_value(s) AS share_1,
       sum(CASE WHEN price > q1 AND price <= q2 THEN price ELSE 0 END) / any_value(s) AS share_2,
       sum(CASE WHEN price > q2 AND price <= q3 THEN price ELSE 0 END) / any_value(s) AS share_3,
       sum(CASE WHEN price > q3 THEN price ELSE 0 END) / any_value(s) AS share_4
FROM q JOIN f ON q.category_english IS NOT DISTINCT FROM f.category_english GROUP BY 1
""", **FACT_VIEWS)
