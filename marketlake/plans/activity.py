"""When people come back to buy, and what users do before an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.operators.calendar import date_bounds, date_spine
from marketlake.operators.sequence import previous_in_order
from marketlake.plans.customers import _PERSON_VIEWS
from marketlake.plans.sqltext import with_views

#: Sketches have 2^SKETCH_SIZE registers; their standard error is below 1 %.
SKETCH_SIZE = 14


def repurchase_curve(person_orders: DataFrame) -> DataFrame:
    """The share of people still waiting for their next order after so many days.

    Each order starts a wait that the same person's next order ends; a person's
    last wait still runs on the latest purchase day of all. Running waits count
    for as long as they have lasted (a product-limit estimate). ``person_orders``
    has one row per order with ``customer_unique_id`` and ``purchase_date``. The
    last steps work on one row per length, a number bounded by the calendar.
    """
    days = (person_orders.groupBy("customer_unique_id", F.unix_date("purchase_date").alias("day"))
                         .agg(F.count(F.lit(1)).alias("n")))
    last = days.agg(F.max("day").alias("last")).scalar()
    between = (previous_in_order(days, "customer_unique_id", ["day"], ["day"]).where("previous_day IS NOT NULL")
               .select((F.col("day") - F.col("previous_day")).cast("int").alias("days"),
                       F.lit(1).alias("returned"), F.lit(1).alias("waits")))
    same_day = days.where("n > 1").select(F.lit(0).alias("days"), (F.col("n") - 1).alias("returned"),
                                          (F.col("n") - 1).alias("waits"))
    running = (days.groupBy("customer_unique_id").agg(F.max("day").alias("day"))
                   .select((last - F.col("day")).cast("int").alias("days"), F.lit(0).alias("returned"), F.lit(1).alias("waits")))
    lengths = (between.union(same_day).union(running).groupBy("days")
                      .agg(F.sum("returned").alias("returned"), F.sum("waits").alias("waits")))
    longer = Window.orderBy(F.col("days").desc())
    shorter = Window.orderBy("days")
    return (lengths.withColumn("waiting", F.sum("waits").over(longer)).where("returned > 0")
                   .withColumn("still_waiting_share", F.product(1 - F.col("returned") / F.col("waiting")).over(shorter))
                   .select("days", "waiting", "returned", "still_waiting_share"))


def daily_buyers(person_orders: DataFrame) -> DataFrame:
    """One small summary (``buyers``) of who bought on each day; days without orders have none."""
    return (person_orders.groupBy(F.col("purchase_date").alias("day"))
                         .agg(F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_SIZE)).alias("buyers")))


def buyers_in_span(daily: DataFrame, days: int) -> DataFrame:
    """Per day, about how many different people bought within ``days`` days up to it.

    Uses the daily summaries alone. Those of spans are united pairwise to spans
    of double length; any span is two of these, which may overlap.
    """

    def united(df: DataFrame, earlier: int) -> DataFrame:
        before = df.select(F.date_add("day", earlier).alias("day"), F.col("buyers").alias("_before"))
        both = F.hll_union("buyers", "_before")
        return df.join(before, "day", "left").select(
            "day", F.when(F.isnotnull("buyers") & F.isnotnull("_before"), both)
                    .otherwise(F.coalesce("buyers", "_before")).alias("buyers"))

    calendar = date_spine(date_bounds(daily, "day"), "day")
    spans, length = calendar.join(daily, "day", "left"), 1
    while 2 * length <= days:
        spans, length = united(spans, length), 2 * length
    if length < days:
        spans = united(spans, days - length)
    return spans.select("day", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("double").alias(f"buyers_{days}"))


def error_paths(events: DataFrame, length: int = 3) -> DataFrame:
    """For each sequence of up to ``length`` event types, how often the same user's next event is an error.

    Events are scanned day by day, so a user with very many events is dealt
    over many tasks; each day starts with the last events of the days before.
    """
    rows = (events.select("user_id", "ts", "event_id", "event_type").dropna(subset=["user_id", "ts", "event_type"])
                  .distinct().withColumn("day", F.to_date("ts")))
    by_time = Window.partitionBy("user_id", "day").orderBy("ts", F.col("event_id").asc_nulls_first(), "event_type")

    def latest(types: Column) -> Column:
        return F.when(F.size(types) > length, F.slice(types, -length, length)).otherwise(types)

    steps = rows.withColumn("today", F.collect_list("event_type").over(by_time.rowsBetween(-length, -1)))
    ends = (steps.groupBy("user_id", "day")
                 .agg(F.max_by(F.concat("today", F.array("event_type")),
                               F.struct("ts", "event_id", "event_type")).alias("types")))
    by_day = Window.partitionBy("user_id").orderBy("day").rowsBetween(-length, -1)
    carried = ends.select("user_id", "day", latest(F.flatten(F.collect_list("types").over(by_day))).alias("earlier"))
    path = F.array_join(latest(F.concat("earlier", "today")), " > ")
    return (steps.join(carried, ["user_id", "day"]).groupBy(path.alias("path"))
                 .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "error").alias("errors"))
                 .withColumn("error_rate", F.col("errors") / F.col("events")))


# Reference SQL (DuckDB over the raw tables as views).

REPURCHASE_CURVE_SQL = with_views("""
WITH o AS (SELECT customer_unique_id AS p, CAST(purchase_date AS DATE) AS d FROM po),
w AS (SELECT lead(d) OVER (PARTITION BY p ORDER BY d) IS NOT NULL AS ended,
             date_diff('day', d, coalesce(lead(d) OVER (PARTITION BY p ORDER BY d), (SELECT max(d) FROM o))) AS days FROM o),
n AS (SELECT days, count(*) FILTER (WHERE ended) AS returned, count(*) AS waits FROM w GROUP BY 1),
a AS (SELECT days, sum(waits) OVER (ORDER BY days DESC) AS waiting, returned FROM n)
SELECT days, waiting, returned, product(1 - returned / waiting) OVER (ORDER BY days) AS still_waiting_share
FROM a WHERE returned > 0
""", **_PERSON_VIEWS)

ROLLING_BUYERS_EXACT_SQL = with_views("""
WITH o AS (SELECT DISTINCT customer_unique_id AS p, CAST(purchase_date AS DATE) AS d FROM po),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM o), (SELECT max(d) FROM o), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT p) FILTER (WHERE d > day - 7) AS buyers_7,
       count(DISTINCT p) FILTER (WHERE d > day - 28) AS buyers_28, count(DISTINCT p) AS buyers_365
FROM days LEFT JOIN o ON d <= day AND d > day - 365 GROUP BY 1
""", **_PERSON_VIEWS)

ERROR_PATHS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT event_type, coalesce(array_to_string(list(event_type) OVER (
        PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), ' > '), '') AS path
      FROM e)
SELECT path, count(*) AS events, count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE event_type = 'error') / count(*) AS error_rate FROM p GROUP BY 1
"""
