"""Learning jobs, evaluated on held-out data and on the shape of their output."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake.jobs import analytics as jobs
from marketlake.jobs.model import model_of


def test_low_review_classifier_beats_chance_on_later_orders(spark, medium):
    scored = jobs.low_review_classifier(spark, medium)
    m = model_of(spark, medium)
    examples = (m.gold_orders_enriched.where(F.col("review_score").isNotNull()
                                             & (F.col("purchase_date") >= F.lit("2024-01-01").cast("date")))
                 .select("order_id", (F.col("review_score") <= 2).cast("double").alias("label")))
    joined = scored.join(examples, "order_id")
    assert joined.count() == scored.count() == examples.count()
    assert joined.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_delivery_regression_beats_the_mean_on_held_out_orders(spark, medium):
    pred = jobs.delivery_time_regression(spark, medium).toPandas()
    train, test = pred[pred["split"] == "train"], pred[pred["split"] == "test"]
    assert len(test) > 100
    baseline = ((test["actual_days"] - train["actual_days"].mean()) ** 2).mean()
    model = ((test["actual_days"] - test["predicted_days"]) ** 2).mean()
    print("held-out error against the mean's:", model / baseline)
    assert model <= 0.8 * baseline


def test_demand_forecast_has_eight_weeks_per_category(spark, medium):
    fc = jobs.category_demand_forecast(spark, medium).toPandas()
    per = fc.groupby("category_english")["weeks_ahead"].apply(sorted)
    assert all(v == list(range(1, 9)) for v in per)
    assert (fc["forecast_lines"] >= 0).all()
    assert fc.groupby("category_english")["week_start"].nunique().eq(8).all()


def test_recommendations_are_ten_known_products_per_person(spark, small):
    recs = jobs.product_recommendations(spark, small).toPandas()
    items = model_of(spark, small).silver_order_items.select("product_id").distinct().toPandas()
    assert set(recs["product_id"]) <= set(items["product_id"])
    counts = recs.groupby("customer_unique_id")["rank"].apply(sorted)
    n_products = len(items)
    assert all(v == list(range(1, min(10, n_products) + 1)) for v in counts)


def test_segments_cover_every_person(spark, small):
    seg = jobs.customer_segments(spark, small)
    rfm = jobs.customer_rfm(spark, small)
    assert seg.count() == rfm.count()
    assert set(r[0] for r in seg.select("segment").distinct().collect()) <= set(range(1, 6))


def test_geo_zones_cover_every_postcode(spark, small):
    zones = jobs.geo_clusters(spark, small)
    cents = jobs.zip_centroids(spark, small).where("lat IS NOT NULL AND lng IS NOT NULL")
    assert zones.count() == cents.count()
    assert zones.where(F.col("distance_to_zone_km") < 0).count() == 0


def test_topic_terms_come_from_complaints(spark, medium):
    terms = jobs.review_topic_terms(spark, medium).toPandas()
    assert terms["topic"].nunique() == 6
    assert terms.groupby("topic")["term_rank"].max().eq(10).all()
    assert terms["term"].str.len().gt(1).all()


def _counted(spark, df, column):
    """``df`` with a counter of how many of its rows were derived, for whatever number of reads."""
    rows = spark.sparkContext.accumulator(0)

    def seen(value):
        rows.add(1)
        return value

    return df.withColumn(column, F.udf(seen, df.schema[column].dataType)(column)), rows
