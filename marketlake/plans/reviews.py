"""Review text and score analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import is_blank, words
from marketlake.plans.gold import FACT_VIEWS
from marketlake.plans.sqltext import with_views


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Word frequencies in review comments: all occurrences, and reviews using each word.

    Each comment's words are sorted so that the first of equal ones can be
    marked; only words and partial counts are shuffled.
    """
    sorted_words = reviews.select(F.array_sort(words("review_comment_message")).alias("_w"))
    marked = F.transform("_w", lambda word, i: F.struct(
        word.alias("word"), ((i == 0) | (word != F.get("_w", i - 1))).cast("long").alias("first")))
    return (sorted_words.select(F.explode(marked).alias("_p")).groupBy(F.col("_p.word").alias("word"))
                        .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("_p.first").alias("reviews")))


def review_comment_stats(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, commented reviews, mean comment length and multi-line comments."""
    msg = F.col("review_comment_message")
    commented = ~is_blank(msg)
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(commented, 1)).alias("commented"),
        F.avg(F.when(commented, F.char_length(msg))).alias("avg_chars"),
        F.count(F.when(commented & msg.rlike("[\\n\\r]"), 1)).alias("multi_line"))


def review_score_by_category(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distribution of order review scores per English category."""
    pairs = fact.select("order_id", "category_english").distinct().join(reviews, "order_id", "left")
    s = F.col("review_score")
    return pairs.groupBy("category_english").agg(
        F.count(s).alias("reviewed_orders"),
        *[F.count(F.when(s == k, 1)).alias(f"score_{k}") for k in range(1, 6)],
        F.avg(s).alias("avg_score"))


# Reference SQL (DuckDB over the raw tables as views).

REVIEW_COMMENT_STATS_SQL = """
SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE review_comment_message IS NOT NULL
                          AND NOT regexp_full_match(review_comment_message, '\\s*')) AS commented,
       avg(length(review_comment_message)) FILTER (WHERE review_comment_message IS NOT NULL
                          AND NOT regexp_full_match(review_comment_message, '\\s*')) AS avg_chars,
       count(*) FILTER (WHERE review_comment_message IS NOT NULL
                          AND NOT regexp_full_match(review_comment_message, '\\s*')
                          AND regexp_matches(review_comment_message, '[\\n\\r]')) AS multi_line
FROM order_reviews GROUP BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = with_views("""
WITH p AS (SELECT DISTINCT f.order_id, f.category_english FROM gold_fact_order_items f)
SELECT p.category_english, count(r.review_score) AS reviewed_orders,
       count(*) FILTER (WHERE r.review_score = 1) AS score_1,
       count(*) FILTER (WHERE r.review_score = 2) AS score_2,
       count(*) FILTER (WHERE r.review_score = 3) AS score_3,
       count(*) FILTER (WHERE r.review_score = 4) AS score_4,
       count(*) FILTER (WHERE r.review_score = 5) AS score_5,
       avg(r.review_score) AS avg_score
FROM p LEFT JOIN silver_reviews r ON p.order_id = r.order_id GROUP BY 1
""", **FACT_VIEWS)
