"""Exact deduplication by sorting whole texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.columns import unused_name
from marketlake.session import materialize

RESULT = ["keep_id", "group_size", "kept", "text_sha256"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a NULL text is an empty one.

    Spark's ``lower`` changes letters of every script, so it serves only for
    texts in which each character is one byte.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, UPPER, LOWER)))


def hot_texts(docs: DataFrame, digest: str, spread: str, tasks: int) -> DataFrame:
    """Digests with more than a task's even share of the rows, and over how many runs to ``spread`` them.

    There can be at most ``tasks`` of them, whatever the size of the table.
    """
    counts = docs.groupBy(digest).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.greatest(docs.agg(F.count(F.lit(1)) / tasks).scalar(), F.lit(1.0))
    return (counts.where(F.col("_rows") > share)
                  .select(digest, F.ceil(4 * F.col("_rows") / share).cast("int").alias(spread)))


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                columns: Sequence[str] | None = None) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id of each group stays.

    Rows are range-partitioned and sorted on their normalised text, so equal
    texts are adjacent and each row is compared in full with its neighbour.
    Splitters are sampled from the start of the text and a digest of all of
    it: a few bytes per sample, and a common opening does not fill one task.
    A text that makes up more than one task's share of the rows is sorted as
    several runs, whose results (one row per run) are then merged.

    Returns ``columns`` of ``docs`` (all by default) with ``keep_id`` (the id
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text), which replace columns by these names. NULL texts are
    empty texts and equal each other. If a row is repeated with its id, one of
    the repeats stays. NULL ids lose to any other.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = [c for c in columns or docs.columns if c not in RESULT]
    digest, head, run, norm, place, spread = [
        unused_name(docs, c) for c in ("_digest", "_head", "_run", "_norm", "_place", "_spread")]
    text = ascii_lower(F.col(text_col))
    hot = hot_texts(docs.select(F.xxhash64(text).alias(digest)), digest, spread, tasks)
    run_of = 1 + F.pmod(F.xxhash64(id_col), F.col(spread)).cast("int")
    ranged = (docs.select(*dict.fromkeys([*carried, id_col, text_col]))
                  .withColumn(norm, text)
                  .withColumn(digest, F.xxhash64(norm))
                  .withColumn(head, F.substring(norm, 1, 16)).drop(norm)
                  .join(F.broadcast(hot), digest, "left")
                  .withColumn(run, F.coalesce(run_of, F.lit(0))).drop(spread)
                  .repartitionByRange(tasks, head, digest, run))
    adjacent = (Window.partitionBy(head, digest, run, norm)
                      .orderBy(F.col(id_col).desc_nulls_last()))
    whole = adjacent.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = materialize(
        ranged.withColumn(norm, text)
              .withColumn("keep_id", F.first(id_col).over(whole))
              .withColumn("group_size", F.count(F.lit(1)).over(whole))
              .withColumn(place, F.row_number().over(adjacent))
              .withColumn("text_sha256", F.sha2(F.col(norm).cast("binary"), 256))
              .select(*carried, run, place, "keep_id", "group_size", "text_sha256"), "sorted-texts")

    # One row per text that was sorted as several runs: at most one per task, as in hot_texts.
    merged = (runs.where((F.col(run) > 0) & (F.col(place) == 1)).groupBy("text_sha256")
                  .agg(F.max("keep_id").alias(head), F.sum("group_size").alias(digest)))
    keep = F.coalesce(F.col(head), F.col("keep_id"))
    return (runs.join(F.broadcast(merged), "text_sha256", "left")
                .withColumn("kept", (F.col(place) == 1) & F.col("keep_id").eqNullSafe(keep))
                .withColumn("keep_id", keep)
                .withColumn("group_size", F.coalesce(F.col(digest), F.col("group_size")))
                .select(*carried, *RESULT))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs`` unchanged."""
    aside = {c: unused_name(docs, f"_own_{c}") for c in docs.columns if c in RESULT}
    marked = mark_copies(docs.withColumnsRenamed(aside))
    return (marked.where("kept").drop(*RESULT)
                  .withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns))
