"""Finding personal data by fixed patterns and by the contexts in which it stands."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import SPAN_FIELD, SPAN_LIST
from marketlake.session import materialize


class Kind(NamedTuple):
    name: str
    #: Part of every match; texts without it are not searched.
    hint: str
    #: Leftmost matches; possessive, so that long runs take linear time and no stack.
    pattern: str


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
CONTEXT = "context"

#: What an unseen identifier may look like, whatever its context: a long number, or short groups with blanks.
IDENTIFIER = (r"(?<![A-Za-z0-9.-])(?:[0-9](?:[().-]{0,2}[0-9]){6,}+"
              r"|(?:\([0-9]{1,5}\)[\x20.-]?|[0-9]{1,4}[\x20.-])[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){0,3})(?![A-Za-z0-9])")
LEAST_DIGITS = 7

#: Characters before and after a span in which its neighbours are looked for.
CONTEXT_CHARACTERS = 40
#: Characters in a block of a text; at least CONTEXT_CHARACTERS.
BLOCK = 10_000


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item combined with all before it, by an associative ``combine``.

    Every step joins what lies twice as far apart, so n items take log n steps.
    """
    def step(done: Column, apart: Column) -> Column:
        joined = F.transform(done, lambda x, i: F.when(i < apart, x).otherwise(combine(F.get(done, i - apart), x)))
        return F.when(apart < F.size(done), joined).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), items, step)


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value), in code points, the end exclusive."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.transform(
        F.filter(F.arrays_zip(between.alias("gap"), values.alias("value")), lambda m: m["value"].isNotNull()),
        lambda m: F.struct((F.char_length(m["gap"]) + F.char_length(m["value"])).alias("end"), m["value"].alias("value")))
    ended = running(sized, lambda a, b: F.struct((a["end"] + b["end"]).alias("end"), b["value"].alias("value")))
    return F.transform(ended, lambda m: F.struct((m["end"] - F.char_length(m["value"])).alias("start"),
                                                 m["end"].alias("end"), m["value"].alias("value")))


def apart_from(seeds: Column, others: Column) -> Column:
    """Those of ``others`` that overlap none of ``seeds``."""
    first, last = F.lit(-1), F.lit((1 << 31) - 1)
    is_seed = lambda s: s["kind"] < len(KINDS)
    merged = F.array_sort(F.concat(seeds, others))

    def between(spans: Column) -> Column:
        """Where the seeds up to each span end at most, and where those from it on begin at least."""
        ends = running(F.transform(spans, lambda s: F.when(is_seed(s), s["end"]).otherwise(first)), F.greatest)
        starts = running(F.reverse(F.transform(spans, lambda s: F.when(is_seed(s), s["start"]).otherwise(last))), F.least)
        return F.arrays_zip(spans.alias("span"), ends.alias("end"), F.reverse(starts).alias("start"))

    free = F.filter(F.flatten(F.transform(F.array(merged), between)),
                    lambda s: ~is_seed(s["span"]) & (s["end"] <= s["span"]["start"]) & (s["start"] >= s["span"]["end"]))
    return F.when((F.size(others) == 0) | (F.size(seeds) == 0), others).otherwise(F.transform(free, lambda s: s["span"]))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a match is an entity of its kind."""
    n = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def in_blocks(text: Column) -> Column:
    """The text cut into blocks, so that a place far into it is reached without passing all before it."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.char_length(text) <= BLOCK, F.array(text)).otherwise(cut)


def excerpt(blocks: Column, start: Column, size: Column) -> Column:
    """At most CONTEXT_CHARACTERS characters from ``start`` on."""
    block = (start / BLOCK).cast("int")
    near = F.concat(*[F.coalesce(F.get(blocks, block + i), F.lit("")) for i in (0, 1)])
    return F.substr(near, start - block * BLOCK + 1, size)


def left_word(blocks: Column, start: Column) -> Column:
    """The last word before a span, in lower case without punctuation; empty at the start of a text."""
    size = F.least(start, F.lit(CONTEXT_CHARACTERS))
    return F.lower(F.regexp_extract(excerpt(blocks, start - size, size), r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1))


def right_word(blocks: Column, end: Column) -> Column:
    """The first word after a span, in lower case without punctuation; empty at the end of a text."""
    return F.lower(F.regexp_extract(excerpt(blocks, end, F.lit(CONTEXT_CHARACTERS)),
                                    r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)", 1))


def described(blocks: Column, spans: Column, order: int) -> Column:
    """Spans with the place of their kind and their patterns: the word before and the word after.

    Patterns say nothing of a value's format, so that trust passes from one format to another.
    """
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"),
        F.xxhash64(s["value"]).alias("instance"),
        F.filter(F.array(F.concat(left_word(blocks, s["start"]), F.lit(" _")),
                         F.concat(F.lit("_ "), right_word(blocks, s["end"]))),
                 lambda p: F.length(p) > 2).alias("patterns")))


def entities(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Per document the spans of all fixed patterns (``seeds``) and other identifiers (``unseen``)."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("blocks", in_blocks(F.col("text")))
    text, none = F.col("text"), F.array().cast("array<struct<start:int,end:int,value:string>>")
    numeric = text.rlike("[0-9][^0-9]?[0-9]")

    def of_kind(kind: Kind, order: int) -> Column:
        searched = text.contains(kind.hint) if kind.hint else numeric
        found = F.when(searched, matches(text, kind.pattern)).otherwise(none)
        return described(F.col("blocks"), F.filter(found, lambda s: valid(kind.name, s["value"])), order).alias(kind.name)

    columns = [of_kind(kind, order) for order, kind in enumerate(KINDS)]
    long = F.filter(F.when(text.rlike(IDENTIFIER), matches(text, IDENTIFIER)).otherwise(none),
                    lambda s: F.length(digits(s["value"])) >= LEAST_DIGITS)
    loose = described(F.col("blocks"), long, len(KINDS))
    found = docs.select("doc_id", *columns, loose.alias("loose"))
    seeds = F.array_sort(F.concat(*[k.name for k in KINDS]))
    return (found.select("doc_id", seeds.alias("seeds"), "loose")
                 .select("doc_id", "seeds", apart_from(F.col("seeds"), F.col("loose")).alias("unseen")))


def trusted_patterns(found: DataFrame, rounds: int, least_confidence: float, least_instances: int) -> DataFrame:
    """Patterns that mostly stand beside personal data, scored on the graph of patterns and instances.

    Seeds have confidence 1. In each round a pattern's confidence is the mean
    over its distinct instances, counting one more that is none, and that of
    an unseen instance is its best pattern's. Patterns with fewer than
    ``least_instances`` instances are not trusted, however pure they are.
    """
    graph = materialize(
        found.select(F.explode(F.concat("seeds", "unseen")).alias("s"))
             .select("s.instance", "s.kind", F.explode("s.patterns").alias("pattern"))
             .groupBy("pattern", "instance").agg(F.max(F.col("kind") < len(KINDS)).alias("seed")),
        "pattern-graph")
    edges = graph.withColumn("confidence", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = materialize(
            edges.groupBy("pattern").agg((F.sum("confidence") / (F.count(F.lit(1)) + 1)).alias("trust"),
                                         F.count(F.lit(1)).alias("instances"))
                 .where(F.col("instances") >= least_instances), "pattern-trust")
        if turn + 1 < rounds:
            best = materialize(graph.where("NOT seed").join(patterns, "pattern").groupBy("instance")
                                    .agg(F.max("trust").alias("confidence")), "instance-trust")
            edges = (graph.join(best, "instance", "left")
                          .select("pattern", "instance", F.when(F.col("seed"), 1.0)
                                  .otherwise(F.coalesce("confidence", F.lit(0.0))).alias("confidence")))
    return patterns.where(F.col("trust") >= least_confidence).select("pattern")


def written(spans: Column) -> Column:
    """Spans as text: kind, start and end, in order."""
    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit(CONTEXT))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        SPAN_FIELD, F.get(names, s["kind"]), s["start"], s["end"])), SPAN_LIST)


def find_personal_data(docs: DataFrame, rounds: int = 3, least_confidence: float = 0.8,
                       least_instances: int = 5, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data in each whole text, as spans ``kind:start:end`` in code points.

    E-mail and IP addresses, card and phone numbers are found by fixed
    patterns. They teach the contexts of personal data over the whole corpus,
    and other long numbers in a trusted context are added as ``context``.

    Returns ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` (of
    the fixed patterns) and ``spans`` (all). A NULL text has none. Every input
    row gives one output row; ids must be unique and not NULL to take part in
    the discovery of unseen identifiers.
    """
    found = materialize(entities(docs, text_col, id_col), "personal-data")
    trusted = materialize(trusted_patterns(found, rounds, least_confidence, least_instances), "trusted-patterns")
    added = (found.where(F.size("unseen") > 0).select("doc_id", F.explode("unseen").alias("s"))
                  .select("doc_id", "s", F.explode("s.patterns").alias("pattern")).join(trusted, "pattern")
                  .groupBy("doc_id").agg(F.collect_set("s").alias("added")))

    def count(kind: Kind, order: int) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == order)).cast("long").alias(f"n_{kind.name}")

    counts = [count(kind, order) for order, kind in enumerate(KINDS)]
    every = F.array_sort(F.when(F.col("added").isNull(), F.col("seeds")).otherwise(F.concat("seeds", "added")))
    return (found.join(added, "doc_id", "left")
                 .select(F.col("doc_id").alias(id_col), *counts, written(F.col("seeds")).alias("base_spans"),
                         written(every).alias("spans")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the fixed patterns' spans, and all spans."""
    return find_personal_data(docs).select(
        "doc_id", *[f"n_{k.name}" for k in KINDS],
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
