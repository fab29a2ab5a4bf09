"""A trie over conversations that branch off each other, built from fingerprints of their beginnings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ordering import running_total
from marketlake.session import checkpoint_dir, materialize

#: Fingerprints are polynomials in BASE modulo a Mersenne prime, so those of two parts give that of the whole.
PRIME, BASE, SIZE = (1 << 127) - 1, 0x6A09E667F3BCC908B2FB1366EA957D3E, 16
EMPTY = bytes(SIZE)

#: Ends of a node are listed in pieces of conversations whose ids share all but the last so many values.
PIECE = 4096

PREFIX_SCHEMA = "conv_id long, place long, print binary, before binary, n_bytes long, digest binary"


def number(fingerprint: bytes) -> int:
    return int.from_bytes(fingerprint, "big")


def joined(first: int, second: int, length: int) -> int:
    """The fingerprint of a sequence that goes on with ``length`` more turns."""
    return (first * pow(BASE, length, PRIME) + second) % PRIME


def own_prefixes(turns: DataFrame) -> DataFrame:
    """The fingerprint of every beginning of every stored conversation, at the turn it ends with.

    Turns are dealt out by their place in the order of conversations, so a long
    conversation spans several partitions. Each partition reports the part of
    its last conversation that it holds, and continues from those before it.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"), 256))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    ranged = (turns.where("conv_id IS NOT NULL")
                   .select("conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
                   .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
                   .sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint(eager=True))

    def last_part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = first = last = None
        for frame in frames:
            for part, conv, digest in zip(frame["part"], frame["conv_id"], frame["digest"]):
                if conv != last:
                    first, last, place, value = conv if last is None else first, conv, 0, 0
                place, value = place + 1, joined(value, number(digest[:SIZE]), 1)
        if part is not None:
            yield pd.DataFrame([(part, last, place, value.to_bytes(SIZE, "big"), first == last)],
                               columns=["part", "conv_id", "place", "print", "alone"])

    parts = ranged.mapInPandas(last_part, "part int, conv_id long, place long, print binary, alone boolean").collect()
    reached, last = {}, (None, 0, 0)
    for row in sorted(parts, key=lambda r: r["part"]):
        reached[row["part"]] = last
        place, value = row["place"], number(row["print"])
        if row["alone"] and row["conv_id"] == last[0]:
            place, value = last[1] + place, joined(last[2], value, place)
        last = row["conv_id"], place, value

    def number_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for frame in frames:
            rows = []
            for part, conv, size, digest in zip(frame["part"], frame["conv_id"], frame["n_bytes"], frame["digest"]):
                last, place, value = state or reached[part]
                if conv != last:
                    place = value = 0
                after = joined(value, number(digest[:SIZE]), 1)
                state = conv, place + 1, after
                rows.append((conv, place + 1, after.to_bytes(SIZE, "big"), value.to_bytes(SIZE, "big"), size, digest))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PREFIX_SCHEMA.split(", ")])

    return materialize(ranged.mapInPandas(number_turns, PREFIX_SCHEMA), "trie-prefixes")


def rebuilt_prefixes(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Every beginning of every rebuilt conversation, without putting its turns together.

    Up to the branching point these are beginnings of the other conversation.
    Behind it, the own conversation's fingerprints have their first part
    exchanged: fingerprints are products, so the common rest stays as it is.
    """
    own = own_prefixes(turns)
    branches = materialize(own.select("conv_id").distinct().join(branches, "conv_id", "left")
                              .select("conv_id", "base_id", F.coalesce("head_turns", F.lit(0)).alias("head")),
                           "trie-branches")
    heads = materialize(branches.join(own.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head")
                                .select("conv_id", F.col("place").alias("depth"), "print", "before", "n_bytes", "digest"),
                        "trie-heads")
    taken = heads.groupBy("conv_id").agg(F.max("depth").alias("taken"), F.max_by("print", "depth").alias("new"))
    left = own.join(branches, "conv_id").where("place = head").select("conv_id", F.col("print").alias("old"))
    seams = materialize(branches.join(taken, "conv_id", "left").join(left, "conv_id", "left")
                                .select("conv_id", "head", F.coalesce("taken", F.lit(0)).alias("taken"),
                                        *(F.coalesce(c, F.lit(EMPTY)).alias(c) for c in ("old", "new"))), "trie-seams")

    names = heads.columns

    def exchange(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for column, back in (("print", 0), ("before", 1)):
                frame[column] = [((number(p) + joined(number(new) - number(old), 0, n - back)) % PRIME).to_bytes(SIZE, "big")
                                 for p, old, new, n in zip(frame[column], frame["old"], frame["new"], frame["behind"])]
            yield frame[names]

    rest = (own.join(seams, "conv_id").where("place > head").withColumn("behind", F.col("place") - F.col("head"))
               .withColumn("depth", F.col("taken") + F.col("behind")).mapInPandas(exchange, heads.schema))
    roots = branches.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("print"),
                            F.lit(EMPTY).alias("before"), F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("digest"))
    return materialize(heads.unionByName(rest).unionByName(roots), "trie-rows")


def listed_ends(rows: DataFrame) -> DataFrame:
    """Per node, a digest of the ids of the conversations that end there, ascending and separated by commas.

    Ids are joined in bounded pieces first, which are then digested in order.
    """
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "print")).alias("end"))
    pieces = (ends.groupBy("end.depth", "end.print", F.floor(F.col("conv_id") / PIECE).alias("piece"))
                  .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            done = []
            for depth, fingerprint, ids in zip(frame["depth"], frame["print"], frame["ids"]):
                if (depth, fingerprint) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, fingerprint), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "print", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["depth", "print", "ends_sha256"])

    return (pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "piece")
                  .select("depth", "print", "ids").mapInPandas(digest, "depth long, print binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The trie of conversations that begin with turns of another one, with what storing it saves.

    ``turns`` holds conversations (``conv_id``, ``turn``, ``role``, ``text``),
    read by turn. ``branches`` may name, per conversation, another one
    (``base_id``) and a number of turns (``head_turns``) that it takes from
    there in place of as many of its own. A node stands for a distinct sequence
    of first turns; members begin with it.

    One row per node: ``conv_id``, its smallest member; ``depth``, its turns (0:
    the root); ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves`` below it or itself; ``saved_tokens``, the text bytes not
    stored again, over its subtree; ``ends_sha256``, a digest of the members
    with no further turn.

    NULL turns come first; equal turn numbers follow a digest of their content.
    NULL roles and texts are empty ones. Rows without ``conv_id`` belong to no
    conversation. A base that is missing gives no turns. Extra columns are not
    read; an empty table gives no node.
    """
    rows = rebuilt_prefixes(turns, branches)
    differ = (F.min("digest") != F.max("digest")) | (F.min("before") != F.max("before"))
    nodes = materialize(
        rows.groupBy("depth", "print")
            .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
                 F.min("before").alias("before"),
                 F.when(differ, F.raise_error(F.lit("two conversations share a fingerprint"))).alias("checked")),
        "trie-nodes").drop("checked")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print"))
                     .agg(F.count(F.lit(1)).alias("n_children")))
    # Each node belongs to its smallest member. Of one conversation these nodes are its last ones, up to at most one leaf.
    nodes = materialize(running_total(
        nodes.join(children, ["depth", "print"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")),
        [F.col("conv_id"), F.col("depth")], {"saved": "running"}), "trie-nodes")
    chains = materialize(nodes.groupBy("conv_id").agg(
        F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("saved").alias("all_saved"),
        F.min(F.col("running") - F.col("saved")).alias("earlier")), "trie-chains")
    below = (rows.join(chains, "conv_id").groupBy("depth", "print")
                 .agg(F.sum("leaves").alias("n_leaves"), F.sum("all_saved").alias("below")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "before"], "left").join(below, ["depth", "print"])
                 .join(chains.select("conv_id", "earlier"), "conv_id")
                 .join(listed_ends(rows), ["depth", "print"], "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         (F.col("below") - (F.col("running") - F.col("saved") - F.col("earlier"))).alias("saved_tokens"),
                         F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
