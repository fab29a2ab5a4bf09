"""Near-duplicate documents by a chosen-path similarity join over word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketlake.llm.columns import in_batches
from marketlake.llm.hashing import WordHasher, scramble, text_groups
from marketlake.operators.graph import connected_components
from marketlake.session import materialize

#: Minwise values kept of each set of shingles.
COORDINATES = 128
MULTIPLIERS = np.random.default_rng(8).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: How far the share of equal minwise values may fall below a similarity: four standard errors at 0.8.
MARGIN = 0.14

SET_SCHEMA = "doc_id long, n_shingles long, digest binary, minwise binary, sketch binary"
NODE_SCHEMA = "node long, doc_id long, n_shingles long"
PAIR_SCHEMA = "a long, b long, agreement double"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashed runs of ``size`` words; the whole sequence is one run if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = scramble(runs + words[i:i + len(runs)])
    return np.unique(runs)


def shingle_sets(texts: pd.Series, size: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    for group in text_groups((t or "").encode().lower() for t in texts):
        words, begins = hasher.hash(group)
        for start, end in zip(begins, begins[1:]):
            yield shingles(words[start:end], size)


def minwise(values: np.ndarray) -> np.ndarray:
    """For each multiplier, which element of the set comes first in the order it induces."""
    first = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 1 << 14):
        part = values[start:start + (1 << 14)]
        np.minimum(first, (part[None, :] * MULTIPLIERS[:, None]).min(axis=1), out=first)
    return (scramble(first) >> np.uint64(32)).astype("<u4")


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: how many distinct shingles it has, a digest of the set, and its minwise values.

    The sketch holds a byte of each minwise value, enough to estimate similarities.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in frames:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), minwise(s).tobytes())
                    for s in shingle_sets(frame["text"], size, hasher)]
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "minwise"])
            out["sketch"] = [values[::4] for values in out["minwise"]]
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(describe, SET_SCHEMA)


def branch(nodes: np.ndarray, values: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of tree nodes, and the row of ``nodes`` that each comes from.

    A node picks its coordinates from its own name, so all documents there
    split by the same minwise values. It picks one, and a second often enough
    that a pair of the given similarity is expected to stay together in one
    child on average, at every depth.
    """
    rows = np.arange(len(nodes))
    again = rows[scramble(nodes ^ np.uint64(5)) % np.uint64(1000) < 1000 * (1 / similarity - 1)]
    children = []
    for turn, chosen in ((1, rows), (2, again)):
        pick = scramble(nodes[chosen] + np.uint64(turn))
        value = values[chosen, (pick % np.uint64(COORDINATES)).astype(np.int64)].astype(np.uint64)
        children.append(scramble(pick ^ scramble(value + np.uint64(turn))))
    return np.concatenate(children), np.concatenate([rows, again])


def trees_needed(levels: int, similarity: float, miss: float) -> int:
    """How many trees let a pair of the given similarity meet after ``levels``, but for a chance of ``miss``.

    All trees share the minwise values, so the chance is taken over how many of them are equal.
    """
    equal = np.arange(COORDINATES + 1)
    chance = np.array([math.comb(COORDINATES, k) * similarity ** k * (1 - similarity) ** (COORDINATES - k)
                       for k in equal.tolist()])
    apart = np.zeros(COORDINATES + 1)
    for _ in range(levels):
        together = equal / COORDINATES * (1 - apart)
        apart = (1 - together) * (1 - (1 / similarity - 1) * together)
    trees = 1
    while chance @ apart ** trees > miss:
        trees += 1
    return trees


def descend(members: DataFrame, levels: int, trees: int, similarity: float) -> DataFrame:
    """The nodes that members reach in ``trees`` trees after branching ``levels`` times."""

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_batches(frames, 1000):
            values = np.frombuffer(b"".join(frame["minwise"]), dtype="<u4").reshape(-1, COORDINATES)
            owner = np.repeat(np.arange(len(frame)), trees)
            nodes = scramble(np.tile(np.arange(1, trees + 1, dtype=np.uint64), len(frame)))
            for _ in range(levels):
                nodes, rows = branch(nodes, values[owner], similarity)
                owner = owner[rows]
            yield pd.DataFrame({"node": nodes.view(np.int64), "doc_id": frame["doc_id"].to_numpy()[owner],
                                "n_shingles": frame["n_shingles"].to_numpy()[owner]})

    return members.mapInPandas(walk, NODE_SCHEMA)


def whole_units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``unit``, cut anew so that no unit is in two of them."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        units = frame["unit"].to_numpy()
        if held and units[0] != held[-1]["unit"].iat[-1]:
            yield pd.concat(held)
            held = []
        cut = int(np.argmax(units == units[-1]))
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]])
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held)


def possible_partners(frame: pd.DataFrame, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of one unit and in different components that may be similar by their sketches, and how much they agree."""
    unit, size, component = (frame[c].to_numpy() for c in ("unit", "n_shingles", "component"))
    sketches = np.frombuffer(b"".join(frame["sketch"]), dtype=np.uint8).reshape(-1, COORDINATES)
    rows, step = np.arange(len(frame)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(frame)]
        rows = rows[unit[rows] == unit[rows + step]]
        left = rows[component[rows] != component[rows + step]]
        left = left[np.minimum(size[left], size[left + step])
                    >= similarity * np.maximum(size[left], size[left + step]) - 1e-6]
        like = (sketches[left] == sketches[left + step]).mean(axis=1)
        may = like >= similarity - MARGIN
        yield left[may], left[may] + step, like[may]


def by_unit(units: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of one or more whole units at a time."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(compare, whole_units(frames))

    return units.repartition("unit").sortWithinPartitions("unit", "doc_id").mapInPandas(run, schema)


def likeliest_partners(units: DataFrame, similarity: float) -> DataFrame:
    """Each member's likeliest partner among those with a smaller id and among those with a larger one."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        best, partner = np.zeros((2, len(frame))), np.zeros((2, len(frame)), dtype=np.int64)
        for left, right, like in possible_partners(frame, similarity):
            for side, own, other in ((0, right, left), (1, left, right)):
                better = like > best[side, own]
                best[side, own[better]], partner[side, own[better]] = like[better], ids[other[better]]
        some = best > 0
        return pd.DataFrame({"a": np.concatenate([partner[0][some[0]], ids[some[1]]]),
                             "b": np.concatenate([ids[some[0]], partner[1][some[1]]]), "agreement": best[some]})

    return by_unit(units.select("unit", "doc_id", "n_shingles", "component", "sketch"), compare, PAIR_SCHEMA)


def with_partners(units: DataFrame, similarity: float) -> DataFrame:
    """The members of units that may be similar to one of another component there.

    The same members often meet in several trees. What is left of a unit is
    therefore named for them, so that they are compared once.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        some = np.zeros(len(frame), dtype=bool)
        for left, right, _ in possible_partners(frame, similarity):
            some[left] = some[right] = True
        left = frame.loc[some, ["unit", "doc_id", "n_shingles", "component"]]
        if len(left):
            starts = np.flatnonzero(np.diff(left["unit"], prepend=~left["unit"].iat[0]))
            name = np.add.reduceat(scramble(left["doc_id"].to_numpy().view(np.uint64)), starts)
            left["unit"] = np.repeat(name.view(np.int64), np.diff(starts, append=len(left)))
        return left

    return by_unit(units.select("unit", "doc_id", "n_shingles", "component", "sketch"), compare,
                   "unit long, doc_id long, n_shingles long, component long").distinct()


def packed_set(values: np.ndarray) -> bytes:
    """A set of shingles; half of each hash is enough to tell those of all but very long texts apart."""
    return (values if len(values) > 1 << 14 else np.unique(values.astype(np.uint32))).tobytes()


def unpacked_set(data: bytes, n_shingles: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint64 if n_shingles > 1 << 14 else np.uint32)


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two full sets of shingles are similar enough."""
    if a.dtype != b.dtype:
        a, b = np.unique(a.astype(np.uint32)), np.unique(b.astype(np.uint32))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 100 * similarity * (len(a) + len(b) - common)


def joining_links(units: DataFrame, similarity: float) -> DataFrame:
    """Links between similar members that join two components, confirmed on the full sets.

    Members bring their sets to the unit. Once a link has joined two
    components, no further pair of theirs is compared, so a unit returns fewer
    links than it has members, however many of them are similar.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        sets = [unpacked_set(data, n) for data, n in zip(frame["shingles"], frame["n_shingles"])]
        parent = {(u, c): (u, c) for u, c in zip(frame["unit"], frame["component"])}
        members = list(zip(frame["unit"], frame["component"]))

        def root(key: tuple) -> tuple:
            while parent[key] != key:
                parent[key] = key = parent[parent[key]]
            return key

        pairs = [np.stack(found) for found in possible_partners(frame, similarity)]
        left, right, like = np.concatenate(pairs, axis=1) if pairs else np.zeros((3, 0))
        found = []
        # Likely pairs come first, so that most others are connected by the time they would be compared.
        for i in np.argsort(-like, kind="stable"):
            a, b = int(left[i]), int(right[i])
            one, other = root(members[a]), root(members[b])
            if one != other and alike(sets[a], sets[b], similarity):
                parent[one] = other
                found.append((ids[a], ids[b]))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return by_unit(units, compare, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets of shingles are similar enough."""

    @F.pandas_udf(BooleanType())
    def similar(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([alike(unpacked_set(*one), unpacked_set(*other), similarity)
                          for one, other in zip(zip(a, n_a), zip(b, n_b))], dtype=bool)

    return (pairs.join(sets.toDF("a", "n_a", "set_a"), "a").join(sets.toDF("b", "n_b", "set_b"), "b")
                 .where(similar("set_a", "n_a", "set_b", "n_b")).select("a", "b"))


def expanded(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full sets of shingles of the wanted documents."""

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in frames:
            found = [(len(s), packed_set(s)) for s in shingle_sets(frame["text"], size, hasher)]
            out = pd.DataFrame(found, columns=["n_shingles", "shingles"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return (docs.join(wanted, "doc_id").select("doc_id", "text")
                .mapInPandas(expand, "doc_id long, n_shingles long, shingles binary"))


def across_components(members: DataFrame, small: int) -> tuple[DataFrame, DataFrame]:
    """Units in which members of different components meet, and the members of nodes too mixed for that.

    All members of a node outside its largest component meet each other and
    every member of that component, which is dealt over as many units as it
    needs. Where more than ``small`` are outside, the node is too mixed.
    """
    counts = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (counts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
                   .where(F.col("size") > F.col("main.n")))
    members = materialize(members.join(mixed, "node"), "path-mixed")
    crowded = F.col("size") - F.col("main.n") > small
    blocks = F.ceil(F.col("main.n") / small).cast("int")
    block = F.when(F.col("component") == F.col("main.component"),
                   F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))).otherwise(F.sequence(F.lit(0), blocks - 1))
    units = (members.where(~crowded).withColumn("block", F.explode(block))
                    .withColumn("unit", F.xxhash64("node", "block")))
    return units, members.where(crowded).select("doc_id").distinct()


def linked_sets(docs: DataFrame, classes: DataFrame, size: int, similarity: float, miss: float, depth: int,
                small: int) -> DataFrame:
    """Components (node, component) of the sets that are linked by their similarity.

    Sets meet in the nodes of trees. First each is linked to its likeliest
    partner, which joins most of a group of near copies at the cost of one
    link per member. Then all pairs that meet and are not connected by then
    are compared where they meet, so a link at the edge of a group counts like any other.
    Members of nodes where too many components meet start again in deeper
    trees, and in as many more as that depth needs.
    """
    sketches, members = classes.select("doc_id", "sketch"), classes
    sets = links = None
    while True:
        nodes = materialize(descend(members, depth, trees_needed(depth, similarity, miss), similarity), "path-nodes")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n_members")).where("n_members > 1")
        shared = materialize(nodes.join(sizes, "node"), "path-shared")
        block = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("n_members") / small))
        near = materialize(likeliest_partners(shared.withColumn("unit", F.xxhash64("node", block))
                                                    .withColumn("component", F.col("doc_id")).join(sketches, "doc_id"),
                                              similarity), "near-pairs")
        # A set without a possible partner in a node compared as a whole has none there.
        wanted = materialize(near.select(F.explode(F.array("a", "b")).alias("doc_id"))
                                 .union(shared.where(F.col("n_members") > small).select("doc_id")).distinct(),
                             "near-wanted")
        if sets is None:
            sets = materialize(expanded(docs, wanted, size), "near-sets")
        nearest = near.groupBy("b").agg(F.max_by("a", F.struct("agreement", -F.col("a"))).alias("a"))
        found = confirmed(nearest.select("a", "b"), sets, similarity)
        links = materialize(found if links is None else links.unionByName(found), "near-links")
        component = connected_components(links, "a", "b").toDF("doc_id", "component")
        units, crowded = across_components(
            shared.join(wanted, "doc_id").join(component, "doc_id", "left")
                  .select("node", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), small)
        meeting = with_partners(units.join(sketches, "doc_id"), similarity)
        others = joining_links(meeting.join(sketches, "doc_id").join(sets.select("doc_id", "shingles"), "doc_id"),
                               similarity)
        links = materialize(links.unionByName(others), "near-links")
        crowded = materialize(crowded, "near-crowded")
        if crowded.isEmpty():
            return connected_components(links, "a", "b")
        members, depth = classes.join(crowded, "doc_id"), depth + 3


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, miss: float = 5e-5,
                    depth: int = 4, small: int = 1000, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word shingles.

    Words are runs of characters other than ASCII blanks, with A-Z in lower
    case; a text shorter than a shingle is one shingle. Documents with equal
    sets are reduced to one before the join, which branches them by minwise
    values in independent trees, and every link is confirmed on the full sets.
    A pair right at the threshold meets in no tree with a probability of at
    most ``miss``, at any depth that crowded nodes require.

    Returns one row per document: the number of distinct shingles, the
    smallest document id of its component, and ``kept`` for the document with
    that id. A document without words is linked with none. Ids must be unique
    and not NULL.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = materialize(describe_sets(docs, shingle_words), "near-described")
    filled = described.where("n_shingles > 0")
    same = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "near-classes")
    classes = materialize(filled.join(same.select("doc_id"), "doc_id"), "near-classes")
    linked = linked_sets(docs, classes, shingle_words, similarity, miss, depth, small)
    component = materialize(same.join(linked.toDF("doc_id", "component"), "doc_id", "left")
                                .select("digest", F.coalesce("component", "doc_id").alias("component")),
                            "near-components")
    return (described.join(component, "digest", "left")
                     .select(F.col("doc_id").alias(id_col), "n_shingles",
                             F.coalesce("component", "doc_id").alias("component_id"))
                     .withColumn("kept", F.col(id_col) == F.col("component_id")))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Near duplicates by pairs of words, which also links texts of a few words."""
    return near_duplicates(docs, shingle_words=2)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component of near duplicates, with the columns of ``docs`` unchanged."""
    drop = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(drop, "doc_id", "left_anti")
