"""Finding credentials by fixed patterns and by learned formats."""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import SPAN_FIELD, SPAN_LIST, per_document, unused_name
from marketlake.session import materialize

#: Kinds of spans in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "format")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: What may be a credential of a learned format: long runs that hold a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

SCHEMA = "n_assign long, n_access long, n_hex long, base_spans string, spans string"

#: Mean log-likelihood per symbol below which a value has no learned format at all.
LEAST_LIKELY = -2.0

#: Ends a string in the automata.
END = "$"


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, kind's place in KINDS, end) of the fixed patterns."""
    found, lower = [], text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def symbols(value: str) -> str:
    """Characters reduced to classes: digits, letters a-f, other lower-case and upper-case letters."""
    return re.sub("[A-Z]", "U", re.sub("[g-z]", "l", re.sub("[a-f]", "h", re.sub("[0-9]", "0", value))))


class FormatAutomaton:
    """A probabilistic automaton learned from example strings by merging states.

    The examples form a prefix tree whose states count how often each symbol
    follows and how often a string ends there. Two states are merged when the
    frequencies of every following symbol agree within the Hoeffding bound at
    ``alpha``, and so do those of the states they lead to; the tree thereby
    shrinks to loops and shared tails that also accept strings not seen.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        self.moves: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example:
                self.counts[state][symbol] += 1
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = len(self.moves)
                    self.moves.append({})
                    self.counts.append(defaultdict(int))
                state = self.moves[state][symbol]
            self.counts[state][END] += 1
        self.merge_states()

    def alike(self, a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            na, nb = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not na or not nb:
                continue
            limit = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / na - self.counts[b].get(symbol, 0) / nb) > limit:
                    return False
            pending += [(self.moves[a][s], self.moves[b][s])
                        for s in self.moves[a].keys() & self.moves[b].keys()]
        return True

    def fold(self, kept: int, gone: int) -> None:
        """Add the tree below ``gone`` to ``kept``."""
        pending = [(kept, gone)]
        while pending:
            kept, gone = pending.pop()
            for symbol, n in self.counts[gone].items():
                self.counts[kept][symbol] += n
            for symbol, target in self.moves[gone].items():
                if symbol in self.moves[kept]:
                    pending.append((self.moves[kept][symbol], target))
                else:
                    self.moves[kept][symbol] = target

    def merge_states(self) -> None:
        """Merge every state, shallow ones first, with a settled state that it agrees with."""
        settled, reached = [0], deque([0])
        while reached:
            parent = reached.popleft()
            for symbol in list(self.moves[parent]):
                state = self.moves[parent][symbol]
                if state in settled:
                    continue
                match = next((s for s in settled if self.alike(s, state)), None)
                if match is None:
                    settled.append(state)
                    reached.append(state)
                else:
                    self.moves[parent][symbol] = match
                    self.fold(match, state)
                    reached.append(match)

    def score(self, value: str) -> float:
        """Mean log-likelihood per symbol; unseen symbols cost as much as one in a thousand."""
        state, total = 0, 0.0
        for symbol in value + END:
            counts = self.counts[state] if state is not None else {}
            seen = counts.get(symbol, 0)
            total += math.log(max(seen / sum(counts.values()), 1e-3) if seen else 1e-3)
            state = self.moves[state].get(symbol) if state is not None else None
        return total / (len(value) + 1)


class FormatModel:
    """Automata of credential kinds against one of ordinary long words."""

    def __init__(self, examples: dict[str, list[str]], ordinary: list[str], margin: float):
        self.kinds = [FormatAutomaton(map(symbols, values)) for _, values in sorted(examples.items())]
        self.ordinary = FormatAutomaton(map(symbols, ordinary))
        self.margin = margin

    def is_credential(self, value: str) -> bool:
        form = symbols(value)
        likelihood = max((k.score(form) for k in self.kinds), default=-math.inf)
        return likelihood > max(LEAST_LIKELY, self.ordinary.score(form) + self.margin)


def labelled_values(docs: DataFrame, text_col: str) -> DataFrame:
    """Credentials that the fixed patterns label, and long words of the same documents as ``word``."""

    @F.pandas_udf("array<struct<kind string, value string>>")
    def values(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[dict]:
            spans = base_spans(text)
            found = [{"kind": KINDS[k], "value": ASSIGN.match(text, a, b)[2] if k == 0 else text[a:b]}
                     for a, k, b in spans]
            words = set(re.findall(r"(?<!\S)[A-Za-z]{8,}(?:-[a-z]+)?(?!\S)", text)) if found else ()
            words = heapq.nsmallest(2, words, key=lambda w: (zlib.crc32(w.encode(), len(text)), w))
            return [f for f in found if len(f["value"]) >= 12] + [{"kind": "word", "value": w} for w in words]
        return texts.map(lambda t: of(t or ""))

    return docs.select(F.explode(values(F.col(text_col))).alias("v")).select("v.*")


def learn_formats(docs: DataFrame, text_col: str = "text", examples: int = 2_000,
                  margin: float = 0.4) -> FormatModel:
    """Learn credential formats from the labelled values of all documents.

    Of each kind about ``examples`` distinct values, picked by their hash,
    reach the driver, or all when there are fewer.
    """
    values = materialize(labelled_values(docs, text_col).distinct(), "labelled-values")
    totals = {row["kind"]: row["count"] for row in values.groupBy("kind").count().collect()}
    place, picked = F.pmod(F.xxhash64("value"), F.lit(1 << 30)), F.lit(False)
    for kind, total in totals.items():
        picked = picked | ((F.col("kind") == kind) & (place < int((1 << 30) * min(1, examples / total))))
    by_kind: dict[str, list[str]] = defaultdict(list)
    for row in values.where(picked).orderBy("kind", F.xxhash64("value"), "value").collect():
        by_kind[row["kind"]].append(row["value"])
    ordinary = by_kind.pop("word", [])
    return FormatModel({k: v for k, v in by_kind.items() if len(v) >= 5}, ordinary, margin)


def spans_of(text: str, model: FormatModel) -> list[tuple[int, int, str]]:
    """Base spans and the candidates outside them that have a learned format, in order."""
    found, own = base_spans(text), []
    at, reach = 0, 0  # how many base spans begin before the candidate ends, and where the last of them ends
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            at, reach = at + 1, max(reach, found[at][2])
        if reach <= m.start() and model.is_credential(m[0]):
            own.append((m.start(), 3, m.end()))
    return sorted(found + own)


def scan_text(text: str, model: FormatModel) -> dict:
    spans = spans_of(text, model)
    written = [(k, SPAN_FIELD.join((KINDS[k], str(a), str(b)))) for a, k, b in spans]
    return {"n_assign": sum(k == 0 for k, _ in written), "n_access": sum(k == 1 for k, _ in written),
            "n_hex": sum(k == 2 for k, _ in written),
            "base_spans": SPAN_LIST.join(w for k, w in written if k < 3),
            "spans": SPAN_LIST.join(w for _, w in written)}


def find_credentials(docs: DataFrame, model: FormatModel | None = None, text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """Credentials in each whole text, as spans ``kind:start:end`` in code points.

    ``base_spans`` are those of the fixed patterns (assignments to names such
    as ``password``, access keys and long hexadecimal runs); ``spans`` adds
    those whose format is likely by the automata of ``model``, which is
    learned from ``docs`` if not given. Every input row gives one output row;
    a NULL or empty text has no spans.
    """
    model = model or learn_formats(docs, text_col)
    return per_document(docs, text_col, id_col, SCHEMA, lambda text: scan_text(text, model))


def credential_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the base spans, and all spans."""
    return find_credentials(docs).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def masked(text: Column, model: FormatModel, mask: str = "[credential]") -> Column:
    """Texts with every credential replaced by ``mask``; NULL stays NULL."""

    def clean(value: str) -> str:
        parts, at = [], 0
        for start, _, end in spans_of(value, model):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return run(text)


def without_credentials(docs: DataFrame) -> DataFrame:
    """Documents with credentials masked; ``n_chars``, if there, is corrected where a text changed."""
    clean, changed = unused_name(docs, "_clean"), ~F.col("text").eqNullSafe(F.col(unused_name(docs, "_clean")))
    out = docs.withColumn(clean, masked(F.col("text"), learn_formats(docs)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length(clean).cast(docs.schema["n_chars"].dataType))
                                         .otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col(clean)).select(*docs.columns)
