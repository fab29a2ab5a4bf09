"""Exact byte-pair encoding in linear time, and decoding, for vocabularies with word ends."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.packing import byte_characters

WORD_END, END = "</w>", "\u0100"
#: Blanks as the vocabulary's normaliser sees them; it drops them all.
BLANK = r"\t\n\v\f\r\x20\x85\xA0  -     　"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{BLANK}\p{{L}}\p{{N}}]+")
#: Characters that str.split() takes for blanks, but the normaliser does not.
NOT_BLANK = regex.compile(r"[\x1c-\x1f]")


class PairEncoder:
    """Encodes words by longest token matches that are checked pair by pair.

    Merging pairs in order of rank gives the only split of a word in which
    every two neighbouring tokens are compatible: merging their joined text
    yields these two tokens again. So the encoder takes the longest token at
    each place that is compatible with the one before, and steps back where
    none is; a place once left is never entered again. An Aho-Corasick automaton
    finds the tokens, at first only those from one longest match to the next.
    """

    def __init__(self, tokenizer_json: str, most_runs: int = 150_000, most_pairs: int = 250_000, longest_run: int = 40):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        #: Of a merged token: its rank and the two tokens that it is made of.
        self.made_of = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b])
                        for rank, (a, b) in enumerate(merges)}
        self.rank = {(a, b): rank for rank, a, b in self.made_of.values()}
        characters, texts = byte_characters(), {}
        for token, number in vocabulary.items():
            if token not in self.special:
                ends = token.endswith(WORD_END) and token != WORD_END
                plain = token.removesuffix(WORD_END) if ends else token
                # A word is its bytes as Latin-1 characters and a final one from outside Latin-1.
                text = "".join(chr(characters[c]) for c in plain) + END * ends
                texts[text] = number
        self.automaton = ahocorasick.Automaton()
        #: Of each token: its length, and the longest other token that it begins with.
        size = max(vocabulary.values()) + 1
        self.length, self.shorter = [0] * size, [None] * size
        for text, number in texts.items():
            self.automaton.add_word(text, number)
            self.length[number] = len(text)
            self.shorter[number] = next((texts[text[:n]] for n in range(len(text) - 1, 0, -1)
                                         if text[:n] in texts), None)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        #: Runs met lately, and those met before them, which are looked up here when they come again.
        self.runs: dict[str, list[int]] = {}
        self.earlier: dict[str, list[int]] = {}
        # What is remembered takes 80 MB at most.
        self.most_runs, self.most_pairs, self.longest_run = most_runs, most_pairs, longest_run

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge would have crossed the border between two tokens."""
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, a_gone, b_gone = left, right, len(self.rank), len(self.rank)
        crossed = False
        while not crossed:
            # At this point of the merging a and b stood side by side, until rank a_gone or b_gone.
            rank = self.rank.get((a, b))
            crossed = rank is not None and rank < a_gone and rank <= b_gone
            a_made, b_made = self.made_of.get(a), self.made_of.get(b)
            if a_made is None and b_made is None:
                break
            if b_made is None or (a_made is not None and a_made[0] > b_made[0]):
                a_gone, a = a_made[0], a_made[2]
            else:
                b_gone, b = b_made[0], b_made[1]
        if len(self.pairs) >= self.most_pairs:
            self.pairs.clear()
        self.pairs[left, right] = not crossed
        return not crossed

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1") + END
        # A split found with some of the matches is the only one; all are needed where these don't give it. In a long
        # word, looking for more of them at many places would take longer than finding all at once.
        tokens = self.split(text, self.automaton.iter_long) if len(text) <= 64 else []
        return tokens or self.split(text, self.automaton.iter)

    def split(self, text: str, matches: Callable[..., Iterator[tuple[int, int]]]) -> list[int]:
        """The tokens of a word, or none if the given matches don't lead to them."""
        size, length, shorter, pairs = len(text), self.length, self.shorter, self.pairs
        longest: list[int | None] = [None] * (size + 1)
        for end, token in matches(text):
            longest[end + 1 - length[token]] = token  # later matches from one place are longer
        tokens: list[int] = []
        place, before, token, dead = 0, None, longest[0], set()
        while place < size:
            while token is not None:
                if not dead or place + length[token] not in dead:
                    if before is None:
                        break
                    fits = pairs.get((before, token))
                    if fits or fits is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                place += length[token]
                before, token = token, longest[place]
                if token is None and place < size:
                    for end, token in matches(text, place):
                        longest[end + 1 - length[token]] = token
                    token = longest[place]
            elif tokens:
                dead.add(place)
                token = tokens.pop()
                place -= length[token]
                before, token = tokens[-1] if tokens else None, shorter[token]
            else:
                break
        return tokens

    def encode_run(self, run: str) -> list[int]:
        """Token ids of characters without blanks, remembered for the next time unless they are many."""
        tokens = self.earlier.get(run)
        if tokens is None:
            tokens = []
            for word in PIECES.findall(run):
                known = self.runs.get(word)
                tokens += self.encode_word(word) if known is None else known
        if len(run) <= self.longest_run:
            if 2 * len(self.runs) >= self.most_runs:
                self.earlier, self.runs = self.runs, {}
            self.runs[run] = tokens
        return tokens

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; special tokens written out in it keep their own ids."""
        out: list[int] = []
        parts = self.split_special.split(text) if "<|" in text else [text]
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.special[part])
                continue
            # A capital sigma is one letter wherever it stands, unlike in str.lower.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for run in PIECES.findall(plain) if NOT_BLANK.search(plain) else plain.split():
                tokens = self.runs.get(run)
                out += self.encode_run(run) if tokens is None else tokens
        return out


class OffsetDecoder:
    """Joins the written forms of tokens, which lie in one buffer behind a table of offsets."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        forms = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            forms[number] = token.encode() + b" "
        self.buffer = np.frombuffer(b"".join(forms), dtype=np.uint8)
        self.offsets = np.array([0, *accumulate(map(len, forms))])

    def decode(self, tokens: np.ndarray) -> str:
        """Written forms set apart by one blank."""
        if not len(tokens):
            return ""
        sizes = self.offsets[tokens + 1] - self.offsets[tokens]
        ends = sizes.cumsum()
        source = np.arange(ends[-1]) + np.repeat(self.offsets[tokens] - ends + sizes, sizes)
        return self.buffer[source[:-1]].tobytes().decode()


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Token ids (``token_ids``) of each whole text, equal to merging pairs by rank.

    A NULL text is an empty one, without tokens. Every input row gives one row.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PairEncoder(spec.value)
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                ids = [np.array(encoder.encode(t or ""), dtype=np.int32) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "token_ids": pd.Series(ids, dtype=object)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")
                .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, tokenizer_path: str, tokens_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the written forms of ``tokens_col`` set apart by blanks."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = OffsetDecoder(spec.value)
        for batch in batches:
            yield pd.Series([decoder.decode(np.asarray(t, dtype=np.int64)) for t in batch], dtype=object)

    return encoded.withColumn("decoded", run(F.col(tokens_col)))


def tokenized_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts with digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (decode(encode(docs, path), path)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
