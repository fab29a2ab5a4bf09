"""Packing token sequences of documents into training windows of fixed size."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, token_bytes binary")

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in plain}
    rest = [b for b in range(256) if b not in set(plain)]
    return table | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Gives the ids of a byte-level ``tokenizer.json`` by way of tiktoken.

    In these vocabularies a token's id is also its merge rank. Special tokens
    written out in a text are encoded as such, as the file's own library does.
    The splitting pattern looks ahead from blanks, which takes stack space for
    each of them, so long runs of blanks are cut out and merged on their own.
    """

    LONG_BLANKS = regex.compile(r"\p{White_Space}{10000,}")

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = byte_characters()
        ranks = {bytes(table[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=self.special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in self.LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
            # The last blank before a word belongs to the word.
            last = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            end = run.end() if last else run.end() - 1
            ids += self.words.encode(text[done:run.start()], allowed_special="all")
            ids += self.whole.encode_ordinary(text[run.start():end])
            done = end
        return ids + self.words.encode(text[done:], allowed_special="all")


class WindowPacker:
    """Places items into windows by the sum-of-squares rule and returns finished windows.

    ``levels[h]`` counts the open windows filled up to ``h``. An item goes to
    the fill level (an empty window included) after which the sum of the
    squared counts is smallest, so that no fill level piles up and later items
    find a window they complete exactly. A window's pieces are held until it
    is full. When ``max_open`` windows are open, or the input ends, open windows
    that fit together are joined whole, and the gaps left are filled from a few
    windows that are cut up. What then remains is cut into lengths that are
    powers of two, which need no padding.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]

    def level_for(self, size: int) -> int:
        """The level to fill up with an item of ``size``; 0 opens a new window."""
        levels, fits = self.levels, np.flatnonzero(self.levels[:self.capacity - size + 1])
        if not len(fits):
            return 0
        # Taking a window from level h changes n^2 by 1 - 2n; adding one to a level, by 2n + 1.
        change = 1 - 2 * levels[fits] + np.where(fits + size == self.capacity, 0,
                                                 2 * levels[fits + size] + 1)
        best = change.min()
        return int(fits[change == best][-1]) if best <= 2 * levels[size] + 1 else 0

    def place(self, piece: tuple, size: int) -> Iterator[list]:
        if size == self.capacity:
            yield [piece]
            return
        level = self.level_for(size)
        window = []
        if level:
            self.levels[level] -= 1
            window = self.open[level].pop()
        window.append(piece)
        if level + size == self.capacity:
            yield window
            return
        self.levels[level + size] += 1
        self.open[level + size].append(window)
        if self.levels.sum() >= self.max_open:
            yield from self.settle(last=False)

    def fullest(self, room: int) -> list | None:
        """Take out the fullest open window that fits into ``room``."""
        levels = np.flatnonzero(self.levels[:room + 1])
        if not len(levels):
            return None
        self.levels[levels[-1]] -= 1
        return self.open[levels[-1]].pop()

    def settle(self, last: bool) -> Iterator[list]:
        """Complete the open windows with each other; only windows taken as filling are cut."""
        filling: list[tuple] = []
        while (window := self.fullest(self.capacity)) is not None:
            room = self.capacity - sum(len(piece[2]) for piece in window)
            while room and (other := self.fullest(room)) is not None:
                window += other
                room -= sum(len(piece[2]) for piece in other)
            while room and (filling := filling or self.fullest(self.capacity) or []):
                doc, start, ids, total = filling.pop()
                window.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    filling.append((doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if room:
                filling = window
            else:
                yield window
        size = sum(len(piece[2]) for piece in filling)
        if filling and last:
            yield from self.powers_of_two(filling, size)
        elif filling:
            self.levels[size] = 1
            self.open[size] = [filling]

    @staticmethod
    def powers_of_two(window: list, size: int) -> Iterator[list]:
        for bit in reversed(range(size.bit_length())):
            room, part = size & (1 << bit), []
            while room:
                doc, start, ids, total = window.pop(0)
                part.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    window.insert(0, (doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if part:
                yield part


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
         max_open: int = 1024, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a NULL text is an
    empty one. Documents longer than a window fill whole windows first; the
    remainder is placed by :class:`WindowPacker`. Each input partition is
    packed on its own, with at most ``max_open`` unfinished windows in memory.

    Returns one row per piece: the document, the piece's first token within it
    and its length, the document's tokens in all, the sequence, the offset
    there (without gaps from 0) and the ids as little-endian unsigned 32-bit
    integers. Repeated rows are packed as separate documents; an empty table
    gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = ByteLevelEncoder(vocabulary.value), WindowPacker(capacity, max_open)
        sequence, rows = 0, []

        def finish(windows: Iterator[list]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            rows.clear()
            return out

        for frame in frames:
            if not sequence and len(frame):
                sequence = int(frame["part"].iloc[0]) << 40
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*encoder.encode(text or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    finish(packer.place((doc, start, piece, len(ids)), len(piece)))
                if len(rows) >= 4096:
                    yield table()
        finish(packer.settle(last=True))
        yield table()

    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
    return (docs.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text"))
                .mapInPandas(pack_partition, PIECE_SCHEMA))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (pack(docs, os.path.join(folder, "byte_bpe_50k.json"))
            .select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))
