"""Corpus operators against brute force, exact round trips and held-out accuracy, on odd rows too."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import (bpe, credentials, exact_dedup, language, licenses, line_quality, near_dedup,
                            packing, personal_data, quality)
from marketlake.llm.columns import bounded_sample

SCHEMA = "doc_id long, text string, kept string, score int"
#: Odd texts that every operator must take.
ODD = [None, "", " \n\t ", "a", "é", "x" * 30_000, "1 " * 5_000, "ab cd ef", "😀 😀\n😀", "%%% | <>"]


@pytest.fixture(scope="module")
def sample(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, small):
    return spark.read.parquet(f"{small}/labels.parquet")


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    out.no_truncation()
    out.no_padding()
    return out


def test_packing_covers_every_id_once(spark, sample):
    docs = sample.select("doc_id", "text").unionByName(
        table(spark, ODD).select((F.col("doc_id") + 10 ** 6).alias("doc_id"), "text"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, path).collect()
    own, pieces, windows = tokenizer("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in docs.collect():
        parts = sorted(pieces[doc_id], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["token_bytes"] for p in parts), dtype="<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 1]
    padding = 0
    for spans in windows.values():
        spans.sort()
        ends = np.cumsum([n for _, n in spans])
        assert [o for o, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += 0 if ends[-1].bit_count() == 1 else 2048 - ends[-1]
    assert padding == 0


@pytest.mark.parametrize("text", ["a" + " " * 20_000 + "b c", "a" + "\n" * 20_001, " " * 10_000 + "<|endoftext|>x",
                                  " \n" * 9_000 + "1", "a\u3000" + "\t" * 12_000 + "\u00e9", "#" * 50_000])
def test_ids_of_long_runs_equal_the_tokenizer(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = packing.ByteLevelEncoder(f.read())
    assert encoder.encode(text) == tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_packing_survives_millions_of_blanks(spark):
    texts = ["x" + " " * 1_000_000 + "y", "\n" * 3_000_000, "z"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces, own = defaultdict(list), tokenizer("byte_bpe_50k.json")
    for r in packing.pack(table(spark, texts), path).collect():
        pieces[r["doc_id"]].append((r["start"], r["token_bytes"]))
    decoded = {own.decode(np.frombuffer(b"".join(b for _, b in sorted(parts)), dtype="<u4")[:-1].tolist())
               for parts in pieces.values()}
    assert decoded == set(texts)


def test_few_documents_that_fit_are_cut():
    sizes = random.Random(5).choices(range(1, 1500), k=3000)
    packer = packing.WindowPacker(2048, 256)
    windows = [w for doc, size in enumerate(sizes)
               for w in packer.place((doc, 0, np.full(size, doc), size), size)]
    windows += packer.settle(last=True)
    pieces = defaultdict(int)
    for window in windows:
        size = sum(len(ids) for _, _, ids, _ in window)
        assert size <= 2048 and size.bit_count() == 1
        for doc, _, ids, _ in window:
            pieces[doc] += 1
    assert sum(len(ids) for w in windows for _, _, ids, _ in w) == sum(sizes)
    assert sum(n > 1 for n in pieces.values()) < 0.06 * len(sizes)


def test_signs_that_are_no_letters_have_no_language(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    model = language.learn_languages(docs, training_documents=500)
    odd = table(spark, ["\u00bd \u00b2 \u2460 12 _", "", None, "\u00e9"])
    got = odd.select("text", language.predict_language(F.col("text"), model).alias("p")).select("text", "p.lang_pred")
    assert {r["text"] for r in got.collect() if r["lang_pred"] != "und"} == {"\u00e9"}


def test_exact_copies_of_a_hot_text(spark):
    texts = ["Ärger A", "ärger a", "Ärger a", *["Copy THIS"] * 40, *["copy this"] * 40, *ODD, "", "b"]
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(table(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest() and r["score"] == i
    kept = exact_dedup.without_copies(table(spark, texts))
    assert kept.count() == len(groups) and {r["kept"] for r in kept.collect()} == {"own"}


def components_by_brute_force(docs):
    """Sets of word pairs, and the smallest id of each document's component."""
    sets, parent = {}, {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        w = (text or "").encode().lower().split()
        sets[doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
        parent[doc_id] = doc_id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sets, {i: root(i) for i in parent}


def test_near_duplicates_equal_brute_force(spark, sample):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base, texts = [rng.choice(words) for _ in range(60)], list(ODD)
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(60)] = rng.choice(words)
        texts.append(" ".join(copy))
    docs = table(spark, texts + [r["text"] for r in sample.select("text").collect()])
    sets, root = components_by_brute_force(docs)
    for r in near_dedup.near_duplicates(docs, shingle_words=2).collect():
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == root[r["doc_id"]] and r["kept"] == (root[r["doc_id"]] == r["doc_id"])


@pytest.mark.parametrize("small", [1000, 40])
def test_links_to_one_member_of_a_large_group(spark, small):
    rng, texts = random.Random(4), []
    base = [f"w{i}" for i in range(200)]
    for i in range(400):
        copy = list(base)
        copy[rng.randrange(200)] = f"own{i}"
        texts.append(" ".join(copy))
    # Each edge differs from one member in 11 places (similarity 0.801) and from the others in 13 (0.769).
    for i in range(30):
        shared, *places = rng.sample(range(2, 198, 4), 12)
        member, edge = list(base), list(base)
        member[shared] = edge[shared] = f"both{i}"
        for p in places:
            edge[p] = f"edge{i}-{p}"
        texts += [" ".join(member), " ".join(edge)]
    docs = table(spark, texts)
    _, root = components_by_brute_force(docs)
    assert len(set(root.values())) == 1
    got = near_dedup.near_duplicates(docs, shingle_words=2, small=small).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == root


@pytest.mark.parametrize("levels", [4, 10, 19])
def test_pairs_at_the_threshold_meet_at_every_depth(levels):
    rng, pairs, miss = np.random.default_rng(6), 1000, 0.01
    trees, apart = near_dedup.trees_needed(levels, 0.8, miss), 0
    for _ in range(pairs):
        values = rng.integers(0, 1 << 32, (2, near_dedup.COORDINATES))
        values[1] = np.where(rng.random(near_dedup.COORDINATES) < 0.8, values[0], values[1])
        reached = []
        for own in values:
            nodes = near_dedup.scramble(np.arange(1, trees + 1, dtype=np.uint64))
            for _ in range(levels):
                nodes, _ = near_dedup.branch(nodes, np.tile(own, (len(nodes), 1)), 0.8)
            reached.append(nodes)
        apart += not np.intersect1d(*reached).size
    assert apart <= 2 * miss * pairs


def test_encoder_and_decoder_equal_the_tokenizer(spark, sample):
    rng = random.Random(1)
    odd = ["".join(rng.choice("aabeé ΣİI'sß1\n\x1c!?<|中ñ") for _ in range(40)) for _ in range(300)]
    docs = table(spark, [*ODD, "a<|endoftext|>b", *odd, *[r["text"] for r in sample.limit(50).collect()]])
    path, own = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = own.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == own.decode(ids, skip_special_tokens=False)


def test_license_labels(spark):
    docs = table(spark, ["Released under the MIT License. Under the mit   license!", "CC BY-NC 4.0",
                         "GNU General Public License, version 3", "Apache License, Version 2.0", *ODD])
    got = [tuple(r) for r in licenses.license_labels(docs).orderBy("doc_id").drop("score").collect()]
    assert got[:4] == [(0, 9, 2, 1, 5, "mit", "mit"), (1, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
                       (2, 6, 0, None, None, "", "gpl-3"), (3, 5, 1, 0, 0, "apache-2", "apache-2")]
    assert all(r[2] == 0 and r[6] == "" for r in got[4:]) and len(got) == 4 + len(ODD)


@pytest.mark.parametrize("text, label", [
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version", "gpl-3"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1", "lgpl-2"),
    ("GNU Affero General Public License version 3", "agpl-3"),
    ("Creative Commons Attribution 4.0", "cc-by"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "cc-by-nc-nd"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd-2"),
    ("Redistribution and use in source and binary forms are permitted. Neither the name of the owner may be used "
     "to endorse or promote products", "bsd-3"),
    ("This is free and unencumbered software released into the public domain.", "unlicense")])
def test_license_notices_and_texts(text, label):
    assert licenses.scan_text(text, licenses.RULES)["labels"] == label


def shortest_matches(parsed):
    """For each combination of alternatives, a text with everything optional left out."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])
                    if str(value[0][0]) != "CATEGORY" else "0"]
        elif kind == "BRANCH":
            more = [t for part in value[1] for t in shortest_matches(part)]
        elif kind == "SUBPATTERN":
            more = shortest_matches(value[3])
        elif kind == "MAX_REPEAT":
            more = [t * value[0] for t in shortest_matches(value[2])]
        else:
            assert kind in ("ASSERT", "ASSERT_NOT")
            more = [""]
        texts = [t + m for t in texts for m in more]
    return texts


def test_keywords_are_part_of_every_alternative():
    for rule in licenses.RULES:
        for text in shortest_matches(re._parser.parse(rule.pattern.pattern.decode())):
            assert rule.keyword.decode() in text and licenses.KEYWORDS.search(text.encode()), (rule.label, text)


def test_credentials_and_their_learned_formats(spark):
    # Made up for the test: random strings in place of real credentials.
    rng = random.Random(5)
    keys = ["AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)) for _ in range(60)]
    texts = [f"ordinary sentences surround {k} somewhere" for k in keys] + ["Token: 'abc123'", "token=token: abcdefgh", *ODD]
    rows = credentials.find_credentials(table(spark, texts)).orderBy("doc_id").collect()
    assert all(r["base_spans"] == "access:28:48" for r in rows[:60])
    assert [r["base_spans"] for r in rows[60:62]] == ["assign:0:14", ""]
    assert all(r["spans"] == "" for r in rows[62:])
    model = credentials.FormatModel({"access": keys}, ["ordinary", "sentences", "surrounding"] * 20, 0.4)
    assert model.is_credential("ZKIAQQ7ABCDEFGHIJKLM") and not model.is_credential("sentence-of-words-1")
    clean = credentials.without_credentials(table(spark, texts)).orderBy("doc_id").collect()
    assert not any("AKIA" in (r["text"] or "") for r in clean) and clean[62]["text"] is None


def test_formats_of_rare_credentials_are_learned(spark):
    # Made up for the test: hashes in place of real credentials, eight of them in 200,000 documents.
    key = F.concat(F.lit("AKIA"), F.upper(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16)))
    text = F.when(F.col("id") % 25_000 == 0, F.concat(F.repeat(F.lit("x "), 1500), F.lit("ordinary "), key)).otherwise("x")
    model = credentials.learn_formats(spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert len(model.kinds) == 1 and model.ordinary.counts[0]["l"] > 0


def test_personal_data_equals_the_plain_patterns(spark, sample):
    made_up = ["a@b.c_d@e.f +1 (555) 010-0199", "10.0.0.256 1.2.3.4.5", "4111 1111 1111 1111", "é😀 x@y.zz"]
    docs = table(spark, [*made_up, *ODD, *[r["text"] for r in sample.collect()]])
    size = lambda v: len(re.sub("[^0-9]", "", v))

    def luhn(v):
        d = [int(c) for c in re.sub("[^0-9]", "", v)][::-1]
        return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= size(v) <= 19 and luhn(v)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= size(v) <= 15)]
    found = {r["doc_id"]: r["base_spans"] for r in personal_data.find_personal_data(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds)
                       for m in re.finditer(p, text[:29_000] if text and text[0] == "x" else text or "") if ok(m[0]))
        assert found[doc_id] == ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)


def test_unseen_identifiers_are_found_by_context(spark):
    # Made up for the test: members' numbers that fail the card checksum stand where cards do.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "6011000990139424",
             "5105105105105100", "4000056655665556"]
    docs = table(spark, [*[f"member number {c} is ours" for c in cards], "member number 4111111111111112 too",
                         "about 4111111111111113 apples"])
    rows = personal_data.find_personal_data(docs, least_confidence=0.7).orderBy("doc_id").collect()
    assert rows[7]["spans"] == "context:14:30" and rows[8]["spans"] == ""


def test_national_numbers_are_found_where_international_ones_stand(spark):
    # Made up for the test: telephone numbers reserved for fiction.
    known = [f"please call +1 202 555 01{i} today" for i in range(10, 22)]
    docs = table(spark, [*known, "please call 202-555-0143 today", "please call (202) 555-0144 now",
                         "or call 202 555 0145", "they sold 202-555-0146 apples"])
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows[12:]] == ["context:12:24", "context:12:26", "context:8:20", ""]


def test_line_filter_measures_and_labels(spark, small, sample, labels):
    run = " ".join(f"w{i}" for i in range(8))
    docs = table(spark, [f"{run} {run}\nx\nx\n\n", *ODD])
    first = line_quality.filter_lines(docs, None).orderBy("doc_id").first()
    assert (first["n_words"], first["n_dup_lines"], first["n_repeat_words"], first["base_failed"]) == (18, 1, 16, True)
    rated = line_quality.filtered_documents(sample, labels).join(labels, "doc_id").where("NOT base_failed AND quality IS NOT NULL")
    assert rated.where("kept = (quality = 1)").count() >= 0.95 * rated.count()
    assert line_quality.filter_lines(docs, None).count() == 1 + len(ODD)


def test_grades_agree_with_held_out_labels(spark, medium):
    docs, rated = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    model = quality.learn_from_labels(docs, rated.where(part))
    held = (docs.select("doc_id", quality.grades(F.col("text"), model).alias("g"))
                .join(rated.where(~part), "doc_id").where("toxic = 0").select("quality", "g.*").toPandas())
    right = (held["top_probability"] >= 0.5) == (held["quality"] == 1)
    assert right.mean() > 0.9
    odd = table(spark, ODD).select(quality.grades(F.col("text"), model).alias("g")).select("g.*").collect()
    assert tuple(odd[0]) == tuple(odd[2]) == (0.0, 0.0)


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    rows = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in held) > 0.95 * len(held)
    odd = language.identify_languages(table(spark, ODD).withColumn("lang", F.lit("xx"))).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:5]] == ["und", "und", "und", "xx", "xx"]


def test_empty_tables(spark, labels):
    none = table(spark, [])
    tables = [exact_dedup.mark_copies(none), near_dedup.near_duplicates(none), credentials.credential_report(none),
              personal_data.personal_data_report(none), packing.packed_documents(none), bpe.tokenized_documents(none),
              licenses.license_labels(none), language.identify_languages(none.withColumn("lang", F.lit("xx"))),
              line_quality.filtered_documents(none, labels), quality.graded_documents(none, labels)]
    assert [t.count() for t in tables] == [0] * len(tables)
    assert bounded_sample(none, "doc_id", 5).count() == 0


def test_frequent_words_stay_remembered_among_many_rare_ones(monkeypatch):
    """Made-up words; each is split like the tokenizers library does, and the frequent one only once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.PairEncoder(f.read(), most_runs=20)
    split, words = encoder.encode_word, []
    monkeypatch.setattr(encoder, "encode_word", lambda word: words.append(word) or split(word))
    rng = random.Random(10)
    rare = ["".join(rng.choices(["ing", "the", "ß", "tion", "er", "a", "st", "é"], k=6)) for _ in range(300)]
    text = " often ".join(rare)
    assert encoder.encode(text) == tokenizer("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert words.count("often") == 1
