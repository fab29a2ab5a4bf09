"""Scans of texts with very many matches, and line labels, against plain versions."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from marketlake.llm import credentials, licenses, line_quality, personal_data


def test_license_matches_inside_others_are_dropped():
    rng = random.Random(5)
    words = ("licensed under the terms of mit license apache version 2 0 gnu general public bsd 3 clause new "
             "spdx identifier cc by nc sa 4 or later only").split()
    for _ in range(300):
        text = " " + " ".join(rng.choices(words, k=60)) + " "
        found = [(r.priority, m.start() - m.end(), m.start(), m.end(), r)
                 for r in licenses.RULES for m in r.pattern.finditer(text.encode()) if r.keyword in text.encode()]
        kept = []
        for _, _, start, end, rule in sorted(found, key=lambda f: f[:4]):
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert licenses.detections(text.encode(), licenses.RULES) == kept


def test_phrases_are_placed_by_word():
    rng = random.Random(6)
    for _ in range(200):
        words = rng.choices("cc by nc x".split(), k=40)
        plain = [i for i in range(38) if words[i:i + 3] == ["cc", "by", "nc"]]
        assert licenses.places(f" {' '.join(words)} ".encode(), "cc by nc") == plain


def test_learned_formats_join_the_fixed_patterns():
    """The values are random and made up for the test."""
    rng = random.Random(7)
    value = lambda letters, n: "".join(rng.choices(letters, k=n))
    keys = ["Zq" + value("0123456789", 18) for _ in range(50)]
    model = credentials.FormatModel({"access": keys}, ["international-wording"] * 50, 0.4)
    for _ in range(200):
        text = " ".join(rng.choice([value("0123456789abcdef", 26), "Zq" + value("0123456789", 18), "plain", "token=" + value("xyz", 8),
                                    "secret: Zq" + value("0123456789", 18)]) for _ in range(12))
        base = credentials.base_spans(text)
        added = [(m.start(), 3, m.end()) for m in re.finditer(r"Zq[0-9]{18}", text)
                 if not any(a < m.end() and m.start() < b for a, _, b in base)]
        assert credentials.spans_of(text, model) == sorted(base + added)
        assert credentials.scan_text(text, model)["spans"].count("format") == len(added)


@pytest.mark.parametrize("scan, piece", [
    (lambda text: licenses.scan_text(text, licenses.RULES)["n_base"], "under the MIT license and "),
    (lambda text: len(credentials.spans_of(text, credentials.FormatModel({}, [], 0.4))),
     "0123456789abcdef01234567 Zq98765432101234567 "),
])
def test_time_grows_with_the_matches(scan, piece):
    start = time.process_time()
    assert scan(piece * 60_000) == 60_000
    assert time.process_time() - start < 60


def test_personal_data_in_texts_with_thousands_of_matches(spark):
    """Addresses and numbers are made up for the test."""
    n = 10_000
    text = " ".join(f"ü{i} u{i}@example.org call 555-123-{i:04d}," for i in range(n))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    start = time.time()
    seeds, unseen = personal_data.entities(docs, "text", "doc_id").where("doc_id = 1").select("seeds", "unseen").first()
    assert time.time() - start < 60
    assert [(s["start"], s["end"]) for s in seeds] == [m.span() for m in re.finditer(r"u\d+@example\.org", text)]
    assert [(s["start"], s["end"]) for s in unseen] == [m.span() for m in re.finditer(r"555-123-\d{4}", text)]
    assert {len(s["patterns"]) for s in seeds} == {2}


def test_lines_of_a_mixed_document_are_told_apart():
    """Prose and junk are random words made up for the test; the field never sees a mixed document."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(8, 40))).capitalize() + "."
    junk = lambda: " ".join(word() + rng.choice(["***", "$$$", " 77"]) for _ in range(rng.randint(4, 30)))
    documents = [[make().encode() for _ in range(rng.randint(1, 15))] for make in (prose, junk) for _ in range(60)]
    model = line_quality.fit_lines(line_quality.mixed_sequences(
        [line_quality.line_features(d) for d in documents], [True] * 60 + [False] * 60))
    for before, after in ((prose, junk), (junk, prose)):
        lines = [before() for _ in range(12)] + [after() for _ in range(5)]
        states = line_quality.content_lines(line_quality.line_features([s.encode() for s in lines]), model)
        assert states == [before is prose] * 12 + [after is prose] * 5
        words = [len(line.split()) for line in lines]
        share = sum(np.array(words)[states]) / sum(words)
        assert line_quality.scan_text("\n".join(lines), model)["content_share"] == pytest.approx(share)
