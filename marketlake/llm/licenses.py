"""Finding licence statements with ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from marketlake.llm.columns import SPAN_LIST, per_document

#: Phrases that always count, and the label each one gives.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What may stand between the name of a GNU licence and the number of its version.
GNU_VERSION = r"(?: as published by the free software foundation(?: inc)?)?(?: either)?(?: version| v)? ?"
#: Other GNU licences end in the same words.
GPL = r"(?<!affero )(?<!lesser )(?<!library )(?:gnu )?general public license"

#: Licence label: a keyword that its texts contain, its names, and its machine-readable tag.
#: Names and tags are regexes over lower-case words separated by single blanks.
LICENSES = {
    "0bsd": ("bsd", r"(?:bsd zero clause|zero clause bsd)", r"0bsd"),
    "afl-3": ("academic", r"academic free license", r"afl 3 0"),
    "agpl-3": ("affero", r"(?:gnu )?affero general public license", r"agpl 3 0"),
    "apache-1": ("apache", r"apache (?:software )?license version 1", r"apache 1 [01]"),
    "apache-2": ("apache", r"apache (?:software )?license(?: version)? 2(?: 0)?", r"apache 2 0"),
    "apsl-2": ("apple", r"apple public source license", r"apsl 2 0"),
    "artistic-1": ("artistic", r"artistic license(?! 2)", r"artistic 1 0"),
    "artistic-2": ("artistic", r"artistic license 2(?: 0)?", r"artistic 2 0"),
    "beerware": ("beer", r"beer ?ware license", r"beerware"),
    "bsd-2": ("bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd", r"bsd 2 clause"),
    "bsd-3": ("bsd", r"(?:new|modified|revised|3 clause|three clause) bsd", r"bsd 3 clause"),
    "bsd-4": ("bsd", r"(?:original|4 clause|four clause) bsd", r"bsd 4 clause"),
    "bsl-1": ("boost", r"boost software license", r"bsl 1 0"),
    "busl-1": ("business", r"business source license", r"busl 1 1"),
    "cc-by": ("by", r"cc by(?! n| s)(?: [1-4] \d)?", r"cc by [1-4] \d"),
    "cc-by-nc": ("nc", r"cc by nc(?! n| s)(?: [1-4] \d)?", r"cc by nc [1-4] \d"),
    "cc-by-nc-nd": ("nd", r"cc by nc nd(?: [1-4] \d)?", r"cc by nc nd [1-4] \d"),
    "cc-by-nc-sa": ("sa", r"cc by nc sa(?: [1-4] \d)?", r"cc by nc sa [1-4] \d"),
    "cc-by-nd": ("nd", r"cc by nd(?: [1-4] \d)?", r"cc by nd [1-4] \d"),
    "cc-by-sa": ("sa", r"cc by sa(?: [1-4] \d)?", r"cc by sa [1-4] \d"),
    "cc0": ("cc0", r"cc0(?: 1 0)?", r"cc0 1 0"),
    "cddl-1": ("development", r"common development and distribution license", r"cddl 1 [01]"),
    "cecill-2": ("cecill", r"cecill(?: free software)? license", r"cecill 2 [01]"),
    "cpl-1": ("common", r"common public license", r"cpl 1 0"),
    "ecl-2": ("educational", r"educational community license", r"ecl 2 0"),
    "efl-2": ("eiffel", r"eiffel forum license", r"efl 2 0"),
    "epl-1": ("eclipse", r"eclipse public license(?: version| v)? 1(?: 0)?", r"epl 1 0"),
    "epl-2": ("eclipse", r"eclipse public license(?: version| v)? 2(?: 0)?", r"epl 2 0"),
    "eupl-1": ("european", r"european union public licen[cs]e", r"eupl 1 [0-2]"),
    "fdl-1": ("free", r"(?:gnu )?free documentation license", r"gfdl 1 [1-3]"),
    "gpl": ("gnu", rf"gnu general public license(?!{GNU_VERSION}[1-3])", r"gpl"),
    "gpl-1": ("general", rf"(?:{GPL}{GNU_VERSION}1(?: 0)?|version 1 of the gnu general public license)", r"gpl 1 0"),
    "gpl-2": ("general", rf"(?:{GPL}{GNU_VERSION}2(?: 0)?|version 2 of the gnu general public license)", r"gpl 2 0"),
    "gpl-3": ("general", rf"(?:{GPL}{GNU_VERSION}3(?: 0)?|version 3 of the gnu general public license)", r"gpl 3 0"),
    "hpnd": ("historical", r"historical permission notice and disclaimer", r"hpnd"),
    "ipl-1": ("ibm", r"ibm public license", r"ipl 1 0"),
    "isc": ("isc", r"isc license", r"isc"),
    "lgpl": ("lesser", rf"(?:gnu )?lesser general public license(?!{GNU_VERSION}[23])", r"lgpl"),
    "lgpl-2": ("l", rf"(?:gnu )?(?:lesser|library) general public license{GNU_VERSION}2(?: [01])?", r"lgpl 2 [01]"),
    "lgpl-3": ("lesser", rf"(?:gnu )?lesser general public license{GNU_VERSION}3(?: 0)?", r"lgpl 3 0"),
    "lppl-1": ("latex", r"latex project public license", r"lppl 1 3c?"),
    "mit": ("mit", r"mit licen[cs]e", r"mit"),
    "mit-0": ("mit", r"mit no attribution", r"mit 0"),
    "mpl-1": ("mozilla", r"mozilla public license(?: version| v)? 1(?: [01])?", r"mpl 1 [01]"),
    "mpl-2": ("mozilla", r"mozilla public license(?: version| v)? 2(?: 0)?", r"mpl 2 0"),
    "ms-pl": ("microsoft", r"microsoft public license", r"ms pl"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license", r"ms rl"),
    "mulan-2": ("mulan", r"mulan (?:psl|permissive software license) v2", r"mulanpsl 2 0"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa open source license", r"ncsa"),
    "odbl-1": ("database", r"open database license", r"odbl 1 0"),
    "odc-by": ("data", r"open data commons attribution license", r"odc by 1 0"),
    "ofl-1": ("font", r"(?:sil )?open font license", r"ofl 1 [01]"),
    "osl-3": ("open", r"open software license", r"osl 3 0"),
    "php-3": ("php", r"php license", r"php 3 0?1?"),
    "postgresql": ("postgresql", r"postgresql licen[cs]e", r"postgresql"),
    "psf-2": ("python", r"python software foundation license", r"psf 2 0"),
    "public-domain": ("domain", r"(?:dedicated|released|placed|is) (?:in )?(?:to )?the public domain", r"public domain"),
    "qpl-1": ("q", r"q public license", r"qpl 1 0"),
    "rpl-1": ("reciprocal", r"reciprocal public license", r"rpl 1 [15]"),
    "ruby": ("ruby", r"ruby license", r"ruby"),
    "sspl-1": ("side", r"server side public license", r"sspl 1 0"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", r"unlicense"),
    "upl-1": ("universal", r"universal permissive license", r"upl 1 0"),
    "vim": ("vim", r"vim license", r"vim"),
    "w3c": ("w3c", r"w3c (?:software|document) (?:notice and )?license", r"w3c"),
    "wtfpl": ("wtfpl", r"wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib(?: libpng)? license", r"zlib"),
    "zpl-2": ("zope", r"zope public license", r"zpl 2 [01]"),
}

CC_VERSION = r"(?: (?:version )?[1-4] \d)?"
CC = r"creative commons attribution"
NC, ND, SA = r" non ?commercial", r" no ?deriv(?:ative)?s?(?: works)?", r" share ?alike"
BSD = r"redistribution and use in source and binary forms"
ADVERTISING, ENDORSING = r".{0,2000} all advertising materials mentioning", r".{0,2000} to endorse or promote"

#: Statements that need no frame: full names, addresses, and characteristic sentences of licence texts.
#: Each has a label, a keyword that all its matches contain, and a regex.
STATEMENTS = (
    ("cc-by", "creative", rf"{CC}(?!{NC}|{ND}|{SA}){CC_VERSION}"),
    ("cc-by-nc", "creative", rf"{CC}{NC}(?!{ND}|{SA}){CC_VERSION}"),
    ("cc-by-nc-nd", "creative", rf"{CC}{NC}{ND}{CC_VERSION}"),
    ("cc-by-nc-sa", "creative", rf"{CC}{NC}{SA}{CC_VERSION}"),
    ("cc-by-nd", "creative", rf"{CC}{ND}{CC_VERSION}"),
    ("cc-by-sa", "creative", rf"{CC}{SA}{CC_VERSION}"),
    *((f"cc-{kind.replace(' ', '-')}", "creativecommons", rf"creativecommons org licenses {kind}(?! n[cd]| sa){CC_VERSION}")
      for kind in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")),
    ("cc0", "publicdomain", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc0", "zero", r"creative commons (?:cc )?zero(?: 1 0)?"),
    ("mit", "hereby", r"permission is hereby granted free of charge(?! to any person or organization)"),
    ("bsl-1", "hereby", r"permission is hereby granted free of charge to any person or organization"),
    ("bsd-2", "redistribution", rf"{BSD}(?!{ADVERTISING}|{ENDORSING})"),
    ("bsd-3", "redistribution", rf"{BSD}(?!{ADVERTISING})(?={ENDORSING})"),
    ("bsd-4", "redistribution", rf"{BSD}(?={ADVERTISING})"),
    ("isc", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                   r" is hereby granted(?= provided)"),
    ("0bsd", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                    r" is hereby granted(?! provided)"),
    ("zlib", "held", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:dedicated|released|placed) into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
)
STATEMENT_CONFIDENCE = 0.9

#: How a licence is stated, strongest first: a confidence, and what stands around its name or tag.
FORMS = (
    (1.0, "{tag}", r"spdx license identifier {}(?: or later| only)?"),
    (0.95, "{name}", r"(?:licensed|released|distributed|available|published|provided|covered|redistributed)"
                     r"(?: \S+){{0,4}} under(?: the)?(?: terms of(?: the)?)? {}(?: license)?"),
    (0.9, "{name}", r"under(?: the)?(?: terms of(?: the)?)? {}(?: license)?"),
    (0.85, "{tag}", r"(?:opensource|creativecommons|spdx|choosealicense|gnu|apache|mozilla) org licenses? {}"),
    (0.7, "{tag}", r"licen[cs]e {}"),
    (0.6, "{name}", r"{}(?: license)?"),
)

#: Words without which no rule can match; texts that lack them all are only counted.
KEYWORDS = re.compile(rb"licen[cs]|cc0|wtfpl|cc +by|cddl|public +domain|creative +commons|bsd|no +attribution|permission +notice|mulan"
                      rb"|creativecommons|permission +is +hereby|permission +to +use|redistribution +and +use|in +no +event")

#: ASCII letters in lower case, other ASCII characters but digits as blanks, the rest unchanged.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str
    keyword: bytes
    pattern: re.Pattern


def signature_rules() -> list[Rule]:
    """The written-out statements, then every licence in every form, in order of priority."""
    rules = [Rule(0, STATEMENT_CONFIDENCE, label, keyword.encode(), re.compile(rf"(?<!\S){pattern}(?!\S)".encode()))
             for label, keyword, pattern in STATEMENTS]
    for priority, (confidence, subject, frame) in enumerate(FORMS, 1):
        for label, (keyword, name, tag) in LICENSES.items():
            wanted = tag if subject == "{tag}" else name
            word = wanted if subject == "{tag}" else keyword
            pattern = re.compile(rf"(?<!\S){frame.format(f'(?:{wanted})')}(?!\S)".encode())
            rules.append(Rule(priority, confidence, label,
                              re.match(r"\w+", word)[0].encode(), pattern))
    return rules


def detections(words: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Where rules match and nothing of higher rank covers the match.

    Rules come in order of priority; a match inside an accepted one is
    dropped, and of two licences matched by rules of one priority the longer
    match is taken first.
    """
    found = [(rule.priority, -(m.end() - m.start()), m.start(), m.end(), rule)
             for rule in rules if rule.keyword in words for m in rule.pattern.finditer(words)]
    accepted: list[tuple[int, int, Rule]] = []
    # The widest accepted matches: none lies in another, so starts and ends both rise.
    starts: list[int] = []
    ends: list[int] = []
    for _, _, start, end, rule in sorted(found, key=lambda f: f[:4]):
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        accepted.append((start, end, rule))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:max(first, last)], ends[first:max(first, last)] = [start], [end]
    return accepted


def places(words: bytes, phrase: str) -> list[int]:
    """Word positions at which ``phrase`` stands in ``words``, which has a blank at either end."""
    target, found, place, counted = f" {phrase} ".encode(), [], 0, 0
    at = words.find(target)
    while at >= 0:
        place, counted = place + words.count(b" ", counted, at), at
        found.append(place)
        at = words.find(target, at + 1)
    return found


def scan_text(text: str, rules: list[Rule]) -> dict:
    plain = text.encode().translate(WORD_BYTES)
    split = plain.split()
    out = {"n_words": len(split), "n_base": 0, "first_word": None, "last_word": None,
           "base_labels": "", "labels": "", "score": 0.0}
    if not KEYWORDS.search(plain):
        return out
    words = b" ".join([b"", *split, b""])
    base = {phrase: places(words, phrase) for phrase in BASE_PHRASES}
    at = [p for found in base.values() for p in found]
    base_labels = {BASE_PHRASES[phrase] for phrase, found in base.items() if found}
    own = detections(words, rules)
    if at:
        out |= {"n_base": len(at), "first_word": min(at), "last_word": max(at)}
    return out | {"base_labels": SPAN_LIST.join(sorted(base_labels)),
                  "labels": SPAN_LIST.join(sorted(base_labels | {r.label for *_, r in own})),
                  "score": max([0.9 * bool(at), *(r.confidence for *_, r in own)])}


def license_labels(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Licences stated in each document, found by signature rules over its words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. ``n_base``, ``first_word`` and ``last_word`` count and place
    :data:`BASE_PHRASES`; ``labels`` adds what the rules detect; ``score`` is
    the confidence of the strongest statement, 0 without one. A NULL or empty
    text has no words and no labels; every input row gives one output row.
    """
    return per_document(docs, text_col, id_col, SCHEMA, lambda text: scan_text(text, RULES))


RULES = signature_rules()
