"""Phrase places against a plain search; signatures resolve overlaps by priority."""

import re

from eventide.llm.license_rules import signature_rules
from eventide.llm.licenses import scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

# texts made up for the test: text, labels expected beside those of the phrases
CASES = [
    (None, set()), ("", set()), ("plain words", set()), ("All\nRIGHTS_reserved all rights reserved", set()),
    ("cc by cc by", set()), ("ccby cc-by-sa 4.0", {"cc-by-sa"}), ("accé cc\x00by", set()),
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0", "license-notice"}),
    ("the GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("GNU General Public License version 3 or later; all rights reserved", {"gpl-3.0"}),
    ("SPDX-License-Identifier: MIT", {"mit"}), ("mit der license", set()),
    ("é " * 3000 + "mit license " + "x " * 3000 + "cc by", {"mit"}),
    ("all rights reserved. " * 500, set()),
    # these line ends belong to the word before them
    ("all rights reserved\x85", set()), ("cc by\u2028", set()),
]


def test_places_and_labels(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(CASES)] + [(None, "cc by", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = scan_licenses(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text, more = CASES[r.doc_id] if r.doc_id is not None else ("cc by", set())
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items()
                  if tuple(words[i:i + len(p)]) == p]
        starts = [i for i, _ in places]
        base = {label for _, label in places}
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(base))
        assert r.labels == ",".join(sorted(base | more)), text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_common_spellings(spark):
    # texts made up for the test
    said = {"licensed under GPLv3": "gpl-3.0", "GPLv2+": "gpl-2.0", "(GPL3)": "gpl-3.0", "LGPLv3 applies": "lgpl-3.0",
            "under LGPLv2.1 or later": "lgpl-2.1", "AGPLv3": "agpl-3.0", "3-clause BSD license": "bsd-3-clause",
            "Apache License v2.0": "apache-2.0", "MPLv2.0": "mpl-2.0", "MIT/X11 license": "mit", "0BSD": "0bsd",
            "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "EPL-1.0": "epl-1.0", "LGPL v2.1": "lgpl-2.1",
            "https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc", "the Artistic License 2.0": "artistic-2.0"}
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    got = {r.doc_id: set(r.labels.split(",")) - {"license-notice"} for r in scan_licenses(docs).collect()}
    assert got == {i: {label} for i, label in enumerate(said.values())}


def test_every_rule_starts_with_its_keyword():
    rules = signature_rules()
    assert len(set(rules)) == len(rules)
    for _, label, keyword, pattern in rules:
        assert 1 <= len(WORD.findall(keyword)) <= 2 and " ".join(WORD.findall(keyword)) == keyword, label
        assert pattern.startswith(keyword) and re.compile(pattern) and "  " not in pattern


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
