import re

import pytest

from gridtrail.llm.license_scan import (
    CORE_PHRASES,
    document_licences,
    evaluate,
    scan_licences,
    scan_text,
    to_postfix,
)


@pytest.mark.parametrize(
    "expression, postfix",
    [
        ("MIT", "MIT"),
        ("MIT OR Apache-2.0 AND ISC", "MIT Apache-2.0 ISC and or"),
        ("(MIT or Apache-2.0) and ISC */", "MIT Apache-2.0 or ISC and"),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", "GPL-2.0-only Classpath-exception-2.0 with MIT or"),
        ("MIT -->", "MIT"),
        ("((MIT))", "MIT"),
        ("MIT)", "MIT"),
        ("", None), ("OR MIT", None), ("MIT OR", None), ("(MIT", None), ("()", None),
    ],
)
def test_expressions_in_postfix_order(expression, postfix):
    assert to_postfix(expression) == (postfix.split() if postfix else None)


def test_choices_count_by_the_mildest_and_joint_licences_by_the_strictest():
    labels, choice = evaluate(to_postfix("GPL-3.0-or-later OR MIT"))
    _, both = evaluate(to_postfix("GPL-3.0-or-later AND MIT"))
    excepted, milder = evaluate(to_postfix("GPL-3.0+ WITH GCC-exception-3.1"))
    assert labels == {"gpl-3", "mit"}
    assert excepted == {"gpl-3"}
    assert choice == evaluate(["MIT"])[1] < milder < both == evaluate(["GPL-3.0"])[1]


def counted_plainly(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted(
        (at, label)
        for phrase, label in CORE_PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    )
    starts = [at for at, _ in places] or [None]
    return len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places}))


# Texts made up for these tests.
TEXTS = [
    None, "", " \n", "Released under the MIT License.", "UNDER-THE\nmit/license cc by NC by nc",
    "cc by nc cc by nc", "under the mit licenses", "Ünder the mit license", "xunder the mit license",
    "Apache License, Version 2.0 and Apache License Version 2", "apache license version 20",
    "word " * 50_000 + "CC-BY-NC 4.0", "é under the MIT license é\x00under the mit license ",
]


def test_base_counts_equal_a_word_by_word_search(spark, mid_tables):
    for text in TEXTS:
        scan = scan_text(text)
        assert (
            scan.n_words, scan.n_core, scan.first_word, scan.last_word, ",".join(sorted(scan.core_labels))
        ) == counted_plainly(text), text
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_tables}/documents.parquet").collect()}
    found = document_licences(spark, mid_tables).collect()
    assert len(found) == len(texts)
    assert any(r.n_base for r in found)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == counted_plainly(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1


def test_tags_are_found_in_any_case_and_read_to_the_end_of_the_line(spark):
    text = (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nunder the MIT license\n"
        "# spdx-license-identifier = (CC-BY-NC-4.0)\nSPDX License Identifier:\nSPDX-License-Identifier: OR"
    )
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y")], "doc_id long, text string, labels string")
    first, second = rows.select(scan_licences("text").alias("found")).orderBy("found.n_words", ascending=False).collect()
    assert first.found.labels == "apache-2,cc-by-nc,mit"
    assert first.found.core_labels == "cc-by-nc,mit"
    assert first.found.expressions == ["MIT Apache-2.0 or", "CC-BY-NC-4.0"]
    assert first.found.restriction == 0.8
    assert (second.found.n_words, second.found.labels, second.found.restriction) == (0, "", 0.0)
