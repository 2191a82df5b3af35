"""Tests for detecting common license notices. Copyright holders and filler text are fictional."""

from random import Random

from faregauge.llm import queries
from faregauge.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS, Rule
from faregauge.llm.licenses import scan_licenses
from tests.llm.corpus import DOCUMENTS, documents, random_text, sample_dir, table
from tests.support.compare import read_input_rows, collect_sorted_values

HEADER = "Copyright (c) 2020 Example Inc. All rights reserved."
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE = "1. Redistributions of source code must retain the above copyright notice."
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_NAMES = """3. Neither the name of Example nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_CLAUSES = f"{BSD_GRANT} {BSD_SOURCE} {BSD_BINARY}"
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by Example."""
ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, on these terms:",
    "1. The origin of this software must not be misrepresented.",
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented.",
)
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software. The copyright notices in the Software and this entire statement must stay."""
MIT_GRANT = (
    "# Permission is hereby granted, free of charge,\n# to any person obtaining a copy."
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
GPL_GRANT = """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either
version 2 of the License, or (at your option) any later version."""

ONE_LINERS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "All-Rights-Reserved",
}

CASES = [
    (
        f"{HEADER} {BSD_GRANT} {BSD_SOURCE} {BSD_BINARY} {BSD_NAMES}",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (f"{BSD_GRANT}\n{BSD_SOURCE}\n{BSD_BINARY}", ["BSD-2-Clause"], "permissive"),
    (f"{BSD_GRANT} {BSD_BINARY} {BSD_SOURCE}", [], "unknown"),
    (f"{BSD_CLAUSES} {BSD_ADVERTISING} {BSD_NAMES}", ["BSD-4-Clause"], "permissive"),
    (" ".join(ZLIB), ["Zlib"], "permissive"),
    (" ".join(reversed(ZLIB)), [], "unknown"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: EPL-2.0 OR CDDL-1.1", ["CDDL", "EPL"], "copyleft"),
    (
        "SPDX-License-Identifier: Artistic-2.0 OR OFL-1.1",
        ["Artistic", "OFL"],
        "copyleft",
    ),
    (
        "Text is under the GFDL. Map data is available under the ODbL.",
        ["GFDL", "ODbL"],
        "copyleft",
    ),
    (
        "Licensed under the EUPL. Tables are licensed under ODC-By.",
        ["EUPL", "ODC-By"],
        "copyleft",
    ),
    (
        "Content is available under the Open Government Licence v3.0.",
        ["OGL"],
        "permissive",
    ),
    (
        "No part of this book may be reproduced in any form.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Unauthorised copying of this file is prohibited.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("They acknowledged that the unauthorised study was never reproduced.", [], "none"),
    (f"{MIT_GRANT} Some other words. {MIT_NOTICE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE}\n{MIT_GRANT}", [], "unknown"),
    (GPL_GRANT, ["GPL-2.0-or-later"], "copyleft"),
    (GPL_GRANT.replace("GNU", "GNU Lesser"), ["LGPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE. Art: CC BY-NC-SA",
        ["CC-BY-NC-SA", "MIT"],
        "non_commercial",
    ),
    ("Creative Commons Attribution-ShareAlike 4.0", ["CC-BY-SA"], "copyleft"),
    ("This text is dedicated to the public domain.", ["Public-Domain"], "public"),
    (HEADER, ["All-Rights-Reserved"], "proprietary"),
    (
        "© 2021 Beispiel. Alle Rechte vorbehalten.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("She studied at MIT and flew an Apache.", [], "none"),
    (
        f"{random_text(Random(13), 50_000)} Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("All rights reserved. " * 500, ["All-Rights-Reserved"], "proprietary"),
    ("license " * 20_000, [], "unknown"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        assert set(rule.sentences.replace("?", "").split()) <= SENTENCE_PATTERNS.keys()
        assert rule.category in (*CATEGORIES, None)


def test_detects_licenses_by_matching_sentences_in_order(spark):
    result_df = scan_licenses(documents(spark, [text for text, _, _ in CASES]))
    assert collect_sorted_values(result_df, "doc_id", "licenses", "category") == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(CASES)
    ]


def test_detects_notices_without_legal_keywords_and_ignores_unrelated_text(spark):
    cases = [
        ("Released under MIT.", ["MIT"], "permissive"),
        ("Distributed under Apache 2.0.", ["Apache-2.0"], "permissive"),
        ("Available under MPL-2.0.", ["MPL-2.0"], "copyleft"),
        ("Governed by the CDDL. Covered by ISC.", ["CDDL", "ISC"], "copyleft"),
        ("Use it on the terms of BSD.", ["BSD"], "permissive"),
        ("Photo: CC\nBY-SA", ["CC-BY-SA"], "copyleft"),
        (
            "No part of this book may be\nreproduced.",
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        ("It is not released under MIT.", [], "unknown"),
        ("The gnu slept under a tree. Sie kam mit der Software.", [], "none"),
    ]
    result_df = scan_licenses(documents(spark, [text for text, _, _ in cases]))
    assert collect_sorted_values(result_df, "doc_id", "licenses", "category") == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]


def test_all_sentence_patterns_match_across_line_breaks(spark):
    phrases = [
        pattern
        for pattern in SENTENCE_PATTERNS.values()
        if pattern.replace(" ", "").isalpha()
    ]
    names = "mit,isc,bsd,zlib license,bsl 1 0,artistic 2 0,apache 2,mpl,epl 2 0,cddl,eupl,ofl 1 1"
    names += ",odbl,odc by,open government license,gfdl,agpl,lgpl,gpl 2,gpl 3 or later"
    phrases += [f"under {name}" for name in names.split(",")]
    phrases += [f"cc by {terms}" for terms in ("", "sa", "nd", "nc", "nc sa", "nc nd")]
    phrases += [
        HEADER,
        "no part of this book may be reproduced",
        "unauthorised copying is prohibited",
        "permission to use copy modify and distribute this software for any",
        "the software is provided as is",
        "in no event shall we be liable",
        "see the gnu general public license for more details",
        "cc0",
    ]
    result_df = scan_licenses(
        documents(spark, [text.replace(" ", "\n * ") for text in phrases])
    )
    assert {
        name for ids in collect_sorted_values(result_df, "sentence_ids") for name in ids
    } == SENTENCE_PATTERNS.keys()


def test_custom_patterns_do_not_require_builtin_keywords(spark):
    docs = documents(spark, ["Do as you like.", "Do not.", None])
    result_df = scan_licenses(
        docs, {"free": "do as you like"}, [Rule("Free", "public", "free")]
    )
    assert collect_sorted_values(result_df, "doc_id", "category") == [
        (0, "public"),
        (1, "none"),
        (2, "none"),
    ]


def test_returns_sentence_ids_for_every_input_row(spark):
    text = f"{HEADER} Ask for a license. Have a nice day."
    result_df = scan_licenses(
        table(spark, DOCUMENTS, [(None, text), (1, text), (1, text)])
    )
    assert (
        collect_sorted_values(result_df, "sentence_ids")
        == [["copyright", "rights_reserved", "unknown"]] * 3
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_scan_on_sample_matches_substring_search(spark):
    actual = collect_sorted_values(
        queries.license_scan(spark, sample_dir()), "doc_id", "licenses"
    )
    assert actual == sorted(
        (
            doc["doc_id"],
            sorted(name for line, name in ONE_LINERS.items() if line in doc["text"]),
        )
        for doc in read_input_rows(sample_dir(), "documents")
    )
