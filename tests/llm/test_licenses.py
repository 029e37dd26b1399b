"""Tests for license detection. The notices use fictional copyright holders and abridged clauses."""

from changewell.llm.license_catalog import (
    LicenseCatalog,
    LicenseRule,
    build_standard_catalog,
)
from changewell.llm.licenses import scan_licenses
from changewell.llm.queries import stated_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_numbered_documents_df,
    generate_text,
    read_sample_rows,
)

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE = "1. Redistributions of source code must retain the above copyright notice."
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above\n   copyright notice."
)
BSD_ENDORSEMENT = """3. Neither the name of Nobody Inc. nor the names of its contributors may be used to
endorse or promote products derived from this software without permission."""
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to use it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."


def make_commented_source(*paragraphs: str) -> str:
    return (
        "/*\n"
        + "".join(f" * {line}\n" for line in "\n\n".join(paragraphs).splitlines())
        + " */\nint main() {}"
    )


EXPECTED_LICENSES = {
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "no full stop\nreleased  UNDER the\nmit licence": ["MIT"],
    "// SPDX-License-Identifier: GPL-2.0-or-later\n": ["GPL-2.0-or-later"],
    "title\nLicense: LGPLv2.1": ["LGPL-2.1-only"],
    "Distributed under the GNU GPL.": ["GPL-1.0-or-later"],
    "You can modify it under the terms of the GNU Affero General Public License as published by\n# the Free Software"
    " Foundation, either version 3 of the License, or (at your option) any later version.": [
        "AGPL-3.0-or-later"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; more.": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under CC BY-NC-ND 3.0. Code is released under MIT. Released under MIT.": [
        "CC-BY-NC-ND-3.0",
        "MIT",
    ],
    "This picture is in the public domain.": ["LicenseRef-Public-Domain"],
    "Copyright 2020 Nobody. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    "Copyright 2020 Nobody. All rights reserved.\nLicensed under the MIT License.": [
        "MIT"
    ],
    make_commented_source(
        "All rights reserved.",
        BSD_GRANT,
        BSD_SOURCE,
        BSD_BINARY,
        BSD_ENDORSEMENT,
        AS_IS,
    ): ["BSD-3-Clause"],
    make_commented_source(BSD_GRANT, BSD_SOURCE, BSD_BINARY, AS_IS): ["BSD-2-Clause"],
    make_commented_source("Copyright (c) 2020 Nobody", MIT_GRANT, MIT_NOTICE, AS_IS): [
        "MIT"
    ],
    make_commented_source(MIT_GRANT, AS_IS): ["MIT-0"],
    make_commented_source(MIT_NOTICE, MIT_GRANT): [],
    make_commented_source(
        BSD_GRANT, BSD_SOURCE, "You must also pay.", BSD_BINARY, AS_IS
    ): [],
    "This work is not licensed under the MIT License.": [],
    "She compared the MIT License with the Apache License, Version 2.0. He served under Mitchell.": [],
    f"{generate_text(100_000, 1)}.\nReleased under the MIT License.": ["MIT"],
} | {text: [] for text in EDGE_CASE_TEXTS}


def test_detects_notices_and_license_texts_but_ignores_mentions(spark):
    rows = sorted(
        scan_licenses(make_numbered_documents_df(spark, EXPECTED_LICENSES)).collect()
    )
    assert [row.licenses for row in rows] == list(EXPECTED_LICENSES.values())


def test_applies_rules_in_order_and_reports_unknown_license_sentences(spark):
    sentence_patterns = {"use": "^may use", "share": "^may share"}
    catalog = LicenseCatalog(
        ("may",),
        sentence_patterns,
        (LicenseRule("Both", ("use", "share")), LicenseRule("Use", ("use",))),
    )
    texts = [
        "May use! May share.",
        "May share. May use.",
        "May we see your licence? Plain words.",
    ]
    assert [
        row[2:]
        for row in sorted(
            scan_licenses(make_numbered_documents_df(spark, texts), catalog).collect()
        )
    ] == [
        (["Both"], ["use", "share"]),
        (["Use"], ["share", "use"]),
        ([], ["unrecognised"]),
    ]


def test_rules_reference_only_catalog_sentences():
    catalog = build_standard_catalog()
    assert {
        name.removesuffix("?") for rule in catalog.rules for name in rule.sentences
    } <= set(catalog.sentences)


def test_query_detects_license_notices_in_sample_documents(spark, sample_dir):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = read_sample_rows(sample_dir)
    expected = {
        row["doc_id"]: [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in row["text"]
        ]
        for row in rows
    }
    assert {
        row.doc_id: row.licenses for row in stated_licenses(spark, sample_dir).collect()
    } == expected
    assert any(expected.values())
