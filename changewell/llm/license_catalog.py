"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions. They are searched for in a normalised sentence: lower case, "licence"
spelled "license", and single spaces replacing everything except letters, digits, "+" and the dots in version numbers.
The wording comes from the licences' own public notices, and the licence names are SPDX identifiers.
"""

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of sentence ids that identifies a licence when they appear consecutively and in order.

    An id that ends in "?" is optional.
    """

    license: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class LicenseCatalog:
    """The keywords, sentence patterns and rules used to detect licences.

    Attributes:
        keywords: Case-insensitive prefilter. Every known sentence contains one of these; other sentences are skipped.
        sentences: Patterns keyed by sentence id. A sentence gets the id of the first pattern that it matches.
        rules: A rule consumes the sentences that it matches, so longer and more specific rules come first.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]


_KEYWORDS = (
    "licen",
    "under",
    "covered",
    "governed",
    "right",
    "software",
    "redistrib",
    "warranty",
    "domain",
    "gnu",
)

# Phrases that apply a licence to the work, as opposed to merely mentioning one.
_GRANT_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|shared) under"
    r"|(?:covered|governed) by|license is|^license|spdx license identifier|modify it under)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)

# The GNU licences: identifier, name and versions.
_GNU_LICENSES = (
    ("AGPL", "affero general public", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public", ("2.1", "2.0", "3.0")),
    ("GPL", "general public", ("2.0", "3.0")),
)

# The elements and versions of the Creative Commons licences.
_CC_ELEMENTS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_VARIANTS = (("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ())
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        rf"(?:version |v ?)?{major}"
        + (r"(?:\.0)?" if minor == "0" else rf"\.{minor}")
        + r"(?![.\d])"
    )


def _build_license_name_patterns() -> dict[str, str]:
    """Return the name pattern for each licence that can be granted in a single sentence."""
    patterns = {}
    for short_name, long_name, versions in _GNU_LICENSES:
        name = f"(?:gnu )?(?:{long_name} license(?: {short_name.lower()})?|{short_name.lower()})"
        for version in versions:
            versioned = f"{name}(?: as published by the free software foundation)?(?: either)? ?{_build_version_pattern(version)}"
            patterns[f"{short_name}-{version}-or-later"] = (
                rf"{versioned}(?:\+|(?: of the license)? or (?:\w+ ){{0,4}}later)"
            )
            patterns[f"{short_name}-{version}-only"] = versioned
        # A notice that does not specify a version allows any version.
        patterns[
            f"{short_name}-{'1.0' if short_name == 'GPL' else min(versions)}-or-later#any"
        ] = rf"{name}\b"
    for variant, version in product(_CC_VARIANTS, _CC_VERSIONS):
        elements = "".join(f" {_CC_ELEMENTS[element]}" for element in variant)
        pattern = f"(?:creative commons|cc) (?:attribution|by){elements}(?: license)? {_build_version_pattern(version)}"
        patterns["-".join(["CC-BY", *variant, version])] = pattern
    return patterns | {
        "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero)\b",
        "Apache-2.0": f"apache(?: software)?(?: license)? {_build_version_pattern('2.0')}",
        "MPL-2.0": f"(?:mozilla public license|mpl) {_build_version_pattern('2.0')}",
        "EPL-2.0": f"(?:eclipse public license|epl) {_build_version_pattern('2.0')}",
        "EPL-1.0": f"(?:eclipse public license|epl) {_build_version_pattern('1.0')}",
        "BSL-1.0": f"(?:boost software license|bsl) {_build_version_pattern('1.0')}",
        "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)\b",
        "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b",
        "MIT": r"(?:mit|expat)\b",
        "ISC": r"isc\b",
        "Zlib": r"zlib\b",
        "Unlicense": r"unlicense\b",
    }


# The clauses of licences that are quoted in full, and the sentences that accompany notices.
_CLAUSE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without"
    " fee is hereby granted provided that the above copyright notice",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-credit": "this product includes software developed by",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "mpl-notice": f"this source code form is subject to the terms of the mozilla public license {_build_version_pattern('2.0')}",
    "apache-copy": "you may obtain a copy of the license at",
    "gnu-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-copy": "you should have received a copy of the gnu",
    "as-is": r"\bsoftware .{0,80}\b(?:provided|distributed) .{0,80}\bas is\b",
    "public-domain": r"\b(?:this \w+ is in|(?:released|placed|dedicated) (?:in|into|to)) the public domain\b",
    "all-rights-reserved": r"\ball rights reserved\b",
    "copyright": r"^copyright (?:c )?\d{4}\b",
}

# Negated grants are matched first, and no rule uses them.
_NEGATION_PATTERN = r"\b(?:not|never|no longer|\w+n t) (?:be |been |yet )?(?:\w+ed|available) (?:under|by|in|into|to)\b"

_BSD_BASE_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
_FULL_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        (
            *_BSD_BASE_CLAUSES,
            "bsd-advertising",
            "bsd-credit?",
            "bsd-endorsement",
            "as-is?",
        ),
    ),
    LicenseRule("BSD-3-Clause", (*_BSD_BASE_CLAUSES, "bsd-endorsement", "as-is?")),
    LicenseRule("BSD-2-Clause", (*_BSD_BASE_CLAUSES, "as-is")),
    LicenseRule("MIT", ("mit-grant", "mit-notice", "as-is?")),
    LicenseRule("MIT-0", ("mit-grant", "as-is")),
    LicenseRule("ISC", ("isc-grant", "as-is?")),
    LicenseRule("MPL-2.0", ("mpl-notice",)),
    LicenseRule("Unlicense", ("unlicense-grant",)),
)


def build_standard_catalog() -> LicenseCatalog:
    """Build a catalog of common software and content licences, public-domain and all-rights-reserved notices.

    "All rights reserved" immediately before a grant is treated as part of its copyright line and is not reported.
    """
    notices = {
        f"under-{name}": _GRANT_PATTERN + pattern
        for name, pattern in _build_license_name_patterns().items()
    }
    notice_rules = (
        LicenseRule(notice.removeprefix("under-").removesuffix("#any"), (notice,))
        for notice in notices
    )
    grant_rules = (
        LicenseRule(rule.license, ("all-rights-reserved?", *rule.sentences))
        for rule in (*_FULL_TEXT_RULES, *notice_rules)
    )
    return LicenseCatalog(
        keywords=_KEYWORDS,
        sentences={"denial": _NEGATION_PATTERN} | notices | _CLAUSE_PATTERNS,
        rules=(
            *grant_rules,
            LicenseRule("LicenseRef-Public-Domain", ("public-domain",)),
            LicenseRule("LicenseRef-All-Rights-Reserved", ("all-rights-reserved",)),
        ),
    )
