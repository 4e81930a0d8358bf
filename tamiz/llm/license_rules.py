"""Sentence patterns for well-known licenses and notices, and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercased, with "licence" replaced by "license" and each run of non-alphanumeric
characters collapsed to a single space. Licenses are named by their SPDX identifier where one exists.
"""

from typing import NamedTuple

# License categories, ordered from least to most restrictive for reuse.
CATEGORIES = (
    "none",
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# A sentence that matches this but no known sentence pattern is treated as custom license terms.
GENERIC_LICENSE_PATTERN = r" (?:licensed|(?:the|this|a|its) (?:\w+ ){0,5}license|license (?:identifier|agreement)|redistribut\w+) "

# Matches a negated license reference, such as "not licensed under".
NEGATION_PATTERN = r" (?:not|never|no longer|isn t) (?:licensed|released|distributed|available|covered) (?:under|by) "

# In unrecognized sentences, these keywords distinguish a legal negation from prose such as "not covered by snow".
LEGAL_KEYWORD_PATTERN = "licen|copyright|reserved|permission|redistribut|warrant|domain|commons|cc by|cc0|gpl|software"


class LicenseRule(NamedTuple):
    """A license and the ordered sentence ids that identify it. A trailing ``?`` marks a sentence as optional."""

    license: str
    category: str
    sentences: str


_NOTICE_PREFIX = r"(?:under|subject to|governed by|license(?: identifier)?) (?:the |an? )?(?:terms of (?:the )?)?"
_VERSION = r"(?:(?:either )?version |v ?)?"
_PUBLISHER = r"(?:as published by the free software foundation )?"

# GNU license families, mapped to (name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("affero general public license|agpl", ["3.0"]),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ["3.0", "2.1", "2.0"]),
    "GPL": ("general public license|gpl", ["3.0", "2.0"]),
}

# Creative Commons licenses, longest first, mapped to (full name pattern, category).
_CREATIVE_COMMONS_LICENSES = {
    "BY-NC-ND": ("attribution non ?commercial no ?deriv\\w*", "restricted"),
    "BY-NC-SA": ("attribution non ?commercial share ?alike", "restricted"),
    "BY-NC": ("attribution non ?commercial", "restricted"),
    "BY-ND": ("attribution no ?deriv\\w*", "restricted"),
    "BY-SA": ("attribution share ?alike", "copyleft"),
    "BY": ("attribution", "permissive"),
}

# Licenses identified by a one-sentence notice, mapped to (name pattern, category).
_NAMED_LICENSES = {
    "Apache-2.0": (rf"apache (?:software )?(?:license )?{_VERSION}2", "permissive"),
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "BSD-3-Clause": ("(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSL-1.0": ("(?:boost software license|bsl 1 0)", "permissive"),
    "MPL-2.0": (rf"(?:mozilla public license|mpl) {_VERSION}2", "copyleft"),
    "EPL-2.0": (rf"(?:eclipse public license|epl) {_VERSION}2", "copyleft"),
    "CC0-1.0": ("(?:creative commons )?(?:cc0|zero v1)", "public-domain"),
    "Unlicense": ("unlicense", "public-domain"),
}

SENTENCE_PATTERNS = {
    "rights-reserved": "all rights reserved",
    "public-domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "unencumbered": "free and unencumbered software",
    "as-is": r"software is provided (?:by (?:\w+ ){1,10})?as is",
    "or-later": "or (?:at your option )?(?:any )?later",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
}

# The first matching rule consumes its sentences, so a rule must come before any rule it extends.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is?"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice as-is?"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule("Zlib", "permissive", "as-is? zlib-grant zlib-origin"),
    LicenseRule("Unlicense", "public-domain", "unencumbered public-domain as-is?"),
]


def _register_notice_rule(license_id: str, name_pattern: str, category: str) -> None:
    SENTENCE_PATTERNS[f"under-{license_id}"] = _NOTICE_PREFIX + name_pattern
    RULES.append(LicenseRule(license_id, category, f"under-{license_id}"))


def _register_notice_rules() -> None:
    for license_id, (name_pattern, category) in _NAMED_LICENSES.items():
        _register_notice_rule(license_id, name_pattern, category)

    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        base_pattern = f"(?:gnu )?(?:{name_pattern})"
        version_prefix = f" ?{_PUBLISHER}{_VERSION}"
        for version in versions:
            license_id = f"{family}-{version}"
            version_pattern = version.replace(".0", "(?! [1-9] )").replace(".", " ")
            SENTENCE_PATTERNS[f"under-{license_id}"] = (
                _NOTICE_PREFIX + base_pattern + version_prefix + version_pattern
            )
            RULES.append(
                LicenseRule(
                    f"{license_id}-or-later", "copyleft", f"under-{license_id} or-later"
                )
            )
            RULES.append(
                LicenseRule(f"{license_id}-only", "copyleft", f"under-{license_id}")
            )
        _register_notice_rule(
            family, rf"{base_pattern}(?!{version_prefix}\d)", "copyleft"
        )

    for conditions, (full_name_pattern, category) in _CREATIVE_COMMONS_LICENSES.items():
        base_pattern = f"(?:cc|creative commons) (?:{conditions.lower().replace('-', ' ')}|{full_name_pattern})"
        _register_notice_rule(f"CC-{conditions}-4.0", f"{base_pattern} 4 0", category)
        _register_notice_rule(
            f"CC-{conditions}",
            f"{base_pattern}(?! (?:4 0|nc|nd|sa) | non ?comm| no ?deriv| share ?alike)",
            category,
        )

    RULES.append(LicenseRule("Public-Domain", "public-domain", "public-domain"))
    RULES.append(LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"))


_register_notice_rules()
