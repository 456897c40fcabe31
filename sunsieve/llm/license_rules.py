"""Sentence patterns for public licence notices, and rules that map their sequences to licences."""

_CREATIVE_COMMONS = r"(?:cc by|creative commons (?:by|attribution))"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"
_VERSION = r"(?:version |v |(?<=license |_NAMED ))"
_OF_NOTHING_ELSE = r"(?! of (?!the license))"

# Regex patterns by identifier, matched against normalised sentences: lowercase, single-spaced, with
# no punctuation except the dot in a version number, and with "licence" spelled "license". Patterns
# run in order, replacing each match with its uppercase identifier, which later patterns can match.
SENTENCE_PATTERNS = {
    "reserved": r"all rights reserved",
    "public_domain": r"(?:released into|dedicated to|placed in(?:to)?) the public domain",
    "unlicense_grant": r"this is free and unencumbered software",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"distribute this software for any purpose with or without fee is hereby granted",
    "as_is": r"software is provided (?:by [\w ]{1,80} )?as is",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "apache_opening": r"terms and conditions for use reproduction and distribution",
    "gpl3_opening": r"general public license is a free copyleft license for software and other",
    "gnu_opening": r"permitted to copy and distribute verbatim copies of this license document",
    "gpl_closing": r"general public license instead of this license",
    "lgpl_closing": r"a library for tweaking knobs",
    "cc0_named": r"creative commons (?:cc0|zero)|cc0",
    "mit_named": r"mit",
    "isc_named": r"isc",
    "bsd2_named": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "bsd3_named": r"bsd 3 clause|3 clause bsd|new bsd",
    "apache_named": r"apache",
    "mpl_named": r"mozilla public license(?: mpl)?|mpl",
    "epl_named": r"eclipse public license(?: epl)?|epl",
    "lgpl_named": r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
    "agpl_named": r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)",
    "gpl_named": r"(?:gnu )?(?:general public license(?: gpl)?|gpl)",
    "gfdl_named": r"gnu free documentation license(?: gfdl)?|gfdl",
    "cc_by_nc_sa_named": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc_by_nc_nd_named": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "cc_by_nc_named": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
    "cc_by_sa_named": rf"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "cc_by_nd_named": rf"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "cc_by_named": _CREATIVE_COMMONS,
    "version_2_1": rf"{_VERSION}2\.1{_OF_NOTHING_ELSE}",
    "version_2": rf"{_VERSION}2(?:\.0)?{_OF_NOTHING_ELSE}",
    "version_3": rf"{_VERSION}3(?:\.0)?{_OF_NOTHING_ELSE}",
    "or_later": r"or (?:at your option )?(?:any )?later(?: version)?",
}
# Identifiers that apply only to the licence named before them in the same sentence.
VERSION_QUALIFIER = r"version_\w+|or_later"

_NAME = r" [A-Z0-9_]+_NAMED"
_AFTER_NAME = (
    r"(?<=_NAMED|_[123]|_LATER)(?: (?:licenses?|only|international|unported|[\d.]+)\b)*"
)
_UNDER = r" under(?: either(?: of)?)?(?: the terms(?: and conditions)? of)?(?: either| both)?"
_MONTH = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"

# Contexts that distinguish a licence declaration from a passing mention: a list continuation, a
# grant or its negation, or the title of a full licence text. These patterns run after all of the
# above and consume the preceding space.
CONTEXT_PATTERNS = {
    "also": (
        rf"{_AFTER_NAME}(?: with [\w. ]{{1,40}}? exception(?: [\d.]+)?)?(?: and| n?or| with)*"
        rf"(?: at your option)?(?:{_UNDER})?(?: the| an?)?(?={_NAME})"
    ),
    "also other_named": rf"{_AFTER_NAME}(?<=spdx [\w. ]{{1,200}}) (?:and|or) [a-z]\w*",
    "grant": (
        r"(?: (?:(?:re)?licensed|released|distributed|available|published|provided|modify it"
        rf"|this document)(?: to you)?{_UNDER}| governed by| subject to the terms of"
        rf"| license(?: identifier)?)(?: the| an?)?(?={_NAME})"
    ),
    "denied": (
        r"(?: (?:not|never|no longer|neither|nor|cannot|[a-z]+n t)(?! only)"
        r"(?: (?:to|be|been|being|yet|ever|[a-z]+ly))*| (?:nothing|none|no part)(?: [a-z]+){0,6})"
        r"(?= GRANT| PUBLIC_DOMAIN)"
    ),
    "title": (
        rf"^(?: the)?(?={_NAME}(?: license)?(?: VERSION_\w+)?(?: license)?(?: ALSO{_NAME})?"
        rf"(?:$| copyright))|(?<!GRANT|ALSO)(?={_NAME}(?: license)? (?:VERSION_\w+|version [\d.]+)"
        rf"(?: \d+)? {_MONTH} \d{{4}})"
    ),
}

# Prefilter: a sentence is matched only if it contains one of these substrings (case-insensitive).
LEGAL_WORDS = (
    "licen",
    "rights",
    "terms",
    "domain",
    "permission",
    "distribut",
    "software",
    "released",
    "published",
    "available",
    "provided",
    "governed",
    "disclaims",
)

# Licences (mostly SPDX identifiers) and their sentence sequences; "?" marks an optional sentence
# and "..." is a wildcard. A rule consumes the sentences it matches, so more specific rules come
# first: a full licence text mentions other licences and ends with a sample notice.
RULES = (
    ("GPL-3.0-only", "title gpl_named version_3 gnu_opening ... gpl_closing"),
    ("GPL-2.0-only", "title gpl_named version_2 gnu_opening ... gpl_closing"),
    ("LGPL-2.1-only", "title lgpl_named version_2_1 gnu_opening ... lgpl_closing"),
    (
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary as_is?"),
    ("BSD-3-Clause", "bsd3_named"),
    ("BSD-2-Clause", "bsd2_named"),
    ("MIT", "mit_grant mit_notice as_is?"),
    ("MIT-0", "mit_grant as_is"),
    ("MIT", "mit_named"),
    ("ISC", "isc_grant as_is?"),
    ("ISC", "isc_named"),
    ("Apache-2.0", "apache_named version_2"),
    ("Apache-2.0", "apache_named? apache_opening"),
    ("Apache", "apache_named"),
    ("MPL-2.0", "mpl_named version_2"),
    ("MPL", "mpl_named"),
    ("EPL-2.0", "epl_named version_2"),
    ("EPL", "epl_named"),
    ("AGPL-3.0-or-later", "agpl_named version_3 or_later"),
    ("AGPL-3.0-only", "agpl_named version_3"),
    ("AGPL", "agpl_named"),
    ("LGPL-3.0-or-later", "lgpl_named version_3 or_later"),
    ("LGPL-3.0-only", "lgpl_named version_3"),
    ("LGPL-2.1-or-later", "lgpl_named version_2_1 or_later"),
    ("LGPL-2.1-only", "lgpl_named version_2_1"),
    ("LGPL", "lgpl_named"),
    ("GPL-3.0-or-later", "gpl_named version_3 or_later"),
    ("GPL-3.0-only", "gpl_named version_3"),
    ("GPL-2.0-or-later", "gpl_named version_2 or_later"),
    ("GPL-2.0-only", "gpl_named version_2"),
    ("GPL-3.0-only", "gpl_named? gnu_opening? gpl3_opening"),
    ("GPL", "gpl_named"),
    ("GFDL", "gfdl_named"),
    ("CC-BY-NC-SA", "cc_by_nc_sa_named"),
    ("CC-BY-NC-ND", "cc_by_nc_nd_named"),
    ("CC-BY-NC", "cc_by_nc_named"),
    ("CC-BY-ND", "cc_by_nd_named"),
    ("CC-BY-SA", "cc_by_sa_named"),
    ("CC-BY", "cc_by_named"),
    ("CC0-1.0", "cc0_named"),
    ("Unlicense", "unlicense_grant public_domain"),
    ("Public-Domain", "public_domain"),
    ("Other", "other_named"),
)
RESERVED = "All-Rights-Reserved"

# Licence categories, most restrictive first, each with a regex over the licence names above.
CATEGORIES = {
    "proprietary": RESERVED,
    "restricted": r"CC-BY-N",
    "copyleft": r"GPL|GFDL|MPL|EPL|CC-BY-SA",
    "unknown": r"Other",
    "permissive": r"BSD|MIT|ISC|Apache|CC-BY",
    "public_domain": r"CC0|Unlicense|Public-Domain",
}
