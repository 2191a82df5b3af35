"""Sentence patterns and matching rules for public licences and their notices."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public",
)

# Case-insensitive substrings that mark a sentence as licence-related even if no pattern matches.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "misrepresented",
    "advertising materials",
    "be reproduced",
    "prohibited",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "gfdl",
    "eupl",
    "odbl",
    "vorbehalten",
    "réservés",
    "reservados",
)

# Common words used as a prefilter; they count only if the sentence also matches a pattern. Any
# match of SENTENCE_PATTERNS contains one of these or a single-word entry of LEGAL_WORDS,
# regardless of punctuation.
TRIGGER_WORDS = (
    "under",
    "terms",
    "governed",
    "covered",
    "granted",
    "software",
    "reproduced",
    "advertising",
    "endorse",
    "altered",
    "gnu",
    "cc",
)

_GRANTS = r"\b(?:under|licensed|license identifier|terms of|governed by|covered by)\b|^license\b"
_CREATIVE_COMMONS = r"\b(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"
_NO_MORE_TERMS = rf"\b(?!(?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)"
_GPL = r"\b(?:gnu (?:general )?public license|gpl)"


def _grant_pattern(*names: str) -> str:
    """Build a regex for a licence grant that contains all the given patterns, in any order."""
    return "^" + "".join(f"(?=.*(?:{pattern}))" for pattern in (*names, _GRANTS))


def _version_pattern(version: int) -> str:
    return rf"(?:\bversion |\bv ?|gpl ?v? ?){version}\b"


# Maps each sentence id to a regex over lowercase text with punctuation removed.
SENTENCE_PATTERNS = {
    "copyright": r"^copyright\b|\bcopyright (?:c )?\d{4}",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "no_reproduction": r"\bno part of this \w+ may be reproduced",
    "no_copying": r"\bunauthori[sz]ed (?:copying|reproduction)(?: \w+){0,12} prohibited",
    "mit_named": _grant_pattern(
        r"\bmit license|(?:\bunder(?: the)?|\bidentifier|^license|\bor) mit\b"
    ),
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_named": _grant_pattern(r"\bisc\b"),
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_named": _grant_pattern(r"\bbsd\b"),
    "bsd_permission": "redistribution and use in source and binary forms with or without modif",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "to endorse or promote products derived from this software without",
    "zlib_named": _grant_pattern(r"\bzlib license|\bidentifier zlib\b"),
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "boost_named": _grant_pattern(r"\bboost software license|\bbsl 1 0\b"),
    "boost_permission": "granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "artistic_named": _grant_pattern(r"\bartistic (?:license|[12] 0)\b"),
    "as_is": "software is provided (?:by .*)?as is",
    "no_liability": "in no event shall .* be liable",
    "apache_named": _grant_pattern(r"\bapache(?: software)?(?: license| 2\b)"),
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_terms": "see the license for the specific language governing permissions",
    "mpl_named": _grant_pattern(r"\bmozilla public license|\bmpl\b"),
    "epl_named": _grant_pattern(r"\beclipse public license|\bepl [12] 0\b"),
    "cddl_named": _grant_pattern(
        r"\bcommon development and distribution license|\bcddl\b"
    ),
    "eupl_named": _grant_pattern(r"\beuropean union public license|\beupl\b"),
    "ofl_named": _grant_pattern(r"\bopen font license|\bofl 1 1\b"),
    "odbl_named": _grant_pattern(r"\bopen database license|\bodbl\b"),
    "odc_by_named": _grant_pattern(
        r"\bopen data commons attribution license|\bodc by\b"
    ),
    "ogl_named": _grant_pattern(r"\bopen government license"),
    "gfdl_named": _grant_pattern(r"\bgnu free documentation license|\bgfdl\b"),
    "agpl_named": _grant_pattern(r"\baffero general public license|\bagpl"),
    "lgpl_named": _grant_pattern(r"\b(?:lesser|library) general public license|\blgpl"),
    "gpl_named": _grant_pattern(_GPL),
    "gpl_version_2": _grant_pattern(_GPL, _version_pattern(2)),
    "gpl_version_3": _grant_pattern(_GPL, _version_pattern(3)),
    "gpl_or_later": _grant_pattern(_GPL, r"any later version|\bor later\b"),
    "gpl_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "gpl_details": "see the gnu (?:\\w+ )?general public license for more details",
    "gpl_copy": "you should have received a copy of the gnu",
    "cc_by": _CREATIVE_COMMONS + _NO_MORE_TERMS,
    "cc_by_sa": _CREATIVE_COMMONS + _SHARE_ALIKE + _NO_MORE_TERMS,
    "cc_by_nd": _CREATIVE_COMMONS + _NO_DERIVATIVES + _NO_MORE_TERMS,
    "cc_by_nc": _CREATIVE_COMMONS + _NON_COMMERCIAL + _NO_MORE_TERMS,
    "cc_by_nc_sa": _CREATIVE_COMMONS + _NON_COMMERCIAL + _SHARE_ALIKE + _NO_MORE_TERMS,
    "cc_by_nc_nd": _CREATIVE_COMMONS
    + _NON_COMMERCIAL
    + _NO_DERIVATIVES
    + _NO_MORE_TERMS,
    "cc_zero": r"\bcc0\b|creative commons zero",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
}

# A sentence matching this pattern is not a grant, even if it names a licence.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer) (?:be |been )?"
    r"(?:licensed|released|distributed|available|published|covered|under|in the public domain)\b"
)


class Rule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it.

    The sentences must appear in order, with no other recognised sentence in between. An id ending
    in ``?`` is optional. A rule without a licence only consumes its sentences, and applies only if
    an earlier rule has already matched a licence in the text.
    """

    license: str | None
    category: str | None
    sentences: str


# Order matters: a matching rule consumes its sentences, so later rules cannot match them.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    Rule("BSD", "permissive", "bsd_named"),
    Rule("MIT", "permissive", "mit_permission mit_notice"),
    Rule("MIT", "permissive", "mit_named"),
    Rule("ISC", "permissive", "isc_permission as_is"),
    Rule("ISC", "permissive", "isc_named"),
    Rule("Zlib", "permissive", "zlib_permission zlib_origin zlib_altered"),
    Rule("Zlib", "permissive", "zlib_named"),
    Rule("BSL-1.0", "permissive", "boost_permission boost_notice"),
    Rule("BSL-1.0", "permissive", "boost_named"),
    Rule("Artistic", "permissive", "artistic_named"),
    Rule("ODC-By", "permissive", "odc_by_named"),
    Rule("OGL", "permissive", "ogl_named"),
    Rule("Apache-2.0", "permissive", "apache_named"),
    Rule(
        "Apache-2.0",
        "permissive",
        "apache_compliance apache_copy? apache_as_is apache_terms",
    ),
    Rule("MPL-2.0", "copyleft", "mpl_named"),
    Rule("EPL", "copyleft", "epl_named"),
    Rule("CDDL", "copyleft", "cddl_named"),
    Rule("EUPL", "copyleft", "eupl_named"),
    Rule("OFL", "copyleft", "ofl_named"),
    Rule("ODbL", "copyleft", "odbl_named"),
    Rule("GFDL", "copyleft", "gfdl_named"),
    Rule("AGPL-3.0", "copyleft", "agpl_named"),
    Rule("LGPL", "copyleft", "lgpl_named"),
    Rule("GPL-3.0-or-later", "copyleft", "gpl_named gpl_version_3 gpl_or_later"),
    Rule(
        "GPL-2.0-or-later",
        "copyleft",
        "gpl_named gpl_version_2 gpl_version_3? gpl_or_later",
    ),
    Rule("GPL-3.0", "copyleft", "gpl_named gpl_version_3"),
    Rule("GPL-2.0", "copyleft", "gpl_named gpl_version_2"),
    Rule("GPL", "copyleft", "gpl_named"),
    Rule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    Rule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    Rule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    Rule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    Rule("CC-BY-SA", "copyleft", "cc_by_sa"),
    Rule("CC-BY", "permissive", "cc_by"),
    Rule("CC0", "public", "cc_zero public_domain?"),
    Rule("Unlicense", "public", "unlicense public_domain"),
    Rule("Public-Domain", "public", "public_domain"),
    # Many open licences start with a copyright line that says "all rights reserved".
    Rule(None, None, "copyright rights_reserved"),
    Rule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    Rule("All-Rights-Reserved", "proprietary", "no_reproduction"),
    Rule("All-Rights-Reserved", "proprietary", "no_copying"),
)
