"""Match skills in text.

A skill matches where it occurs literally with no ``a-z`` or ``0-9`` directly before or after it.
"""

import json
from collections.abc import Collection, Sequence
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_CHARACTERS = frozenset(ascii_lowercase + digits)
_SEPARATOR_PATTERN = "[^a-z0-9]+"
_START_BOUNDARY = "(?<![a-z0-9])"
_END_BOUNDARY = "(?![a-z0-9])"


def _escape_regex(text: str) -> str:
    return "".join(c if c in _TOKEN_CHARACTERS else rf"\x{{{ord(c):x}}}" for c in text)


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a trie regex from sorted, distinct terms.

    The regex tests each shared prefix once and prefers the longest match.
    """
    prefix = commonprefix(terms)
    if len(terms) == 1:
        return _escape_regex(prefix)
    suffixes = (term[len(prefix) :] for term in terms)
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, lambda suffix: suffix[:1])
    ]
    return f"{_escape_regex(prefix)}(?:{'|'.join(reversed(branches))})"


def _find_prefix_skills(skill: str, skills: Collection[str]) -> list[str]:
    """Return skills that are whole-token prefixes of ``skill``, e.g. "power" for "power bi"."""
    boundaries = (
        i for i, character in enumerate(skill) if character not in _TOKEN_CHARACTERS
    )
    return [skill[:end] for end in boundaries if skill[:end] in skills]


def find_skills(text: Column, skills: Collection[str]) -> Column:
    """Return the distinct ``skills`` found in lowercased text, sorted by code point.

    The text is scanned once, regardless of the number of skills. The regex uses a lookahead so
    that overlapping skills all match. It captures the longest skill at each position; shorter
    skills starting at the same position are added from a precomputed prefix map.
    """
    skills = frozenset(skills)
    if not skills:
        return F.array().cast("array<string>")
    pattern = (
        f"{_START_BOUNDARY}(?=({_build_trie_pattern(sorted(skills))}){_END_BOUNDARY})"
    )
    matches = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))
    implied_skills = {
        skill: [skill, *prefix_skills]
        for skill in sorted(skills)
        if (prefix_skills := _find_prefix_skills(skill, skills))
    }
    if implied_skills:
        prefix_map = F.from_json(
            F.lit(json.dumps(implied_skills)), "map<string, array<string>>"
        )
        expanded = F.transform(
            matches, lambda s: F.coalesce(F.try_element_at(prefix_map, s), F.array(s))
        )
        matches = F.array_distinct(F.flatten(expanded))
    return F.sort_array(matches)


def tokens(text: Column) -> Column:
    """Split lowercased text into distinct ``[a-z0-9]+`` tokens, always including ``''``."""
    return F.array_distinct(F.split(F.concat(F.lit(" "), text), _SEPARATOR_PATTERN))


def anchor_token(skill: Column) -> Column:
    """Return the skill's longest token, which any text matching the skill must contain."""
    tokens_with_length = F.transform(
        tokens(skill), lambda t: F.struct(F.length(t), t.alias("token"))
    )
    return F.array_max(tokens_with_length)["token"]


def has_skill(text: Column, skill: Column) -> Column:
    """Check whether lowercased text contains the skill in the same row's ``skill`` column."""
    escaped = F.regexp_replace(skill, r"\p{Punct}", r"\\$0")
    return F.regexp_like(
        text, F.concat(F.lit(_START_BOUNDARY), escaped, F.lit(_END_BOUNDARY))
    )
