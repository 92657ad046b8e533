"""Detect candidate secrets in text and check whether they look like live credentials."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple


class Pattern(NamedTuple):
    """A secret pattern. The last group of `regex` captures a candidate, which needs `min_length` characters or more."""

    regex: re.Pattern
    min_length: int


# A value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": Pattern(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": Pattern(re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": Pattern(re.compile(r"([0-9a-f]{24,})"), 24),
}
# Any other long, random-looking token. It could also be a checksum or a public key.
OPAQUE = "opaque"

_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Any position that is not between two alphanumeric characters.
_WORD_EDGE = re.compile(r"(?<![A-Za-z0-9])|(?![A-Za-z0-9])")
_CHARACTER_RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
# Random Base64 switches between lowercase, uppercase and digits at about 60% of positions; identifiers do not.
_MIN_RUNS_PER_CHARACTER = 0.45
_MIN_BITS_PER_CHARACTER = 2.0
_PLACEHOLDER_WORD = re.compile(
    r"(?i)example|sample|dummy|placeholder|redacted|change_?me|your[_-]|x{5}"
)


class Candidate(NamedTuple):
    """A possible secret, spanning code points `start` (inclusive) to `stop` (exclusive)."""

    kind: str
    start: int
    stop: int


class Match(NamedTuple):
    """A full pattern match, from `start` to the end of its `candidate`. An assignment starts at its keyword."""

    start: int
    candidate: Candidate


def looks_live(value: str) -> bool:
    """Return False if `value` contains a placeholder keyword, has low entropy, or is mostly sequential characters."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    n_sequential = sum(
        ord(current) - ord(previous) == 1 for previous, current in pairwise(value)
    )
    has_min_entropy = (
        -sum(freq * math.log2(freq) for freq in frequencies) >= _MIN_BITS_PER_CHARACTER
    )
    return (
        has_min_entropy
        and 4 * n_sequential < 3 * len(value)
        and not _PLACEHOLDER_WORD.search(value)
    )


def _find_pattern_matches(text: str) -> Iterator[Match]:
    for kind, (regex, min_length) in PATTERNS.items():
        for match in regex.finditer(text):
            if len(match[regex.groups]) >= min_length:
                yield Match(match.start(), Candidate(kind, *match.span(regex.groups)))


def _is_opaque(token: str) -> bool:
    is_mixed_case = token.lower() != token != token.upper()
    return is_mixed_case and len(
        _CHARACTER_RUN.findall(token)
    ) >= _MIN_RUNS_PER_CHARACTER * len(token)


def find_matches(text: str) -> list[Match]:
    """Return all `PATTERNS` matches and the opaque tokens that overlap none of them, ordered by start and then kind.

    Each pattern is searched independently, leftmost first, so matches of different kinds may overlap.
    """
    matches = list(_find_pattern_matches(text))
    is_matched = bytearray(len(text))
    for _, (_, start, stop) in matches:
        is_matched[start:stop] = b"\1" * (stop - start)
    for token in _TOKEN.finditer(text):
        if _is_opaque(token[0]) and is_matched.find(1, *token.span()) < 0:
            matches.append(Match(token.start(), Candidate(OPAQUE, *token.span())))
    return sorted(matches, key=lambda match: match.start)


def find_candidates(text: str) -> list[Candidate]:
    """Return the candidate secrets from `find_matches`, without the keywords they are assigned to."""
    return [match.candidate for match in find_matches(text)]


def find_values(text: str, values: set[str]) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) span of each occurrence of any of `values` that does not begin or end inside a word.

    Values are indexed by prefix, so the text is scanned once regardless of the number of values.
    """
    prefix_length = min(map(len, values))
    lengths_by_prefix = defaultdict(set)
    for value in values:
        lengths_by_prefix[value[:prefix_length]].add(len(value))
    for start in map(re.Match.start, _WORD_EDGE.finditer(text)):
        for length in lengths_by_prefix.get(text[start : start + prefix_length], ()):
            stop = start + length
            if (
                stop <= len(text)
                and _WORD_EDGE.match(text, stop)
                and text[start:stop] in values
            ):
                yield start, stop
