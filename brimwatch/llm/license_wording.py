"""Licence detection by exact wording, for scans where every result must be traceable to a fixed rule.

Words are case-insensitive runs of ASCII letters and digits, so line wrapping, comment markers and markup are ignored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

from brimwatch.llm.license_matching import (
    UNRECOGNISED,
    LicenseScores,
    extract_spdx_licenses,
)

MIN_JACCARD = Fraction(4, 5)

_WORD = re.compile(r"[A-Za-z0-9]+")


def _normalize_text(text: str) -> str:
    """Return the lowercased words of `text`, space-separated and padded with a space at each end."""
    return f" {' '.join(_WORD.findall(text)).lower()} "


def _shingles(text: str) -> set[tuple[str, str, str]]:
    words = _normalize_text(text).split()
    return set(zip(words, words[1:], words[2:]))


class WordingIndex:
    """Exact-wording licence matcher. `wordings` maps each licence id to its full text and notice."""

    def __init__(self, wordings: Mapping[str, tuple[str, str]]) -> None:
        self._ids = {name.lower(): name for name in wordings}
        self._notices = {
            name: _normalize_text(notice)
            for name, (_, notice) in wordings.items()
            if _WORD.search(notice)
        }
        self._sizes = Counter()
        self._holders = defaultdict(list)
        for name, (full_text, _) in wordings.items():
            for shingle in _shingles(full_text):
                self._sizes[name] += 1
                self._holders[shingle].append(name)

    def of_license_file(self, text: str) -> LicenseScores:
        """Return the licence with the highest Jaccard similarity on three-word shingles, if it meets `MIN_JACCARD`.

        Ties are broken by the smallest licence id.
        """
        shingles = _shingles(text)
        overlaps = Counter(
            name for shingle in shingles for name in self._holders.get(shingle, ())
        )
        scores = {
            name: Fraction(count, len(shingles) + self._sizes[name] - count)
            for name, count in overlaps.items()
        }
        best_id = max(sorted(scores), key=scores.get, default=None)
        return (
            {best_id: float(scores[best_id])}
            if scores.get(best_id, 0) >= MIN_JACCARD
            else {UNRECOGNISED: None}
        )

    def of_other_file(self, text: str) -> LicenseScores:
        """Detect licences from all SPDX tags and complete notices in `text`.

        Fall back to `NOASSERTION` if there are none but the text contains "licensed under".
        """
        normalized = _normalize_text(text)
        scores = {
            name: 1.0 for name, notice in self._notices.items() if notice in normalized
        }
        return scores | extract_spdx_licenses(text, self._ids) or (
            {UNRECOGNISED: None} if " licensed under " in normalized else {}
        )
