"""Licence detection by sparse TF-IDF cosine similarity between text passages and licence templates.

A wrong id is worse than no id, so unrecognised licence terms are always reported as `NOASSERTION`.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from typing import NamedTuple

from brimwatch.llm.license_templates import RIGHTS_RESERVED

# SPDX value for licence terms that are present but not recognised.
UNRECOGNISED = "NOASSERTION"

# Prefilter: only passages containing one of these keywords are compared with the templates.
_LICENSE_KEYWORDS = re.compile(
    r"(?i)licen[cs]|copyright|rights reserved|public domain|unencumbered|permission|redistribut|cc0"
)
_GRANT = re.compile(
    r"\b(licensed under|(released|distributed) under( \S+){1,8} license)\b"
)
_COPYRIGHT_LINE = re.compile(r"(?im)^[^\w\n]*copyright\b.{0,9}\d{4}.{0,80}$")
_TAG = re.compile(r"(?ai)SPDX-License-Identifier:([^\r\n]*)")
_TAGGED_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+-]*")
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SENTENCE_END = re.compile(r"[.!?]\s")

# A title can span up to this many lines and must match closely.
_TITLE_LINES = 3
_MIN_TITLE_SIMILARITY = 0.95
# Licences share so much wording that only a length check can detect truncation or additional terms.
_LENGTH_TOLERANCE = 0.12

Words = tuple[str, ...]
# Maps each detected licence id to its similarity score.
LicenseScores = dict[str, float | None]


class Match(NamedTuple):
    """A match between a passage and a licence template.

    `evidence` is the passage's distinct term count, heavily discounted as `similarity` falls below 1, so a full
    notice outranks a single line within it that names another licence.
    """

    evidence: float
    similarity: float
    license: str
    template_words: int


def extract_spdx_licenses(text: str, known_ids: Mapping[str, str]) -> LicenseScores:
    """Extract licence ids from the SPDX tags in `text`, including compound expressions.

    `known_ids` maps lowercase ids to their canonical form.
    """
    tag_ids = {
        tag_id.lower()
        for tag in _TAG.findall(text)
        for tag_id in _TAGGED_ID.findall(tag)
    } - {"and", "or", "with"}
    return {
        known_ids.get(tag_id, UNRECOGNISED): 1.0 if tag_id in known_ids else None
        for tag_id in tag_ids
    }


def _tokenize(text: str) -> Words:
    return tuple(_WORD.findall(text.lower().replace("licence", "license")))


def _count_terms(words: Words) -> Counter:
    """Count unigrams and bigrams. Bigrams distinguish "version 2" from "version 3" and "BY 4.0" from "BY-NC 4.0"."""
    return Counter(chain(words, pairwise(words)))


def _mentions_version(words: Words, license_id: str) -> bool:
    """Check that the passage names the licence's version, if any, since versions differ by only a few words."""
    version = re.search(r"-(\d+\.\d+)$", license_id)
    return not version or version[1] in words or version[1].removesuffix(".0") in words


class TemplateIndex:
    """Inverted index from terms to licence templates, built from L2-normalized TF-IDF vectors.

    IDF is based on the number of licences that use a term. It is not computed over the corpus, which would
    give the wording of the most common licence the lowest weight.

    Args:
        templates: each licence's full text or title, plus the notices that refer to it.
        full_text_lengths: word counts of the licences whose templates have a title instead of the full text.
        min_similarity: minimum cosine similarity for a passage in a regular file to match a notice.
        min_file_similarity: minimum cosine similarity for an entire licence file to match a licence.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        full_text_lengths: Mapping[str, int] | None = None,
        min_similarity: float = 0.7,
        min_file_similarity: float = 0.9,
    ) -> None:
        self._lengths = full_text_lengths or {}
        self._min_similarity = min_similarity
        self._min_file_similarity = min_file_similarity
        self._ids = {
            f"{name}{suffix}".lower(): name
            for suffix in ("-only", "-or-later", "+", "")
            for name in templates
        }
        term_counts = {
            name: [_count_terms(_tokenize(text)) for text in texts]
            for name, texts in templates.items()
        }
        doc_freqs = Counter(
            term for counters in term_counts.values() for term in set().union(*counters)
        )
        self._rarest = 1 + math.log(max(len(term_counts), 1))
        self._weights = {
            term: self._rarest - math.log(count) for term, count in doc_freqs.items()
        }
        self._templates: list[tuple[str, int]] = []
        self._postings = defaultdict(list)
        for name, counters in term_counts.items():
            for terms, text in zip(counters, templates[name]):
                for term, weight in self._unit_vector(terms).items():
                    self._postings[term].append((len(self._templates), weight))
                self._templates.append((name, len(_tokenize(text))))

    def _unit_vector(self, terms: Counter) -> dict:
        vector = {
            term: (1 + math.log(count)) * self._weights.get(term, self._rarest)
            for term, count in terms.items()
        }
        norm = math.hypot(*vector.values())
        return {term: weight / norm for term, weight in vector.items()}

    def nearest(self, words: Words) -> Match | None:
        """Return the best match by cosine similarity, if any template shares a term and passes the version check."""
        terms = _count_terms(words)
        scores = defaultdict(float)
        for term, weight in self._unit_vector(terms).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        ranked = sorted(
            (min(score, 1.0), *self._templates[template_id])
            for template_id, score in scores.items()
        )
        for similarity, name, word_count in reversed(ranked):
            if _mentions_version(words, name):
                return Match(similarity**4 * len(terms), similarity, name, word_count)
        return None

    def of_license_file(self, text: str) -> LicenseScores:
        """Identify a licence file as a whole. One matching passage in a mostly unknown text is not enough."""
        lines = list(
            filter(None, map(_tokenize, _COPYRIGHT_LINE.sub("", text).splitlines()))
        )
        words = tuple(chain.from_iterable(lines))
        length_matches = partial(math.isclose, len(words), rel_tol=_LENGTH_TOLERANCE)
        match = self.nearest(words)
        if (
            match
            and match.similarity >= self._min_file_similarity
            and length_matches(match.template_words)
        ):
            return {match.license: match.similarity}
        for match in map(self.nearest, accumulate(lines[:_TITLE_LINES])):
            if (
                match
                and match.similarity >= _MIN_TITLE_SIMILARITY
                and length_matches(self._lengths.get(match.license, 0))
            ):
                return {match.license: match.similarity}
        return {UNRECOGNISED: None}

    def of_other_file(self, text: str) -> LicenseScores:
        """Detect licences from all SPDX tags and notices in `text`, reporting unmatched grants as `NOASSERTION`.

        "All rights reserved" often precedes a licence, so it is only reported when nothing else is found.
        """
        if not _LICENSE_KEYWORDS.search(text):
            return {}
        scores = extract_spdx_licenses(text, self._ids)
        lines = _TAG.sub("", text).splitlines()
        matched_lines = set()
        line_words = list(map(_tokenize, lines))
        scored = (
            (self.nearest(passage), indices)
            for passage, indices in self._passages(lines, line_words)
        )
        matches = [
            (match, indices)
            for match, indices in scored
            if match and match.similarity >= self._min_similarity
        ]
        for match, indices in sorted(matches, reverse=True):
            if match.license != RIGHTS_RESERVED and matched_lines.isdisjoint(indices):
                scores.setdefault(match.license, match.similarity)
                matched_lines.update(indices)
        if _GRANT.search(
            " ".join(
                word
                for i, words in enumerate(line_words)
                if i not in matched_lines
                for word in words
            )
        ):
            scores[UNRECOGNISED] = None
        return scores or {
            match.license: match.similarity for match, _ in sorted(matches)
        }

    def _passages(
        self, lines: list[str], line_words: list[Words]
    ) -> Iterator[tuple[Words, list[int]]]:
        """Yield candidate notices, stripped of comment markers and line breaks, with their line indices.

        Candidates are the sentences, lines and paragraphs containing a licence keyword, plus the surrounding blocks of
        lines made up mostly of template vocabulary. Notices can be adjacent, so blocks are also split at every grant.
        """
        keyword_lines = {
            i for i, line in enumerate(lines) if _LICENSE_KEYWORDS.search(line)
        }
        for i in keyword_lines:
            sentences = filter(_LICENSE_KEYWORDS.search, _SENTENCE_END.split(lines[i]))
            yield from (
                (passage, [i])
                for passage in {line_words[i], *map(_tokenize, sentences)}
            )

        def is_legal_wording(words: Words) -> bool:
            return 3 * sum(word in self._weights for word in words) >= 2 * len(words)

        for predicate in (bool, is_legal_wording):
            for is_candidate, block in groupby(
                range(len(lines)), lambda i: predicate(line_words[i])
            ):
                if is_candidate and not keyword_lines.isdisjoint(
                    indices := list(block)
                ):
                    grant_offsets = [
                        offset
                        for offset, i in enumerate(indices)
                        if "licensed" in line_words[i]
                    ]
                    for start, stop in {
                        (0, len(indices)),
                        *pairwise([0, *grant_offsets, len(indices)]),
                    }:
                        segment = indices[start:stop]
                        yield tuple(
                            chain.from_iterable(line_words[i] for i in segment)
                        ), segment
