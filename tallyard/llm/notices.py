"""License detection using cosine similarity of sparse TF-IDF vectors over unigrams and bigrams.

Terms are weighted by inverse frequency across licenses, so shared boilerplate contributes little. Cosine similarity is
insensitive to a single changed number, so a match must also have the same license name and version as its template.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np

from tallyard.llm.batches import BoundedCache
from tallyard.llm.license_templates import NAMES, RIGHTS_RESERVED
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN = "unknown"

# Keywords that mark a line as part of a license notice.
LICENSE_KEYWORDS = (
    "(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant|disclaimer|endorse"
    "|public domain|free software|creative commons|cc0 1|cc[ -]by"
)

# Phrases that declare a license, and phrases that negate one.
_LICENSE_CLAIM_PATTERN = re.compile(
    r"(?i)SPDX-License-Identifier|(licen[cs]ed|released|distributed|published)\W+under\b"
    r"|permission\W+is\W+(hereby\W+)?granted|redistribution\W+and\W+use"
)
_NEGATION_PATTERN = re.compile(
    r"(?i)(\bnot|\bnever|no longer|n't)\s+(\w+\s+)?(licen[cs]ed|released|under|covered|subject)\b"
)

# Stop words ignored when comparing license names.
_OPTIONAL_WORDS = frozenset(
    "the license version international unported universal".split()
)

# Maximum consecutive lines without a keyword in a notice, and maximum paragraphs that one license's text can span.
_NOTICE_GAP, _MOST_PARAGRAPHS = 4, 7

_KEYWORD_PATTERN = re.compile(LICENSE_KEYWORDS)
_LINE_PATTERN = re.compile("^.*$", re.MULTILINE)
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+(?=[A-Z])")
_VERSIONED_TERM_PATTERN = re.compile(r"(\D+) \d(\.\d+)*")
_SPDX_TAG_PATTERN = re.compile(
    r"(?i)SPDX-License-Identifier:[\s(]*([\w.-]*?\w)(?:-only|-or-later)?\.?(?![\w.-])"
)
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "noderivs": "noderivatives",
}

Span = tuple[int, int]


class TemplateIndex:
    """An inverted index of the templates' L2-normalized TF-IDF vectors."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self._licenses = [name for name, _ in templates]
        self._names = {
            name: _extract_name_terms(name, *NAMES.get(name, ()))
            for name in self._licenses
        }
        self._marks = [
            _extract_name_terms(text) & self._names[name] for name, text in templates
        ]
        self._min_similarity = min_similarity
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term) for name, text in templates for term in extract_terms(text)
            }
        )
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: math.log(1 + n_licenses / count) for term, count in doc_freqs.items()
        }
        self._unseen_idf = math.log(1 + n_licenses) / 2
        postings = defaultdict(list)
        for template_idx, (_, text) in enumerate(templates):
            for term, weight in self.vector(text).items():
                postings[term].append((template_idx, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries, strict=True)))
            for term, entries in postings.items()
        }
        # Cache matches, since a few distinct notices account for most occurrences in any corpus.
        self._best_match = BoundedCache(
            self._match, capacity=10_000, longest=2000
        ).__getitem__

    def vector(self, text: str) -> dict[str, float]:
        """Return the L2-normalized TF-IDF vector of a text.

        Out-of-vocabulary terms, mostly copyright holders' names, get half the maximum IDF.
        """
        counts = Counter(extract_terms(text))
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unseen_idf)
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, passage: str) -> np.ndarray:
        """Return the cosine similarity of a passage to each template."""
        scores = np.zeros(len(self._licenses))
        for term, weight in self.vector(passage).items():
            if term in self._postings:
                template_indices, weights = self._postings[term]
                scores[template_indices] += weight * weights
        return scores

    def identify(self, text: str) -> tuple[str | None, float | None]:
        """Return the first license declared in a text and its similarity, or ``(None, None)`` if there is none.

        Later declarations, such as notices for bundled code, are ignored. The best match among the passages that
        overlap the first declaration is used, so that a license is scored on all its clauses. The license is
        ``UNKNOWN`` if no passage matches, or if the declaration is negated and no other follows. ``RIGHTS_RESERVED``
        is returned only as a fallback.
        """
        fallback = None, None
        for spans in find_notice_candidates(text):
            for start, end in spans:
                similarity, name = self._best_match(text[start:end])
                if name == RIGHTS_RESERVED:
                    fallback = name, max(similarity, fallback[1] or 0)
                elif _NEGATION_PATTERN.search(text, start, end):
                    fallback = (
                        fallback
                        if fallback[0]
                        or not _LICENSE_CLAIM_PATTERN.search(text, start, end)
                        else (UNKNOWN, None)
                    )
                elif name or _LICENSE_CLAIM_PATTERN.search(text, start, end):
                    overlapping = [
                        self._best_match(text[a:b])
                        for a, b in spans
                        if a < end and start < b
                    ]
                    license_matches = [
                        match
                        for match in overlapping
                        if match[1] not in (None, RIGHTS_RESERVED)
                    ]
                    return max(license_matches, default=(None, UNKNOWN))[::-1]
        return fallback

    def _match(self, passage: str) -> tuple[float | None, str | None]:
        """Return the similarity and license of the best template that passes the threshold, name and version checks."""
        non_negated_text = " ".join(
            sentence
            for sentence in _SENTENCE_END_PATTERN.split(passage)
            if not _NEGATION_PATTERN.search(sentence)
        )
        scores = self.cosines(non_negated_text)
        for template_idx in sorted(
            np.flatnonzero(scores >= self._min_similarity), key=lambda i: -scores[i]
        ):
            if self._agrees(non_negated_text, template_idx):
                return (
                    round(float(scores[template_idx]), 6),
                    self._licenses[template_idx],
                )
        return None, None

    def _agrees(self, passage: str, template_idx: int) -> bool:
        """Check that a passage has all the template's license name terms and no conflicting version or SPDX id."""
        name = self._licenses[template_idx]
        required_terms = self._marks[template_idx]
        terms = _extract_name_terms(passage)
        spdx_tag = _SPDX_TAG_PATTERN.search(passage)
        versions = {
            term
            for term in terms
            if (match := _VERSIONED_TERM_PATTERN.fullmatch(term))
            and match[1] in required_terms
        }
        return (
            required_terms <= terms
            and versions <= self._names[name]
            and (not spdx_tag or spdx_tag[1].lower() == name.lower())
        )


def extract_terms(text: str, stop_words: frozenset[str] = frozenset()) -> list[str]:
    """Tokenize a text into normalized words and version numbers, and return their unigrams and bigrams."""
    words = [
        _CANONICAL_SPELLINGS.get(token, token.removesuffix(".0"))
        for token in _TOKEN_PATTERN.findall(text.lower())
    ]
    words = [word for word in words if word not in stop_words]
    return words + [f"{first} {second}" for first, second in pairwise(words)]


def find_notice_candidates(text: str) -> Iterator[list[Span]]:
    """Yield the candidate spans for each block of keyword lines, sorted by end offset and then shortest first.

    Candidates are the whole block, each paragraph alone and with the next few, and their sentences, lines and adjacent
    line pairs. Sentences that negate a license are never split.
    """
    lines = [line.span() for line in _LINE_PATTERN.finditer(text)]
    keyword_lines = [
        i for i, line in enumerate(lines) if _KEYWORD_PATTERN.search(text, *line)
    ]
    for block in (
        np.split(
            keyword_lines, np.flatnonzero(np.diff(keyword_lines) > _NOTICE_GAP + 1) + 1
        )
        if keyword_lines
        else ()
    ):
        notice = lines[block[0] : block[-1] + 1 + _NOTICE_GAP]
        line_groups = groupby(
            notice, lambda line: bool(_TOKEN_PATTERN.search(text, *line))
        )
        paragraphs = [list(group) for has_words, group in line_groups if has_words]
        spans = {(notice[0][0], lines[block[-1]][1]), (notice[0][0], notice[-1][1])}
        for i, paragraph in enumerate(paragraphs):
            spans.update(
                (paragraph[0][0], last[-1][1])
                for last in paragraphs[i : i + _MOST_PARAGRAPHS]
            )
            spans.update(_parts(text, paragraph))
        yield sorted(
            (span for span in spans if _KEYWORD_PATTERN.search(text, *span)),
            key=lambda span: (span[1], -span[0]),
        )


def _parts(text: str, lines: list[Span]) -> list[Span]:
    def split_sentences(start: int, end: int) -> list[Span]:
        return list(
            pairwise(
                [
                    start,
                    *[
                        boundary.end()
                        for boundary in _SENTENCE_END_PATTERN.finditer(text, start, end)
                    ],
                    end,
                ]
            )
        )

    sentences = split_sentences(lines[0][0], lines[-1][1])
    negated_spans = [
        sentence for sentence in sentences if _NEGATION_PATTERN.search(text, *sentence)
    ]
    fragments = [*lines, *[(start, end) for (start, _), (_, end) in pairwise(lines)]]
    fragments += [sentence for line in lines for sentence in split_sentences(*line)]
    return sentences + [
        (start, end)
        for start, end in fragments
        if not any(a < end and start < b for a, b in negated_spans)
    ]


def _extract_name_terms(*texts: str) -> set[str]:
    return {term for text in texts for term in extract_terms(text, _OPTIONAL_WORDS)}
