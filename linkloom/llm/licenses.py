"""License detection using a positional inverted index of each license template's rarest words."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.arrays import (
    is_run_start,
    build_list_array,
    sizes_to_offsets,
    ranges,
    build_struct_array,
)
from linkloom.llm.columns import make_text_udf, with_struct_fields
from linkloom.llm.license_templates import TEMPLATES, LicenseTemplate
from linkloom.llm.text import ALPHANUMERIC_BYTES, ByteStringArray, Words

MIN_COVERAGE = 0.75
SLACK = 6
# A mention of a license name is weaker evidence than the full notice.
MENTION_SCORE = 0.5

_SCAN_SCHEMA = (
    "n_words long, score double, licenses"
    " array<struct<label: string, template: string, start: long, end: long, score: double>>"
)
_ROUNDING_TOLERANCE = 1e-6
_STARTS_PER_BATCH = 2048


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    slack: int = SLACK,
    text: str = "text",
) -> DataFrame:
    """Add ``licenses`` (template matches by position), their maximum ``score``, and ``n_words``.

    Text is tokenized into alphanumeric words, with A-Z lowercased. Each match has the template's
    ``label`` and name, a half-open word range and a score. A notice matches if all its key phrases
    are present and at least ``min_coverage`` of its IDF weight is within ``slack`` words of the
    expected position; that coverage is its score. A mention must match exactly and scores 0.5.

    Texts without a match, including null and empty ones, get no licenses and a score of 0. Each
    row is scanned independently and without truncation. Existing output columns are overwritten,
    and empty input produces empty output.
    """
    index = LicenseIndex(templates, min_coverage, slack)
    return with_struct_fields(docs, make_text_udf(index.scan, _SCAN_SCHEMA)(text))


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs, with normalized IDF weights and key phrase positions."""

    words: np.ndarray
    weights: np.ndarray
    key_phrases: Sequence[slice]
    min_coverage: float
    slack: int
    full_score: float

    def rare_places(self) -> np.ndarray:
        """Return the positions of the highest-IDF words.

        Together they cover at least twice the weight that a match is allowed to miss.
        """
        positions = np.argsort(-self.weights, kind="stable")
        cutoff = np.searchsorted(
            np.cumsum(self.weights[positions]), 2 * (1 - self.min_coverage)
        )
        return positions[: max(2, cutoff + 1)]

    def verify(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Score each candidate start within its file bounds ``[low, high)``; 0 means no match."""
        offsets = np.arange(-self.slack, self.slack + 1)[:, None] + np.arange(
            len(self.words)
        )
        positions = starts[:, None, None] + offsets
        is_equal = word_ids.take(positions, mode="clip") == self.words
        is_equal &= (positions >= low[:, None, None]) & (
            positions < high[:, None, None]
        )
        coverage = np.minimum(is_equal.any(axis=1) @ self.weights, 1).round(9)
        is_match = coverage >= self.min_coverage
        for phrase in self.key_phrases:
            is_match &= is_equal[:, :, phrase].all(axis=2).any(axis=1)
        return is_match * coverage * self.full_score


class LicenseIndex:
    """An inverted index mapping each template's rarest words to their positions in it."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, slack: int
    ):
        tokenized = [_tokenize(template.text) for template in templates]
        if not (tokenized and all(tokenized) and 0 < min_coverage <= 1 and slack >= 0):
            raise ValueError(
                "need templates with words, 0 < min_coverage <= 1 and slack >= 0"
            )
        doc_freq = Counter(word for words in tokenized for word in dict.fromkeys(words))
        word_to_id = {word: word_id for word_id, word in enumerate(doc_freq)}
        self._templates = templates
        self._vocabulary = pa.array(doc_freq, pa.large_binary())
        self._patterns, postings = [], []
        for template, words in zip(templates, tokenized):
            idf = np.log1p([len(templates) / doc_freq[word] for word in words])
            params = (
                (min_coverage, slack, 1.0)
                if template.key_phrases
                else (1.0, 0, MENTION_SCORE)
            )
            phrases = [_locate_phrase(phrase, words) for phrase in template.key_phrases]
            word_ids = np.array([word_to_id[word] for word in words])
            pattern = _CompiledTemplate(
                word_ids, idf / idf.sum(), phrases or [slice(None)], *params
            )
            postings += [
                (word_ids[pos], len(self._patterns), pos)
                for pos in pattern.rare_places()
            ]
            self._patterns.append(pattern)
        posting_word_ids, self._posted_pattern, self._posted_place = np.array(
            sorted(postings)
        ).T
        # Reserve one extra ID, with no postings, for out-of-vocabulary words.
        self._postings = sizes_to_offsets(
            np.bincount(posting_word_ids, minlength=len(word_to_id) + 1)
        )

    def scan(self, texts: ByteStringArray) -> pa.Array:
        """Return the word count, best score and license matches for each file in a batch."""
        words = texts.lower().words(ALPHANUMERIC_BYTES)
        word_ids = pc.index_in(words.spelled().to_arrow(), self._vocabulary)
        word_ids = word_ids.fill_null(len(self._vocabulary)).to_numpy()
        counts = np.diff(self._postings)[word_ids]
        indexed = np.flatnonzero(counts)
        postings = ranges(self._postings[word_ids[indexed]], counts[indexed])
        hits = np.repeat(indexed, counts[indexed])
        positions = self._posted_place[postings]
        pattern_ids = self._posted_pattern[postings]
        results = []
        for pattern_id, pattern in enumerate(self._patterns):
            mask = pattern_ids == pattern_id
            file_idx, start, end, score = _find_matches(
                pattern, words, word_ids, hits[mask], positions[mask]
            )
            results.append(
                (file_idx, np.full(len(file_idx), pattern_id), start, end, score)
            )
        file_idx, template_idx, start, end, score = map(np.concatenate, zip(*results))
        matches = build_struct_array(
            label=pa.array(template.label for template in self._templates).take(
                template_idx
            ),
            template=pa.array(template.name for template in self._templates).take(
                template_idx
            ),
            start=start,
            end=end,
            score=score,
        )
        best_scores = np.zeros(len(texts))
        np.maximum.at(best_scores, file_idx, score)
        licenses = build_list_array(
            file_idx, len(texts), matches.take(np.lexsort((start, file_idx)))
        )
        return build_struct_array(
            n_words=words.counts, score=best_scores, licenses=licenses
        )


def _find_matches(
    pattern: _CompiledTemplate,
    words: Words,
    word_ids: np.ndarray,
    hits: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the file index, start, end and score of a pattern's matches, given its index hits.

    Postings are intersected by the template start position that each hit implies. A candidate
    start is verified only if the unindexed words could still bring it up to the minimum coverage.
    """
    file_idx, start = words.owner[hits], hits - positions
    start_key = start + file_idx * (len(pattern.words) + 2 * pattern.slack)
    order = np.argsort(start_key)
    file_idx, start, start_key = file_idx[order], start[order], start_key[order]
    cum_weight = np.append(0, np.cumsum(pattern.weights[positions[order]]))
    first, last = np.searchsorted(
        start_key, [start_key - pattern.slack, start_key + pattern.slack + 1]
    )
    min_weight = (
        pattern.min_coverage
        - 1
        + pattern.weights[pattern.rare_places()].sum()
        - _ROUNDING_TOLERANCE
    )
    candidates = np.flatnonzero(
        is_run_start(start_key) & (cum_weight[last] - cum_weight[first] >= min_weight)
    )
    votes = np.searchsorted(start_key, start_key[candidates], "right") - candidates
    file_idx, start, start_key = (
        file_idx[candidates],
        start[candidates],
        start_key[candidates],
    )

    low = words.offsets[file_idx]
    high = words.offsets[file_idx + 1]
    batches = np.array_split(np.arange(len(start)), len(start) // _STARTS_PER_BATCH + 1)
    score = np.concatenate(
        [pattern.verify(word_ids, start[idx], low[idx], high[idx]) for idx in batches]
    )
    # An edited notice can match at several nearby starts; report only the best of each cluster.
    verified = np.flatnonzero(score)
    cluster = np.cumsum(np.diff(start_key[verified], prepend=0) > 2 * pattern.slack)
    best = verified[np.lexsort((-votes[verified], -score[verified], cluster))][
        is_run_start(cluster)
    ]
    start, end = np.clip([start, start + len(pattern.words)], low, high) - low
    return file_idx[best], start[best], end[best], score[best]


def _tokenize(text: str) -> list[bytes]:
    return (
        ByteStringArray.of(pa.array([text]))
        .lower()
        .words(ALPHANUMERIC_BYTES)
        .spelled()
        .to_arrow()
        .to_pylist()
    )


def _locate_phrase(phrase: str, words: list[bytes]) -> slice:
    phrase_words = _tokenize(phrase)
    for start in range(len(words)):
        if words[start : start + len(phrase_words)] == phrase_words:
            return slice(start, start + len(phrase_words))
    raise ValueError(f"the key phrase {phrase!r} is not part of its template")
