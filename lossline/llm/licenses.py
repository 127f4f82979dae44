"""Detect licence notices in documents, including reflowed, truncated or lightly reworded ones.

Templates and documents are fingerprinted by winnowing word bigrams (Schleimer, Wilkerson and Aiken, 2003), so any
shared three-word sequence produces a shared fingerprint. Document fingerprints are looked up in an inverted index of
template fingerprints, and each hit votes for a (template, offset) pair. Around each offset with enough votes, a banded
local alignment finds the matched span and its template coverage. If coverage is incomplete, the band is widened to the
maximum possible alignment drift. Each partition is scanned independently, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lossline.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    segment_ids,
    concat_ranges,
)
from lossline.llm.license_templates import TEMPLATES, Template
from lossline.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, iter_text_blocks
from lossline.runtime.bounded import TooLargeError
from lossline.runtime.parallel import ensure_parallelism

GRAM_WORDS, WINDOW_GRAMS = 2, 2
MATCH, MISMATCH, GAP = 2, -1, -1
MAX_TEMPLATE_WORDS = 2_000_000
UNKNOWN_VARIANT = "Unknown-Variant"
# Matches the text after a notice when its last word is only a prefix of a longer name or version.
NAME_CONTINUATION_PATTERN = re.compile(rb"-[A-Za-z0-9]|\.[1-9]")
NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
        "notice": pa.string(),
    }
)
SCAN_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(NOTICE_TYPE)})


class Alignment(NamedTuple):
    """The score of a local alignment and the positions of its matched words in the text."""

    score: int
    matched: list[int]


def winnow(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash n-gram. Windows never cross text boundaries."""
    ngrams = ngram_hashes(hashes, GRAM_WORDS)
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - (GRAM_WORDS + WINDOW_GRAMS - 2), 0)
    )
    is_selected = np.zeros(len(ngrams), bool)
    if len(window_starts):
        is_selected[
            window_starts
            + sliding_window_view(ngrams, WINDOW_GRAMS).argmin(axis=1)[window_starts]
        ] = True
    return np.flatnonzero(is_selected), ngrams[is_selected]


def banded_alignment(
    template: Sequence[int], text: Sequence[int], offset: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman alignment with template word i within ``band`` of text word i + ``offset``."""
    empty_cell = (0, ())
    best, prev_row = empty_cell, {}
    for row, word in enumerate(template):
        current_row = {}
        for column in range(
            max(row + offset - band, 0), min(row + offset + band + 1, len(text))
        ):
            score, path = prev_row.get(column - 1, empty_cell)
            cell = (
                (score + MATCH, (column, path))
                if text[column] == word
                else (score + MISMATCH, path)
            )
            for score, path in (
                prev_row.get(column, empty_cell),
                current_row.get(column - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = (score + GAP, path)
            if cell[0] > 0:
                current_row[column] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = current_row
    matched, path = [], best[1]
    while path:
        column, path = path
        matched.append(column)
    return Alignment(best[0], matched[::-1])


def _hash_words(texts: Sequence[str]) -> list[list[int]]:
    words = TokenizedTexts.split(pa.array(texts, pa.string()), PUNCTUATION_TRANSLATION)
    hashes = words.hashes().tolist()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprints to (template, position) postings."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, min_votes: float
    ) -> None:
        words = TokenizedTexts.split(
            pa.array([template.text for template in templates], pa.string()),
            PUNCTUATION_TRANSLATION,
        )
        if words.bounds[-1] > MAX_TEMPLATE_WORDS:
            raise TooLargeError(
                f"Scan for at most {MAX_TEMPLATE_WORDS:,} words of templates at a time."
            )
        if (words.counts < GRAM_WORDS + WINDOW_GRAMS - 1).any():
            raise ValueError("A template needs at least three words.")
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.words = [
            hashes.tolist() for hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        self.key_phrases = [_hash_words(template.key_phrases) for template in templates]
        self.key_words = [
            {word for phrase in phrases for word in phrase}
            for phrases in self.key_phrases
        ]
        self.bands = np.maximum(np.ceil(words.counts * (1 - min_coverage)), 1).astype(
            np.int64
        )

        positions, fingerprints = winnow(words.hashes(), words.bounds)
        positions = positions[np.argsort(fingerprints)]
        unique_fingerprints, counts = np.unique(fingerprints, return_counts=True)
        self.prints = pd.Index(unique_fingerprints)
        self.posting_bounds = sizes_to_offsets(counts)
        self.posted_templates = segment_ids(words.counts)[positions]
        self.posted_places = positions - words.bounds[self.posted_templates]
        self.votes_needed = min_votes * np.bincount(
            self.posted_templates, minlength=len(templates)
        )

    def candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return each (text, template, offset, vote position) with enough votes within the band, most votes first."""
        positions, fingerprints = winnow(hashes, bounds)
        fingerprint_ids = self.prints.get_indexer(fingerprints)
        positions, fingerprint_ids = (
            positions[fingerprint_ids >= 0],
            fingerprint_ids[fingerprint_ids >= 0],
        )
        sizes = np.diff(self.posting_bounds)[fingerprint_ids]
        postings, positions = concat_ranges(
            self.posting_bounds[fingerprint_ids], sizes
        ), np.repeat(positions, sizes)
        template_ids = self.posted_templates[postings]
        offsets = positions - self.posted_places[postings]
        text_ids = np.searchsorted(bounds, positions, "right") - 1

        stride = len(hashes) + MAX_TEMPLATE_WORDS + 2 * self.bands.max(initial=0)
        bins = (text_ids * len(self.licenses) + template_ids) * stride + offsets
        bins, first_hits, votes = np.unique(bins, return_index=True, return_counts=True)
        bands = self.bands[template_ids[first_hits]]
        cum_votes = sizes_to_offsets(votes)
        band_votes = (
            cum_votes[np.searchsorted(bins, bins + bands, "right")]
            - cum_votes[np.searchsorted(bins, bins - bands)]
        )
        eligible = np.flatnonzero(
            band_votes >= self.votes_needed[template_ids[first_hits]]
        )
        selected = first_hits[eligible[np.argsort(-votes[eligible], kind="stable")]]
        return zip(
            *(
                values[selected].tolist()
                for values in (text_ids, template_ids, offsets, positions)
            )
        )

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, str, int, int, float]]:
        """Yield (text, licence, first word, last word, coverage) for the best non-overlapping alignments."""
        hashes = words.hashes()
        alignments = []
        covered_by_template = defaultdict(set)
        for text_id, template_id, offset, position in self.candidates(
            hashes, words.bounds
        ):
            if position in covered_by_template[template_id]:
                continue
            template_words, covered = (
                self.words[template_id],
                covered_by_template[template_id],
            )
            # A local alignment ends once its gap penalties exceed the maximum match score.
            max_drift = len(template_words) * MATCH // -GAP
            start = max(offset - max_drift, int(words.bounds[text_id]))
            window = hashes[
                start : min(
                    offset + len(template_words) + max_drift, words.bounds[text_id + 1]
                )
            ].tolist()
            # Mask previous matches so that an adjacent notice cannot outscore this candidate.
            window = [
                None if i in covered else word for i, word in enumerate(window, start)
            ]
            if not self.key_words[template_id].issubset(window):
                continue
            for band in (int(self.bands[template_id]), max_drift):
                score, matched = banded_alignment(
                    template_words, window, offset - start, band
                )
                meets_coverage = len(matched) >= math.ceil(
                    round(self.min_coverage * len(template_words), 9)
                )
                if meets_coverage and self.key_words[template_id] <= {
                    window[i] for i in matched
                }:
                    first = start + matched[0]
                    last = start + matched[-1]
                    covered.update(range(first, last + 1))
                    span = window[matched[0] : matched[-1] + 1]
                    is_variant = not all(
                        _contains_phrase(span, phrase)
                        for phrase in self.key_phrases[template_id]
                    )
                    alignments.append(
                        (
                            -score,
                            is_variant,
                            -len(matched) / len(template_words),
                            template_id,
                            first,
                            last,
                            text_id,
                        )
                    )
                if len(matched) == len(template_words):
                    break
        is_assigned = np.zeros(len(hashes), bool)
        for _, is_variant, neg_coverage, template_id, first, last, text_id in sorted(
            alignments
        ):
            if not is_assigned[first : last + 1].any():
                is_assigned[first : last + 1] = True
                yield text_id, (
                    UNKNOWN_VARIANT if is_variant else self.licenses[template_id]
                ), first, last, -neg_coverage


def _scan_block(index: TemplateIndex, block: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.split(block["text"], PUNCTUATION_TRANSLATION)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    notices = [[] for _ in range(len(block))]
    for text_id, name, first, last, coverage in sorted(
        index.matches(words), key=lambda match: match[2]
    ):
        byte_offsets = np.array(
            [
                words.text_starts[text_id],
                words.starts[first],
                words.starts[last] + words.sizes[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        raw_text, (byte_start, byte_end) = (
            memoryview(block["text"][text_id].as_buffer()),
            byte_offsets[1:] - byte_offsets[0],
        )
        name = (
            UNKNOWN_VARIANT
            if NAME_CONTINUATION_PATTERN.match(bytes(raw_text[byte_end : byte_end + 2]))
            else name
        )
        notices[text_id].append(
            (
                name,
                start - text_start,
                end - text_start,
                coverage,
                bytes(raw_text[byte_start:byte_end]),
            )
        )
    return pa.record_batch(
        [block["doc_id"], pa.array(notices, pa.list_(NOTICE_TYPE))], SCAN_RESULT_SCHEMA
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    min_votes: float = 0.25,
) -> DataFrame:
    """Return each row's ``doc_id`` and the licence ``notices`` found in its full text, ordered by position.

    Each notice contains the ``license``, zero-based ``start`` and exclusive ``end`` offsets in code points, the
    original ``notice`` text and its ``coverage``: the fraction of template words matched, at least ``min_coverage``.
    A candidate is aligned only if it matches at least a ``min_votes`` fraction of a template's fingerprints. Matching
    ignores ASCII case, punctuation and whitespace. Overlapping matches are resolved by alignment score, then coverage,
    then template order. A notice whose licence name has inserted or appended words is reported as 'Unknown-Variant',
    never as the licence it resembles.

    Null or empty text has no notices. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    index = TemplateIndex(templates, min_coverage, min_votes)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_block(index, block) for block in iter_text_blocks(batches))

    texts_df = ensure_parallelism(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    return texts_df.mapInArrow(scan_partition, from_arrow_schema(SCAN_RESULT_SCHEMA))
