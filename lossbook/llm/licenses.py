"""Licence detection by template similarity, using the Dice coefficient over sets of word bigrams.

A notice is a small part of its document and may span paragraphs or start mid-line. The text is therefore split
into segments at line and sentence boundaries, and every span of consecutive segments is a candidate match. A text
or paragraph that matches as a whole is not split further.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lossbook.llm.frames import iter_arrow_values, utf8_bytes
from lossbook.llm.license_templates import TEMPLATES

MIN_DICE = 0.85

_MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: int, end: int>>"
_TOKEN = re.compile(r"[^\W_]+")

_PARAGRAPH_SEPARATOR = re.compile(r"\n[^\w\n]*\n")
_LINE_OR_SENTENCE_SEPARATOR = re.compile(r"\n|(?<=[.!?])[^\S\n]+")


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences in each row's full text. ``templates`` contains (licence name, template text) pairs.

    Adds ``license_matches`` (licence, Dice coefficient and span in code points, ordered by position) and the best
    match's ``license`` and ``dice``. Ties are broken by name, ascending. If nothing matches, as with null and empty
    texts, the array is empty and the other two columns are null. Only ``text`` is read and there is no shuffle,
    so duplicate rows are preserved, other columns may be null and empty input returns an empty result.
    """
    index = TemplateIndex(templates, min_dice)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @F.arrow_udf(_MATCHES_SCHEMA)
    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(index.matches(text.decode(errors="replace")))
                for text in iter_arrow_values(texts)
            ],
            arrow_type,
        )

    best_match = F.expr(
        "array_min(transform(license_matches, m -> struct(-m.dice AS rank, m.license, m.dice)))"
    )
    scanned_docs = docs.withColumn("license_matches", find_licenses(utf8_bytes()))
    return scanned_docs.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def extract_bigrams(text: str) -> set[tuple[str, str]]:
    """Return the set of word bigrams, ignoring case, Unicode form, punctuation and the spelling of 'licence'."""
    return set(pairwise(_tokenize(text)))


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licenc", "licens")
    )


def _split_spans(
    text: str, separator: re.Pattern, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Split ``text[start:end]`` before and after each separator match and return the resulting spans."""
    return pairwise(
        [
            start,
            *(
                offset
                for match in separator.finditer(text, start, end)
                for offset in match.span()
            ),
            end,
        ]
    )


class TemplateIndex:
    """Index of templates sorted by bigram count, so the candidates for a span form a contiguous range."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        entries = (
            (name, extract_bigrams(template_text)) for name, template_text in templates
        )
        self._templates = sorted(
            (entry for entry in entries if entry[1]), key=lambda entry: len(entry[1])
        )
        self._sizes = [len(bigrams) for _, bigrams in self._templates]
        self._known = set().union(*(bigrams for _, bigrams in self._templates))
        self._min_dice = min_dice
        threshold = Fraction(str(min_dice))
        self._ratio = (threshold / (2 - threshold)).as_integer_ratio()

    def candidates(self, n_bigrams: int, n_known: int) -> list[tuple[str, set]]:
        """Return candidate templates for a span with ``n_bigrams`` bigrams, ``n_known`` of which occur in any template.

        A Dice coefficient of d requires an overlap of at least d / (2 - d) times the size of either set. The overlap
        cannot exceed the template size or ``n_known``, which gives lower and upper bounds on the template size.
        """
        numerator, denominator = self._ratio
        if n_known * denominator < n_bigrams * numerator:
            return []
        min_size = -(-n_bigrams * numerator // denominator)
        max_size = n_known * denominator // numerator
        return self._templates[
            bisect_left(self._sizes, min_size) : bisect_right(self._sizes, max_size)
        ]

    def matches(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Yield (licence, dice, start, end) for the full text if it matches, otherwise for matching spans in order.

        Overlapping spans are resolved by highest Dice coefficient, then most bigrams, then shortest length.
        """
        bigrams = extract_bigrams(text)
        known_bigrams = bigrams & self._known
        if full_match := self._best(len(bigrams), known_bigrams):
            yield *full_match, 0, len(text)
        elif candidate_templates := self._held_templates(known_bigrams):
            covered_mask = bytearray(len(text))
            selected_matches = []
            for _, (name, dice, start, end) in sorted(
                self._ranked_runs(text, candidate_templates)
            ):
                if covered_mask.find(1, start, end) < 0:
                    covered_mask[start:end] = b"\1" * (end - start)
                    selected_matches.append((name, dice, start, end))
            yield from sorted(selected_matches, key=itemgetter(2))

    def _best(self, n_bigrams: int, known_bigrams: set) -> tuple[str, float] | None:
        """Return the licence and Dice coefficient of a span's best matching template, or None if none matches."""
        scores = (
            (name, 2 * len(known_bigrams & template) / (n_bigrams + len(template)))
            for name, template in self.candidates(n_bigrams, len(known_bigrams))
        )
        matching_scores = (score for score in scores if score[1] >= self._min_dice)
        return min(
            matching_scores, key=lambda score: (-score[1], score[0]), default=None
        )

    def _held_templates(self, known_bigrams: set) -> list[set]:
        """Prefilter templates by overlap with the full text, since a span's bigrams are a subset of the text's."""
        numerator, denominator = self._ratio
        candidates = self.candidates(0, len(known_bigrams))
        return [
            template
            for _, template in candidates
            if len(known_bigrams & template) * denominator >= len(template) * numerator
        ]

    def _pieces(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield (start, end, words) segments. Matching paragraphs stay intact; others split by line and sentence."""
        for paragraph_span in _split_spans(text, _PARAGRAPH_SEPARATOR, 0, len(text)):
            bigrams = extract_bigrams(text[slice(*paragraph_span)])
            full_match = self._best(len(bigrams), bigrams & self._known)
            for start, end in (
                [paragraph_span]
                if full_match
                else _split_spans(text, _LINE_OR_SENTENCE_SEPARATOR, *paragraph_span)
            ):
                if words := _tokenize(text[start:end]):
                    yield start, end, words

    def _ranked_runs(
        self, text: str, candidate_templates: list[set]
    ) -> Iterator[tuple[tuple, tuple[str, float, int, int]]]:
        """Yield (sort key, match) for spans of consecutive segments that match one of ``candidate_templates``.

        A span's Dice coefficient changes only when a segment adds a new bigram, so the span is extended from one such
        segment to the next until it has too many unmatched bigrams for even the largest template. The cost per
        segment therefore depends only on the templates, however long or repetitive the text is.
        """
        numerator, denominator = self._ratio
        template_bigrams = set().union(*candidate_templates)
        max_unmatched = (
            max(map(len, candidate_templates)) * (denominator - numerator) // numerator
        )
        # Map each bigram from the current segment onward to its first segment's end offset, in first-occurrence order.
        bigram_ends, lookahead = OrderedDict(), []
        for start, segment_end, words in reversed(list(self._pieces(text))):
            words_with_ends = [*((word, segment_end) for word in words), *lookahead]
            for (second, end), (first, _) in pairwise(reversed(words_with_ends)):
                bigram_ends[first, second] = end
                bigram_ends.move_to_end((first, second), last=False)
            lookahead = words_with_ends[:1]
            known_bigrams = set()
            n_unmatched = 0
            for end, new_bigrams in groupby(bigram_ends.items(), key=itemgetter(1)):
                for bigram, _ in new_bigrams:
                    if bigram in template_bigrams:
                        known_bigrams.add(bigram)
                    elif (n_unmatched := n_unmatched + 1) > max_unmatched:
                        break
                if n_unmatched > max_unmatched:
                    break
                n_bigrams = len(known_bigrams) + n_unmatched
                if best_match := self._best(n_bigrams, known_bigrams):
                    yield (-best_match[1], -n_bigrams, end - start, start), (
                        *best_match,
                        start,
                        end,
                    )
