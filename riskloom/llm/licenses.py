"""Detect licence notices by conditional compression and confirm them by word-level alignment.

Text that matches a template compresses much better when Zstandard uses that template as a raw
dictionary. For the window around each licence keyword, templates are ranked by the bytes they save.
The top candidates are then aligned with the window. A match is confirmed if the differences are small
and none of them changes the meaning, as a different version, a different name or a negation would.

Each document is scanned in full, once, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.errors import InputError
from riskloom.llm.documents import prepare_udf_text
from riskloom.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)

# Every template must contain one of these keywords, since only the text around them is compared.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "permission",
    "redistribut",
    "reserved",
    "commons",
    "domain",
)
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
# Negations reverse the meaning of a notice; qualifiers distinguish related licences.
NEGATIONS = frozenset("no non not never neither nor except without".split())
QUALIFIERS = frozenset("""mit apache bsd mozilla gnu lesser library affero
    nc nd sa commercial noncommercial noderivatives sharealike""".split())

COMPRESSION_LEVEL = 9
MIN_SAVINGS_RATIO = 0.25
MAX_MISSING_RATIO = 0.2
MAX_ADDED_RUN = 4
NEGATION_WINDOW_WORDS = 2

_KEYWORD_PATTERN = re.compile("|".join(LICENSE_KEYWORDS), re.IGNORECASE | re.ASCII)
_SENTENCE_BREAK = re.compile(r"[.!?;]|\n\W*(?=[A-Z])")
_NOTICES_SCHEMA = """array<struct<license: string, terms: string, start: int, end: int, saved_bytes: int,
    missing: array<string>, added: array<string>, confirmed: boolean>>"""


class Notice(NamedTuple):
    """A text span that approximately matches a template, with the words that are missing or added."""

    license: str
    terms: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]
    confirmed: bool


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``terms``, ``needs_review`` and ``notices`` for each row of ``docs``.

    ``notices`` are in text order, with character offsets ``start`` and ``end`` (exclusive). ``licenses`` is
    the sorted list of confirmed licences, and ``terms`` is their most restrictive category, or null. A notice
    with similar wording but a different meaning is left unconfirmed and sets ``needs_review``. Ties are
    broken by template order.

    Null and empty texts have no notices. Null ids, duplicate ids and duplicate rows are processed normally,
    other columns are ignored, and empty input gives empty output. Raises InputError if a template contains
    none of the ``LICENSE_KEYWORDS``.
    """
    for template in templates:
        if not _KEYWORD_PATTERN.search(template.wording):
            raise InputError(
                f"The template of {template.license} holds none of the cues {', '.join(LICENSE_KEYWORDS)}"
            )
    notices_type = DataType.fromDDL(_NOTICES_SCHEMA)
    arrow_type = to_arrow_type(notices_type)

    @F.arrow_udf(notices_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matchers = [TemplateMatcher(template) for template in templates]
        for texts in batches:
            yield pa.array(
                [find_notices(text.as_py(), matchers) for text in texts], arrow_type
            )

    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    strictest_rank = F.array_max(
        F.transform(
            confirmed,
            lambda notice: F.array_position(
                F.lit(list(LICENSE_CATEGORIES)), notice.terms
            ),
        )
    )
    return docs.select(
        "doc_id", scan(prepare_udf_text(docs.sparkSession)).alias("notices")
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed.license)).alias("licenses"),
        F.get(F.lit(list(LICENSE_CATEGORIES)), (strictest_rank - 1).cast("int")).alias(
            "terms"
        ),
        (F.size(confirmed) < F.size("notices")).alias("needs_review"),
        "notices",
    )


class TemplateMatcher:
    """Matches text against one template using dictionary compression and word alignment."""

    def __init__(self, template: LicenseTemplate):
        self.template = template
        self.words = [_normalise_word(word) for word in WORD.findall(template.wording)]
        self.cue_at = next(
            idx for idx, word in enumerate(self.words) if _KEYWORD_PATTERN.search(word)
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            _encode_words(self.words), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.alone = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        self.primed = zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict).compress
        self.most_saved = self.saved_bytes(self.words)

    def block_around(self, keyword_idx: int, min_start: int) -> slice:
        """Return the word window the template would cover if anchored at ``keyword_idx``, padded for insertions."""
        start = keyword_idx - self.cue_at
        padding = MAX_ADDED_RUN + len(self.words) // 8
        return slice(max(min_start, start - padding), start + len(self.words) + padding)

    def saved_bytes(self, window: Sequence[str]) -> int:
        """Return the bytes saved by compressing the window with the template as a dictionary."""
        encoded = _encode_words(window)
        return len(self.alone(encoded)) - len(self.primed(encoded))

    def align(self, window: Sequence[str]) -> tuple[range, list[str], list[str]]:
        """Align the window with the template and return the matched range, missing words and added words."""
        chains = [[]]
        for run in SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]:
            if (
                chains[-1]
                and (run.b - chains[-1][-1][1]) - (run.a - chains[-1][-1][0])
                > MAX_ADDED_RUN
            ):
                chains.append([])
            chains[-1] += [
                (run.a + offset, run.b + offset) for offset in range(run.size)
            ]
        pairs = max(chains, key=len)
        template_indices = {pair[0] for pair in pairs}
        window_indices = {pair[1] for pair in pairs}
        match_range = range(
            min(window_indices, default=0), max(window_indices, default=-1) + 1
        )
        missing = [
            word for idx, word in enumerate(self.words) if idx not in template_indices
        ]
        return (
            match_range,
            missing,
            [window[idx] for idx in match_range if idx not in window_indices],
        )


def find_notices(
    text_bytes: bytes, matchers: Sequence[TemplateMatcher]
) -> list[Notice]:
    """Return the best match at each keyword not covered by an earlier notice, preferring confirmed matches."""
    lowercased = text_bytes.lower()
    if not any(keyword.encode() in lowercased for keyword in LICENSE_KEYWORDS):
        return []
    text = text_bytes.decode(errors="replace")
    spans = [word.span() for word in WORD.finditer(text)]
    words = [_normalise_word(text[start:end]) for start, end in spans]

    def find_candidates(
        keyword_idx: int, min_start: int
    ) -> Iterator[tuple[Notice, int]]:
        for savings, matcher, window in _rank_by_saved_bytes(
            words, keyword_idx, min_start, matchers
        ):
            match_range, missing, added = matcher.align(words[window])
            if keyword_idx - window.start in match_range and len(
                missing
            ) <= MAX_MISSING_RATIO * len(matcher.words):
                first_idx = window.start + match_range[0]
                last_idx = window.start + match_range[-1]
                start = spans[first_idx][0]
                end = spans[last_idx][1]
                added += _find_negations(
                    text[
                        spans[max(0, first_idx - NEGATION_WINDOW_WORDS)][0] : start + 1
                    ]
                )
                license_id, category, _ = matcher.template
                yield Notice(
                    license_id,
                    category,
                    start,
                    end,
                    savings,
                    missing,
                    added,
                    _preserves_meaning(missing, added),
                ), last_idx

    notices, last_matched_idx = [], -1
    keywords = set(filter(_KEYWORD_PATTERN.search, set(words)))
    for keyword_idx, word in enumerate(words):
        if word in keywords and keyword_idx > last_matched_idx:
            if candidates := list(find_candidates(keyword_idx, last_matched_idx + 1)):
                notice, last_matched_idx = max(
                    candidates, key=lambda candidate: candidate[0].confirmed
                )
                notices.append(notice)
    return notices


def _rank_by_saved_bytes(
    words: list[str],
    keyword_idx: int,
    min_start: int,
    matchers: Sequence[TemplateMatcher],
) -> list[tuple[int, TemplateMatcher, slice]]:
    """Return the matchers that reach ``MIN_SAVINGS_RATIO`` around the keyword, by descending bytes saved."""
    candidates = []
    for matcher in matchers:
        window = matcher.block_around(keyword_idx, min_start)
        savings = matcher.saved_bytes(words[window])
        if savings >= MIN_SAVINGS_RATIO * matcher.most_saved:
            candidates.append((savings, matcher, window))
    return sorted(candidates, key=lambda candidate: -candidate[0])


def _find_negations(preceding_text: str) -> list[str]:
    """Return the negations that precede a notice within the same sentence."""
    return [
        word
        for word in WORD.findall(_SENTENCE_BREAK.split(preceding_text)[-1].lower())
        if word in NEGATIONS
    ]


def _preserves_meaning(missing: list[str], added: list[str]) -> bool:
    version_mismatch = any(word[0].isdigit() for word in missing)
    return not version_mismatch and (NEGATIONS | QUALIFIERS).isdisjoint(missing + added)


def _normalise_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return CANONICAL_SPELLINGS.get(word, word)


def _encode_words(words: Sequence[str]) -> bytes:
    # Zstandard never starts a match in the last bytes of its input, so short notices need trailing padding.
    return f" {' '.join(words)} 01234567".encode()
