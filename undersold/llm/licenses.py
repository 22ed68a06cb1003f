"""License notice detection using conditional compression.

The block of words around a keyword is compressed with zstandard, once as a baseline and once with
each template as a raw dictionary. A template contained in the block saves about as many bytes as
it does when compressing itself. The top-scoring templates are then aligned with the block word by
word, and are confirmed only if there are few differences and none of them changes the meaning.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from undersold.llm.arrays import merge_spans
from undersold.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    Template,
)
from undersold.llm.words import ALPHANUMERIC

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saving": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_WORD_SEPARATOR_PATTERN = "[^0-9a-z]+"
_TYPOGRAPHY_PATTERN = re.compile(r"[\xa0\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}]")
_COMPRESSION_LEVEL = 6
# A template must reach this fraction of the best template's saving to be a candidate.
_WINNING_SHARE = 0.5
# A "not" within this many words before a notice negates it.
_NEGATION_WINDOW = 2


class Notice(NamedTuple):
    """A confirmed license notice.

    Attributes:
        start, end: Word offsets in the text, where a word is a run of letters and digits.
        saving: The ratio of bytes the template saves on the block to bytes it saves on itself.
        missing, added: The words deleted and inserted relative to the template.
    """

    license: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]


def with_license_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_saving: float = 0.15,
    max_edit_ratio: float = 0.15,
) -> DataFrame:
    """Add a ``notices`` column listing every ``Notice`` in ``text`` in order, without a shuffle.

    Matching ignores case, punctuation and line breaks. Null and empty texts have no notices. Each
    row is scanned in full, including duplicates, and empty input returns no rows. Other columns
    pass through, but an existing ``notices`` column is replaced.

    Overlapping notices are resolved by most matching words, then by highest saving.

    Args:
        keywords: Phrases that mark the regions to scan. Every template must contain one.
        min_saving: The minimum ``saving`` required for a template to be aligned.
        max_edit_ratio: The limit on missing words, and separately on added words, as a fraction
            of the template's word count.
    """
    for template in templates:
        if not any(
            _normalize_text(keyword) in _normalize_text(template.text)
            for keyword in keywords
        ):
            raise ValueError(f"A template of {template.license} holds none of the cues")
    keyword_pattern = "|".join(
        _WORD_SEPARATOR_PATTERN.join(map(re.escape, keyword.split()))
        for keyword in keywords
    )

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, keywords, min_saving, max_edit_ratio)
        for texts in batches:
            notices = [[]] * len(texts)
            has_keyword = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            )
            for row in np.flatnonzero(has_keyword.fill_null(False)):
                notices[row] = list(map(tuple, scanner.scan(texts[row].as_py())))
            yield pa.array(notices, _NOTICES_TYPE)

    return docs.withColumn("notices", find_notices("text"))


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words, separated and surrounded by single spaces."""
    words = (
        _TYPOGRAPHY_PATTERN.sub(" ", text)
        .encode()
        .translate(_NORMALIZATION_TABLE)
        .split()
    )
    return b" %b " % b" ".join(words).replace(b"licence", b"license")


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, raw_dict)


class _LicenseScanner:
    """A license notice scanner that builds its template compressors once per task."""

    # zstd doesn't search for matches in the last bytes of a dictionary or block, so pad both.
    _PADDING = b"\0" * 16

    def __init__(
        self,
        templates: Sequence[Template],
        keywords: Sequence[str],
        min_saving: float,
        max_edit_ratio: float,
    ) -> None:
        self._min_saving = min_saving
        self._max_changed_share = max_edit_ratio
        self._licenses = [template.license for template in templates]
        texts = [_normalize_text(template.text) for template in templates]
        self._wordings = [text.decode().split() for text in texts]
        self._alone = _make_compressor(self._PADDING)
        self._primed = [_make_compressor(text + self._PADDING) for text in texts]
        self._own_savings = np.array(
            [self._saved(text)[i] for i, text in enumerate(texts)]
        ).clip(1)
        self._cue = re.compile(
            b"|".join(
                re.escape(_normalize_text(keyword)[:-1]) + b"(?= )"
                for keyword in keywords
            )
        )
        max_length = max(map(len, self._wordings), default=1)
        self._reach = max_length + int(max_edit_ratio * max_length)

    def scan(self, text: str) -> list[Notice]:
        normalized = _normalize_text(text)
        words = normalized.decode().split(" ")[1:-1]
        notices = []
        for block_start, block_end in self._blocks(normalized):
            # Notices with shared wording can mask each other, so blank out confirmed matches
            # and rerank the templates on the rest of the block.
            while confirmed := self._confirm_winners(words, block_start, block_end):
                for notice in confirmed:
                    if all(words[notice.start : notice.end]):
                        words[notice.start : notice.end] = [""] * (
                            notice.end - notice.start
                        )
                        notices.append(notice)
        return sorted(notices, key=lambda notice: notice.start)

    def _confirm_winners(
        self, words: list[str], block_start: int, block_end: int
    ) -> list[Notice]:
        """Return the notices matching a block's top-scoring templates, closest match first."""
        block = words[block_start:block_end]
        savings = self._saved(f" {' '.join(block)} ".encode()) / self._own_savings
        ranking = np.argsort(-savings, kind="stable")
        threshold = max(self._min_saving, savings.max(initial=0) * _WINNING_SHARE)
        notices = [
            Notice(
                self._licenses[index], start, stop, float(savings[index]), *differences
            )
            for index in ranking[savings[ranking] >= threshold]
            for start, stop, *differences in self._align(
                self._wordings[index], words, block_start, block_end
            )
        ]
        return sorted(
            notices, key=lambda n: (len(n.added) + n.start - n.end, len(n.missing))
        )

    def _blocks(self, normalized: bytes) -> Iterator[tuple[int, int]]:
        """Yield overlapping word ranges so that any notice around a keyword fits within one."""
        offsets = [0, *(match.start() for match in self._cue.finditer(normalized))]
        keyword_positions = np.cumsum(
            [normalized.count(b" ", a, b) for a, b in zip(offsets, offsets[1:])],
            dtype=int,
        )
        for start, end in zip(
            *merge_spans(
                np.maximum(keyword_positions - self._reach, 0),
                keyword_positions + self._reach,
            )
        ):
            for block_start in range(
                start, max(end - self._reach, start + 1), self._reach
            ):
                yield block_start, min(block_start + 2 * self._reach, end)

    def _saved(self, block: bytes) -> np.ndarray:
        block += self._PADDING
        sizes = [len(compressor.compress(block)) for compressor in self._primed]
        return len(self._alone.compress(block)) - np.array(sizes)

    def _align(
        self,
        template_words: list[str],
        words: list[str],
        block_start: int,
        block_end: int,
    ) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """Yield ``(start, end, missing, added)`` for each fuzzy match starting in the block."""
        block = words[block_start:block_end]
        max_edits = int(self._max_changed_share * len(template_words))
        absent_words = set(template_words).difference(block)
        if len(absent_words) > max_edits or any(
            map(_is_distinguishing_word, absent_words)
        ):
            return
        start_words = template_words[: max_edits + 1]
        for start in (
            position
            for position, word in enumerate(block, block_start)
            if word in start_words
        ):
            window = words[start : start + len(template_words) + max_edits]
            matcher = SequenceMatcher(None, template_words, window, autojunk=False)
            length = max(
                b + size for _, b, size in matcher.get_matching_blocks() if size
            )
            edits = [edit[1:] for edit in matcher.get_opcodes() if edit[0] != "equal"]
            missing = [
                word for a, stop, _, _ in edits for word in template_words[a:stop]
            ]
            added = [
                word
                for _, _, b, stop in edits
                for word in window[b : min(stop, length)]
            ]
            preceding_words = words[
                max(
                    start - start_words.index(words[start]) - _NEGATION_WINDOW, 0
                ) : start
            ]
            meaning_changed = "not" in preceding_words or any(
                map(_is_distinguishing_word, missing + added)
            )
            if max(len(missing), len(added)) <= max_edits and not meaning_changed:
                yield start, start + length, missing, added


def _is_distinguishing_word(word: str) -> bool:
    return word in DISTINGUISHING_WORDS or word.isdigit()
