"""Token counting for SentencePiece models, with a fast path for single-piece words.

These models have no pre-tokenizer. But if no piece has a word boundary marker after another
character, no merge can cross the start of a word, so a word with its leading markers is a pre-token.
"""

import re
from functools import lru_cache

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_START = re.compile(f"(?<=[^{_WORD_BOUNDARY_MARKER}])(?={_WORD_BOUNDARY_MARKER})")
_WORD_CACHE_SIZE = 1 << 17


def find_single_piece_tokens(model: bytes) -> frozenset[str]:
    """Return pre-tokens that encode as one piece; empty if words can't be encoded independently."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if _WORD_BOUNDARY_MARKER not in pieces or any(map(_WORD_START.search, pieces)):
        return frozenset()
    return frozenset(
        [
            _WORD_BOUNDARY_MARKER,
            *(piece for piece in pieces if _count_word_pieces(processor, piece) == 1),
        ]
    )


class PieceCounter:
    """Counts tokens within one task, using the result of ``find_single_piece_tokens``."""

    def __init__(self, model: bytes, single_piece_tokens: frozenset[str]) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._whole = single_piece_tokens

    def count(self, texts: pa.Array) -> list[int]:
        """Count each text's tokens, encoding it in full if its words can't be encoded separately."""
        processor = self._processor
        single_piece_tokens = self._whole
        count_pieces_cached = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: _count_word_pieces(processor, word)
        )

        def count_text(text: str) -> int:
            if single_piece_tokens:
                words = _WORD_START.split(processor.normalize(text))
                counts = [
                    1 if word in single_piece_tokens else count_pieces_cached(word)
                    for word in words
                ]
                if None not in counts:
                    return sum(counts)
            return len(processor.encode(text))

        return [count_text(text or "") for text in texts.to_pylist()]


def _count_word_pieces(processor: SentencePieceProcessor, word: str) -> int | None:
    """Return a normalised word's piece count, or None if normalising it again would change it."""
    for text in (word.removeprefix(_WORD_BOUNDARY_MARKER), word):
        if processor.normalize(text) == word:
            return len(processor.encode(text))
    return None
