"""BPE token counting that skips the merge step for known single-token strings.

Before the job starts, every vocabulary entry is run through the BPE merges to find those that
encode to a single token. A pre-token that matches one of them counts as 1 without being merged.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from undersold.llm.arrays import lengths_to_offsets, chunk_by_size
from undersold.llm.batches import text_sizes
from undersold.llm.piece_counts import PieceCounter, find_single_piece_tokens
from undersold.llm.words import TokenizedTexts

_BLOCK_BYTES = 8 << 20

# A common tokenizer configuration in which no step crosses whitespace and all of it is dropped.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters never compose under NFC, and all Unicode versions classify them alike.
_PLAIN_WORD_PATTERN = r"^[!-~\x{a1}-\x{17f}]+$"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, matching the tokenizer's library.

    The file is either a SentencePiece ``.model`` or a ``tokenizers`` BPE definition. Only the
    latter recognizes special token strings in the text as special tokens. No special tokens are
    added, and there is no truncation or padding.

    Null and empty texts have 0 tokens. Rows are counted independently, including duplicates, and
    empty input returns no rows. Other columns pass through, but an existing ``n_tokens`` column is
    overwritten. Only the driver needs the file; the broadcast size is bounded by the vocabulary
    size.
    """
    model_bytes = Path(tokenizer_file).read_bytes()
    if Path(tokenizer_file).suffix == ".model":
        counter_cls, single_tokens = PieceCounter, find_single_piece_tokens(model_bytes)
    else:
        model = json.loads(model_bytes)["model"]
        if model["type"] != "BPE" or model.get("dropout"):
            raise ValueError(f"{tokenizer_file} is not a deterministic BPE tokenizer")
        counter_cls, single_tokens = _TokenCounter, find_single_token_words(
            Tokenizer.from_buffer(model_bytes)
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model_bytes, single_tokens)
    )

    @arrow_udf(LongType())
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(*tokenizer_broadcast.value)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for chunk in chunk_by_size(text_sizes(texts), _BLOCK_BYTES):
                counts[chunk] = counter.count(texts[chunk])
            yield pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens("text"))


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to a single token.

    Vocabulary membership is not sufficient: the merges may never produce an entry, or produce it
    only inside a longer word.
    """
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {token.removesuffix(model.end_of_word_suffix or "") for token in vocab}
    return frozenset(word for word in candidates if len(model.tokenize(word)) == 1)


def _is_wordwise(config: dict) -> bool:
    """Check whether encoding each word separately is equivalent to encoding the full text."""
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and not any(
            token["normalized"] or regex.search(r"\s", token["content"])
            for token in added_tokens
        )
    )


class _TokenCounter:
    """Counts tokens within one task."""

    def __init__(self, model_bytes: bytes, single_tokens: frozenset[str]) -> None:
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._whole = single_tokens
        self._wordwise = _is_wordwise(json.loads(model_bytes))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalizer = self._tokenizer.normalizer
        self._merge = self._tokenizer.model.tokenize
        self._normalize = str if normalizer is None else normalizer.normalize_str
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = {
            token.content: self._normalize(token.content) for token in added_tokens
        }
        unprintable = sorted(set(range(256)).difference(map(ord, ByteLevel.alphabet())))
        self._stand_ins = {byte: 256 + rank for rank, byte in enumerate(unprintable)}

    def count(self, texts: pa.Array) -> np.ndarray | list[int]:
        """Return the token count of each text."""
        if self._wordwise:
            return self.count_by_words(texts)
        return list(map(self.count_text, texts.to_pylist()))

    def count_text(self, text: str | None) -> int:
        """Count the tokens in an arbitrary text using the library's pre-tokenizer."""
        text, pre_tokenizer = text or "", self._tokenizer.pre_tokenizer
        normalized = self._normalize(text)
        if pre_tokenizer is None or any(
            raw in text or norm in normalized for raw, norm in self._added.items()
        ):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        return sum(
            self._count_pieces(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def count_by_words(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word once. Needs a wordwise tokenizer."""
        words = TokenizedTexts(texts)
        encoded = words.spellings().dictionary_encode()
        distinct_words = encoded.dictionary.view(pa.string())
        is_plain = np.array(
            pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        )
        for added_token in self._added:
            is_plain &= ~np.array(pc.match_substring(distinct_words, added_token))
        counts = np.zeros(len(distinct_words), np.int64)
        counts[is_plain] = self._count_plain_words(
            np.array(distinct_words.filter(is_plain))
        )
        fallback_words = encoded.dictionary.filter(~is_plain).to_pylist()
        counts[~is_plain] = [
            self.count_text(word.decode(errors="replace")) for word in fallback_words
        ]
        prefix_sums = lengths_to_offsets(counts[encoded.indices.to_numpy()])
        return prefix_sums[words.firsts + words.counts] - prefix_sums[words.firsts]

    def _count_plain_words(self, words: np.ndarray) -> np.ndarray:
        """Count tokens per plain word, splitting in bulk to skip the library's slow offset tracking."""
        pieces = regex.findall(f"{_WORD_PATTERN}| ", " ".join(["", *words, ""]).lower())
        encoded = pa.array(pieces).dictionary_encode()
        # Dictionary entry 0 is the space, which delimits words and counts as zero tokens.
        byte_level_pieces = (
            (
                piece
                if piece.isascii()
                else piece.encode().decode("latin-1").translate(self._stand_ins)
            )
            for piece in np.array(encoded.dictionary[1:])
        )
        piece_ids = encoded.indices.to_numpy()
        prefix_sums = np.cumsum(
            np.array([0, *self._count_pieces(byte_level_pieces)])[piece_ids]
        )
        return np.diff(prefix_sums[piece_ids == 0])

    def _count_pieces(self, pieces: Iterable[str]) -> list[int]:
        return [
            1 if piece in self._whole else len(self._merge(piece)) for piece in pieces
        ]
