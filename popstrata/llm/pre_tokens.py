"""Split text into pre-tokens: the spans whose boundaries a tokenizer's model never merges across."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Placeholder pre-token for any added token, such as an end-of-text marker. It counts as one piece.
ADDED_TOKEN_SENTINEL = ""

_PORTION_CHARS = 1 << 21
# Matches positions where byte-level tokenizers always split, regardless of context.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\w)[ \n]")
# Suffixes that byte-level tokenizers split off together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
# SentencePiece models encode a space as this character.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MARKED_WORD_PATTERN = re.compile(
    f"{_SPACE_MARKER}*+[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+"
)
# Protobuf bytes that, when appended to a model, override its normalizer_spec (field 3): they clear
# precompiled_charsmap (2) and disable add_dummy_prefix (3) and remove_extra_whitespaces (4).
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


class PreTokenFrequencies(NamedTuple):
    """Pre-token counts per text: ``vocabulary[codes[i]]`` occurs ``counts[i]`` times in text ``text_nos[i]``."""

    vocabulary: pa.Array
    text_nos: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def read_tokenizer_definition(file: str, folder: str | None = None) -> str | bytes:
    """Read a SentencePiece ``.model`` file as bytes, or any other file as ``tokenizers`` JSON text.

    A relative ``file`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    return path.read_bytes() if path.suffix == ".model" else path.read_text("utf-8")


def _flatten_with_lengths(
    token_lists: Iterable[list[str]],
) -> tuple[pa.Array, np.ndarray]:
    list_array = pa.array(token_lists, pa.list_(pa.string()))
    return list_array.flatten(), list_array.value_lengths().to_numpy()


class PreTokenizer(ABC):
    """Splits texts the same way as the tokenizer's library, and counts the pieces in a single pre-token."""

    def __init__(self, added_tokens: Iterable[str] = ()):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    @staticmethod
    def load(definition: str | bytes) -> "PreTokenizer":
        """Return the fastest exact implementation for a definition from `read_tokenizer_definition`."""
        if isinstance(definition, bytes):
            return _SentencePiecePreTokenizer(definition)
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        return (
            _ByteLevelPreTokenizer
            if is_plain_byte_level and tokenizer.normalizer is None
            else _JsonPreTokenizer
        )(tokenizer)

    def frequencies(self, texts: Iterable[str]) -> Iterator[PreTokenFrequencies]:
        """Yield pre-token counts for ``texts`` in batches of bounded size. A long text may span several batches."""
        chunks = []
        text_nos = []
        added_token_text_nos = []
        n_chars = 0
        for text_no, text in enumerate(texts):
            segments = self._added.split(text)
            added_token_text_nos += [text_no] * (len(segments) - 1)
            for chunk in (
                chunk
                for segment in segments
                if segment
                for chunk in self._parts(segment)
            ):
                chunks.append(chunk)
                text_nos.append(text_no)
                if (n_chars := n_chars + len(chunk)) >= _PORTION_CHARS:
                    yield self._count(chunks, text_nos, added_token_text_nos)
                    chunks = []
                    text_nos = []
                    added_token_text_nos = []
                    n_chars = 0
        yield self._count(chunks, text_nos, added_token_text_nos)

    @abstractmethod
    def n_pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for a pre-token from `frequencies`."""

    def _count(
        self, chunks: list[str], text_nos: list[int], added_token_text_nos: list[int]
    ) -> PreTokenFrequencies:
        pre_tokens, n_per_chunk = self._split(chunks)
        encoded = pa.concat_arrays(
            [
                pre_tokens,
                pa.array(
                    [ADDED_TOKEN_SENTINEL] * len(added_token_text_nos), pa.string()
                ),
            ]
        ).dictionary_encode()
        token_text_nos = np.concatenate(
            [
                np.repeat(np.array(text_nos, np.int64), n_per_chunk),
                np.array(added_token_text_nos, np.int64),
            ]
        )
        pairs, counts = np.unique(
            token_text_nos << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return PreTokenFrequencies(
            encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts
        )

    def _parts(self, text: str) -> Iterator[str]:
        """Yield chunks of ``text``, splitting only where pre-tokenization is guaranteed to be unaffected."""
        yield text

    @abstractmethod
    def _split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split non-empty chunks, returning a flat array of pre-tokens and the pre-token count per chunk."""


class _SentencePiecePreTokenizer(PreTokenizer):
    """Splits normalised text into words with their leading spaces. Model pieces must not cross word boundaries."""

    def __init__(self, model: bytes):
        super().__init__()
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._model = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if _SPACE_MARKER not in pieces or not all(
            map(_MARKED_WORD_PATTERN.fullmatch, pieces)
        ):
            raise ValueError(
                "Pieces can be counted per pre-token only if none reaches past the end of a word."
            )

    def n_pieces(self, pre_token: str) -> int:
        return len(self._model.encode(pre_token))

    def _split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
        return _flatten_with_lengths(
            _MARKED_WORD_PATTERN.findall(self._normalize(chunk)) for chunk in chunks
        )


class _JsonPreTokenizer(PreTokenizer):
    """Runs the normalizer and the pre-tokenizer of a ``tokenizers`` file."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
            raise ValueError(
                "Pieces can be counted per pre-token only with a pre-tokenizer and without dropout."
            )
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError(
                "Added tokens that depend on the text around them aren't supported."
            )
        super().__init__(token.content for token in added_tokens)
        self._normalizer = tokenizer.normalizer
        self._model = tokenizer.model
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def n_pieces(self, pre_token: str) -> int:
        return (
            1
            if pre_token == ADDED_TOKEN_SENTINEL
            else len(self._model.tokenize(pre_token))
        )

    def _split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
        normalized = (
            chunks
            if self._normalizer is None
            else map(self._normalizer.normalize_str, chunks)
        )
        return _flatten_with_lengths(
            [pre_token for pre_token, _ in self._pre_tokenize(chunk)]
            for chunk in normalized
        )


class _ByteLevelPreTokenizer(_JsonPreTokenizer):
    """A vectorized implementation of the standard byte-level split pattern, many times faster than regex matching.

    The pattern splits between letters, numbers, whitespace and other characters. The exception is the last
    character of a whitespace run, which is split off and, if it is a space, starts the next pre-token. Characters
    are classified by probing the library itself, so the result matches its Unicode version.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        # The model maps printable bytes to themselves and the rest, in order, to code points starting at 256.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        self._spellings = {byte: 256 + i for i, byte in enumerate(unprintable)}

    def n_pieces(self, pre_token: str) -> int:
        return super().n_pieces(
            pre_token.encode().decode("latin-1").translate(self._spellings)
        )

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while split_match := _SAFE_SPLIT_PATTERN.search(text, start + _PORTION_CHARS):
            yield text[start : split_match.start()]
            start = split_match.start()
        yield text[start:]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        categories = self._kinds[code_points]
        if categories.all():
            return categories
        for code_point in np.unique(code_points[categories == _UNKNOWN]):
            same_category = [
                len(self._pre_tokenize(probe + chr(code_point))) == 1 for probe in "a1!"
            ]
            self._kinds[code_point] = (
                (_LETTER, _NUMBER, _OTHER)[same_category.index(True)]
                if any(same_category)
                else _BLANK
            )
        return self._kinds[code_points]

    def _split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
        text = "".join(chunks)
        chunk_offsets = np.cumsum([0, *map(len, chunks)])
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        categories = self._kinds_of(code_points)
        is_chunk_boundary = np.zeros(len(code_points) + 1, bool)
        is_chunk_boundary[chunk_offsets] = True

        # is_split[i] marks a split immediately before character i.
        is_split = is_chunk_boundary.copy()
        category_changes = categories[1:] != categories[:-1]
        is_split[1:-1] |= category_changes & (code_points[:-1] != ord(" "))
        is_split[:-2] |= (
            category_changes & (categories[:-1] == _BLANK) & ~is_chunk_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_chunk_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_split[matches + 1], is_split[matches + len(suffix) + 1] = False, True

        utf8_bytes = text.encode()
        splits = np.flatnonzero(is_split)
        character_starts = np.flatnonzero(
            np.frombuffer(utf8_bytes + b"\0", np.uint8) & 0xC0 != 0x80
        )
        offsets = pa.py_buffer(character_starts[splits].astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(splits) - 1, offsets, pa.py_buffer(utf8_bytes)
        )
        return pre_tokens, np.diff(np.searchsorted(splits, chunk_offsets))
