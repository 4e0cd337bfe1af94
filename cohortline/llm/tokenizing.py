"""Tokenize Arrow batches of text with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import textwrap
from array import array
from functools import cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortline.llm.ragged import FragmentCache


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _build_byte_mask(string.whitespace.encode())
_LETTER = _build_byte_mask(string.ascii_letters.encode())
# Whitespace, plus punctuation that does not appear in special tokens.
_BREAK = _SPACE | _build_byte_mask(b'.,;:!?"()#$%&*+=@')
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xc2")

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MAX_PLAIN_WORD_LENGTH = 40

# Covers each type of word boundary with each type of left and right context.
_PROBE_TEXT = "".join(
    map(
        "".join,
        product(
            ["the", "B", "é", "7", "."],
            [" ", "  ", "\n", " \r\n\t", ".", ", ", "("],
            ["in", "'s", "1"],
        ),
    )
)
# Covers each letter on its own and inside long words, with case transitions in both directions.
_PROBE_WORDS = [
    *_LATIN_LETTERS,
    *textwrap.wrap(_LATIN_LETTERS + _LATIN_LETTERS[::-1], _MAX_PLAIN_WORD_LENGTH),
    "tHe",
]


def word_ends(content: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte positions where a whitespace run definitely starts or punctuation follows a letter."""
    positions = np.flatnonzero(_BREAK.take(content[2:])) + 2
    prev_bytes = content[positions - 1]
    after_space = (
        _SPACE[prev_bytes] | (prev_bytes >= 0x80) & _WIDE_SPACE[content[positions - 2]]
    )
    return positions[_LETTER[prev_bytes] | _SPACE[content[positions]] & ~after_space]


def _encode_packed_ids(library: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = library.encode_batch_fast(texts, add_special_tokens=False)
    return [array("i", encoding.ids).tobytes() for encoding in encodings]


def _pre_tokenize(library: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text, returning the pieces passed to the tokenizer's model."""
    if library.normalizer is not None:
        text = library.normalizer.normalize_str(text)
    if library.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]


class _PlainWordEncoder:
    """Like :func:`_encode_packed_ids`, with a fast path that passes Latin-letter words directly to the model.

    Normalizing and pre-tokenizing a word costs three times as much as applying its merges. For these
    words, both steps reduce to a per-character mapping, which is precomputed from the tokenizer.
    """

    def __init__(self, library: Tokenizer):
        char_map = {
            letter: "".join(_pre_tokenize(library, letter)) for letter in _LATIN_LETTERS
        }
        prefixed_pieces = {
            space: _pre_tokenize(library, f"{space}a") for space in " \n\t"
        }
        prefix_map = {
            space: pieces[0].removesuffix(char_map["a"])
            for space, pieces in prefixed_pieces.items()
            if len(pieces) == 1
        }
        self._library = library
        self._spelling = str.maketrans(char_map | prefix_map)
        self._plain = re.compile(
            f"(?:{'|'.join(prefix_map)})?[{_LATIN_LETTERS}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}"
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        matches = list(map(self._plain.fullmatch, texts))
        tokenize = self._library.model.tokenize
        fallback_ids = iter(
            _encode_packed_ids(
                self._library,
                [text for text, match in zip(texts, matches) if not match],
            )
        )

        def encode_word(word: str) -> bytes:
            return array(
                "i", [token.id for token in tokenize(word.translate(self._spelling))]
            ).tobytes()

        return [
            encode_word(match.string) if match else next(fallback_ids)
            for match in matches
        ]


class BatchTokenizer:
    """Caching tokenizer built from a JSON definition. Matches full-text encoding without added special tokens.

    Most tokenizers never merge across :func:`word_ends`, so only words missing from the worker's cache need
    encoding. Each fast path is first validated on a probe text. If none passes, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @cached_property
    def library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> FragmentCache:
        default_encoder = partial(_encode_packed_ids, self.library)
        added_tokens = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                _PROBE_TEXT,
                *_PROBE_WORDS,
                *added_tokens,
                *[f"a{content}a" for content in added_tokens],
            ]
        )
        for encoder in (_PlainWordEncoder(self.library), default_encoder):
            word_cache = FragmentCache(word_ends, encoder)
            if [word_cache(pa.array([probe]))[0].tobytes()] == default_encoder([probe]):
                return word_cache
        return FragmentCache(lambda content: np.empty(0, np.int64), default_encoder)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids for all texts and each text's offset into them."""
        return self._cache(texts)
