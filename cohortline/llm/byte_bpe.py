"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids to bytes and text."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cohortline.errors import UnusableInputError
from cohortline.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    is_utf8_char_start,
    sum_segments,
    to_binary,
    to_lists,
)
from cohortline.llm.tokenizing import BatchTokenizer
from cohortline.llm.workers import (
    CHUNK_BYTES,
    map_texts,
    chunk_by_size,
    broadcast_model,
)

# The GPT-2 pre-tokenization pattern; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_byte_table() -> dict[int, str]:
    """Build the GPT-2 byte table: visible Latin-1 bytes map to themselves, the others to U+0100 and up."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(
            256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte
        )
        for byte in range(256)
    }


BYTE_TO_CHARACTER = _build_byte_table()
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


def _build_tokenizer_from_ranks(rank_file: Path, pattern: str) -> Tokenizer:
    """Build a BPE tokenizer from a tiktoken rank file.

    Any two tokens that concatenate to a third form a merge, ordered by the merged token's rank.
    """
    lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in lines
    }
    if not CHARACTER_TO_BYTE.keys() <= ranks.keys():
        raise UnusableInputError(f"{rank_file} lacks a token for some bytes")
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    return tokenizer


class ByteBpe(BatchTokenizer):
    """A byte-level BPE tokenizer that encodes and decodes Arrow batches."""

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.json`` file in the tokenizers library format, or a tiktoken rank file with its split pattern."""
        file = Path(path)
        return cls(
            file.read_text("utf-8")
            if file.suffix == ".json"
            else _build_tokenizer_from_ranks(file, pattern).to_str()
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup from token id to bytes, built with the inverse byte table. The extra last entry is for unknown ids."""
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            token_id: bytes(map(CHARACTER_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.content.encode()
            for token_id, token in self.library.get_added_tokens_decoder().items()
        }
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [
                id_to_bytes.get(token_id, replacement)
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _token_characters(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token id, the number of characters that start in the token and whether it starts mid-character."""
        data, offsets = from_binary(self._token_bytes)
        is_char_start = is_utf8_char_start(data)
        return (
            sum_segments(is_char_start, offsets).astype(np.int32),
            ~is_char_start[offsets[:-1]],
        )

    def _spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = from_binary(self._token_bytes.take(ids))
        return to_binary(data, token_offsets[offsets])

    def encode_batch(
        self, texts: pa.Array, with_offsets: bool, round_trip: bool
    ) -> pa.StructArray:
        ids, offsets = self.encode(texts)
        columns = {"ids": to_lists(ids, offsets)}
        if with_offsets:
            char_counts, starts_mid_char = (
                table.take(ids) for table in self._token_characters
            )
            char_offsets = sizes_to_offsets(char_counts)
            ends = (
                char_offsets[1:]
                - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
            ).astype(np.int32)
            columns |= {
                "starts": to_lists(ends - char_counts - starts_mid_char, offsets),
                "ends": to_lists(ends, offsets),
            }
        if round_trip:
            columns["decoded"] = self._spell(ids, offsets)
        return pa.record_batch(columns).to_struct_array()

    def decode_batch(self, id_lists: pa.Array) -> pa.StructArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        decoded = self._spell(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids), offsets
        )
        texts = pa.array(
            [data.decode(errors="replace") for data in decoded.to_pylist()], pa.string()
        )
        return pa.record_batch({"decoded": decoded, "text": texts}).to_struct_array()


def encode_texts(
    documents: DataFrame,
    tokenizer: ByteBpe,
    offsets: bool = True,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text to token ids without truncation.

    Returns ``doc_id`` and ``ids``. ``offsets`` adds the tokens' ``starts`` and ``ends`` as 0-based,
    end-exclusive character offsets. Tokens that split a character each span the whole character.
    ``round_trip`` adds ``decoded``, the bytes that the ids decode to, in the same pass.

    Each input row produces one output row, including duplicates and rows with a null id. A null or
    empty text has no tokens, other columns are ignored, and no shuffle is needed.
    """
    schema = (
        "ids array<int>"
        + ", starts array<int>, ends array<int>" * offsets
        + ", decoded binary" * round_trip
    )
    encode_fn = partial(
        tokenizer.encode_batch, with_offsets=offsets, round_trip=round_trip
    )
    encoded = map_texts(documents.sparkSession, encode_fn, text_column, schema)
    return documents.select(
        F.col(id_column).alias("doc_id"), encoded.alias("encoded")
    ).select("doc_id", "encoded.*")


def decode_ids(
    df: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each list of token ids, returning ``doc_id``, the exact ``decoded`` bytes and their ``text``.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored.
    A character truncated at either end of the list becomes U+FFFD in ``text`` and is left unchanged in
    ``decoded``. A null or unknown id decodes to U+FFFD, and a null list is treated as empty.
    """
    broadcast = broadcast_model(df.sparkSession, tokenizer)

    @F.arrow_udf("decoded binary, text string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_by_size(
                pc.list_value_length(id_lists).to_numpy(), CHUNK_BYTES // 4
            ):
                yield broadcast.value.decode_batch(id_lists[chunk])

    result = decode(F.coalesce(F.col(ids_column).cast("array<long>"), F.array()))
    return df.select(F.col(id_column).alias("doc_id"), result.alias("result")).select(
        "doc_id", "result.*"
    )
