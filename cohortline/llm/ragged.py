"""Ragged array helpers (flat values plus offsets) and a cache of per-fragment tokenization results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CACHED_FRAGMENTS = 1_600_000
FRAGMENTS_PER_CALL = 8192

# Each slot is the size of one CPU cache line. The key holds the fragment's bytes, with its length in the last byte.
_KEY_BYTES, _SLOT_NUMBERS = 24, 9
_SLOT = np.dtype(
    [
        ("key", "<u8", _KEY_BYTES // 8),
        ("count", "<i4"),
        ("numbers", "<i4", _SLOT_NUMBERS),
    ]
)
_HASH_FACTORS = np.random.default_rng(0).integers(
    0, 2**64, _KEY_BYTES // 8, np.uint64
) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def from_binary(
    items: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a binary array and each item's offset. The array must not contain nulls."""
    items = items.cast(pa.large_binary())
    _, offsets, data_buffer = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets. Inverse of :func:`from_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_utf8_char_start(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return content & 0xC0 != 0x80


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per segment, truncated or zero-padded to ``width`` values."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


class FragmentCache:
    """Maps texts to integer sequences by splitting them into fragments and caching each fragment's result.

    A few distinct words make up most of a corpus, so caching avoids most tokenizer work. ``cuts``
    returns the byte positions where a text can be split without changing the result, and ``compute``
    returns the packed 32-bit integers for each fragment.

    The cache is a fixed-size, direct-mapped hash table: a new fragment evicts the entry in its slot.
    Fragments that were evicted or do not fit in a slot are recomputed on the next lookup.
    """

    def __init__(
        self,
        cuts: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Iterable[bytes]],
    ):
        self._cuts, self._compute = cuts, compute
        self._slots = np.zeros(CACHED_FRAGMENTS, _SLOT)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all texts and each text's offset into them."""
        content, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._cuts(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary(content, boundaries).dictionary_encode()
        values, fragment_offsets = from_binary(
            self._look_up(fragments.dictionary).take(fragments.indices), "<i4"
        )
        return values, fragment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        content, offsets = from_binary(fragments)
        keys = _to_padded_matrix(content, offsets, _KEY_BYTES)
        sizes = np.diff(offsets)
        keys[:, -1] = sizes.clip(max=_KEY_BYTES)
        keys = keys.view("<u8")
        slot_indices = (((keys @ _HASH_FACTORS) >> 32) * len(self._slots) >> 32).astype(
            np.intp
        )
        slots = self._slots.take(slot_indices)
        is_miss = (slots["key"] != keys).any(axis=1)
        computed = self._computed(fragments.filter(is_miss))
        self._remember(slot_indices[is_miss], keys[is_miss], sizes[is_miss], computed)
        cached = slots["numbers"][np.arange(_SLOT_NUMBERS) < slots["count"][:, None]]
        return pc.replace_with_mask(
            to_binary(cached, sizes_to_offsets(slots["count"])).cast(computed.type),
            is_miss,
            computed,
        )

    def _computed(self, fragments: pa.Array) -> pa.Array:
        results: list[bytes] = []
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = fragments[start : start + FRAGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            results += self._compute(
                [fragment.decode(errors="replace") for fragment in batch]
            )
        return pa.array(results, pa.large_binary())

    def _remember(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        sizes: np.ndarray,
        results: pa.Array,
    ) -> None:
        values, offsets = from_binary(results, "<i4")
        slots = np.empty(len(slot_indices), _SLOT)
        slots["key"], slots["count"] = keys, np.diff(offsets)
        slots["numbers"] = _to_padded_matrix(values, offsets, _SLOT_NUMBERS)
        is_cacheable = (sizes < _KEY_BYTES) & (slots["count"] <= _SLOT_NUMBERS)
        self._slots.put(slot_indices[is_cacheable], slots.compress(is_cacheable))
