"""Range coding for blocks of token ids, using an adaptive mix of order-0, order-1 and order-2 context models.

Each block is split into lanes of up to ``IDS_PER_LANE`` ids. Every lane has its own range coder. The lanes
advance in lockstep and update a shared model, so each step takes only a few vectorized operations. The
model is reset for every block. Block layout:

    header    "CMR1", vocabulary size, number of ids, CRC-32 of the ids as little-endian uint32
    uint16    code word count per lane
    uint32    code words, in lane order
    uint32    CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from cohortline.errors import UnusableInputError
from cohortline.llm.ragged import sizes_to_offsets

IDS_PER_LANE = 512
MAX_VOCABULARY = 1 << 19

_MAGIC = b"CMR1"
_HEADER = struct.Struct("<4sIII")

# Probabilities are fixed-point: a mixing weight times a fraction of the order-0 slots.
_WEIGHT_BITS, _SLOT_BITS = 8, 20
_PROBABILITY_BITS = _WEIGHT_BITS + _SLOT_BITS
# The range stays 30 to 62 bits wide, leaving headroom for a carry in an int64.
_LOW_BITS, _WORD_BITS = 30, 32
_NARROWEST = 1 << _LOW_BITS
_WIDEST = 1 << (_LOW_BITS + _WORD_BITS)

_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 3
_LEVELS = 1 << _CONFIDENCE_BITS
_MIXER_LANES = 512


class _Predictor:
    """Tracks a predicted id per context, with a confidence counter that increases on a hit and decreases on a miss."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._current = contexts, self._entries.take(contexts)
        self.ids, self.confidence = self._current >> _CONFIDENCE_BITS, self._current & (
            _LEVELS - 1
        )

    def learn(self, ids: np.ndarray) -> None:
        is_hit = self.ids == ids
        updated = self._current - 1 + is_hit * np.minimum(_LEVELS - self.confidence, 3)
        should_replace = (self.confidence == 0) & ~is_hit
        self._entries.put(
            self._contexts,
            updated + should_replace * ((ids << _CONFIDENCE_BITS) - updated),
        )


class _Model:
    """Context-mixing model: P(id) = w0 * frequency(id) + w1 * [order 1 predicts id] + w2 * [order 2 predicts id].

    The weight set is selected by the two predictors' confidences and whether they agree. Each weight
    tracks its order's average share of the probability of the ids coded with that set. Only integer
    arithmetic is used, so decoding is deterministic across platforms.
    """

    def __init__(self, n_lanes: int, vocabulary_size: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._orders = _Predictor(vocabulary_size), _Predictor(1 << _ORDER_2_BITS)
        self._last = self._last_but_one = np.zeros(n_lanes, np.int64)
        self._uses = np.full(2 * _LEVELS**2, 4)
        self._credit = np.full((2, len(self._uses)), 1 << _WEIGHT_BITS)
        self._n_steps = 0
        self._deal_slots()

    def _deal_slots(self) -> None:
        free_slots = (1 << _SLOT_BITS) - len(self._counts)
        smoothed_counts = 16 * self._counts + 1
        self._n_slots = (
            1 + smoothed_counts * free_slots // smoothed_counts.sum()
        ).astype(np.int32)
        self._first_slot = sizes_to_offsets(self._n_slots).astype(np.int32)
        self._id_of_slot = None

    def predict(self) -> None:
        order1, order2 = self._orders
        order1.predict(self._last)
        order2.predict(
            (self._last * 0x9E3779B1 + self._last_but_one * 0x85EBCA77 >> 14)
            & ((1 << _ORDER_2_BITS) - 1)
        )
        self._sets = (
            2 * (order1.confidence * _LEVELS + order2.confidence)
            + (order1.ids == order2.ids)
        ).astype(np.intp)
        weights = (self._credit // self._uses).astype(np.int32).take(self._sets, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._peaks = weights << _SLOT_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (cumulative probability) and size (probability) of each id's coding interval."""
        indices = ids.astype(np.intp)
        start = self._base_weight * self._first_slot.take(indices)
        size = self._base_weight * self._n_slots.take(indices)
        for predictor, mass in zip(self._orders, self._peaks):
            start += mass * (predictor.ids < ids)
            size += mass * (predictor.ids == ids)
        return start, size

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose coding interval contains each point.

        Subtracting the two predictors' point masses reduces this to an order-0 table lookup.
        """
        if self._id_of_slot is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(all_ids, self._n_slots)
        order1, order2 = self._orders
        is_swapped = order2.ids < order1.ids
        preceding_masses = self._peaks[1] * is_swapped, self._peaks[0] * ~is_swapped
        residual = points
        for predictor, mass, preceding_mass in zip(
            self._orders, self._peaks, preceding_masses
        ):
            offset = (
                points
                - preceding_mass
                - self._base_weight * self._first_slot.take(predictor.ids)
            )
            residual = residual - np.minimum(offset * (offset > 0), mass)
        return self._id_of_slot.take(residual // self._base_weight, mode="clip").astype(
            np.int32
        )

    def learn(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        mixer_lanes = slice(_MIXER_LANES)
        np.add.at(self._uses, self._sets[mixer_lanes], 1)
        for predictor, mass, credit in zip(self._orders, self._peaks, self._credit):
            contribution = (
                mass[mixer_lanes] * (predictor.ids[mixer_lanes] == ids[mixer_lanes])
            ).astype(np.int64)
            np.add.at(
                credit,
                self._sets[mixer_lanes],
                (contribution << _WEIGHT_BITS) // sizes[mixer_lanes],
            )
            predictor.learn(ids)
        self._last_but_one, self._last = self._last, ids.astype(np.int64)
        self._uncounted.append(self._last)
        self._n_steps += 1
        if self._n_steps.bit_count() == 1 and self._n_steps < IDS_PER_LANE:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._deal_slots()


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(content: bytes | memoryview) -> bytes:
    return zlib.crc32(content).to_bytes(4, "little")


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress token ids in ``[0, vocabulary_size)`` into a self-contained block."""
    if (
        vocabulary_size > MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocabulary_size
    ):
        raise UnusableInputError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY:,}"
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, "<i4")
    padded[: len(ids)] = ids
    model = _Model(n_lanes, vocabulary_size)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _WIDEST)
    words = np.zeros((n_steps + 2, n_lanes), np.int64)
    next_word = np.arange(n_lanes)
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        start, size = model.interval(step_ids)
        model.learn(step_ids, size)
        width >>= _PROBABILITY_BITS
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _NARROWEST)
        renorm_low = low.take(renorm_lanes)
        positions = next_word.take(renorm_lanes)
        words.put(positions, renorm_low >> _LOW_BITS)
        next_word[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = (renorm_low & (_NARROWEST - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words.put(next_word, low >> _LOW_BITS)
    words.put(next_word + n_lanes, (low & (_NARROWEST - 1)) << (_WORD_BITS - _LOW_BITS))

    n_words = next_word // n_lanes + 2
    words = words[: n_words.max()].T[np.arange(n_words.max()) < n_words[:, None]]
    while (carries := words >> _WORD_BITS).any():
        words -= carries << _WORD_BITS
        words[:-1] += carries[1:]
    header = _HEADER.pack(
        _MAGIC, vocabulary_size, len(ids), zlib.crc32(padded[: len(ids)])
    )
    body = header + n_words.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``UnusableInputError`` if either checksum does not match."""
    if not block.startswith(_MAGIC) or block[-4:] != _checksum(memoryview(block)[:-4]):
        raise UnusableInputError("a block of token ids is damaged")
    _, vocabulary_size, n_ids, ids_checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    lane_offsets = sizes_to_offsets(np.frombuffer(block, "<u2", n_lanes, _HEADER.size))
    words = np.frombuffer(block, "<u4", lane_offsets[-1], _HEADER.size + 2 * n_lanes)
    # The decoder has a 30-bit lookahead, so each read spans two code words.
    shifted_words = (words[:-1] << _LOW_BITS) | (words[1:] >> (_WORD_BITS - _LOW_BITS))
    next_word = lane_offsets[:-1] + 1
    code = (words[next_word - 1].astype(np.int64) << _LOW_BITS) | shifted_words[
        next_word - 1
    ]
    model = _Model(n_lanes, vocabulary_size)
    width = np.full(n_lanes, _WIDEST)
    decoded = np.empty((n_steps, n_lanes), "<i4")
    for step_ids in decoded:
        model.predict()
        width >>= _PROBABILITY_BITS
        step_ids[:] = model.locate((code // width).astype(np.int32))
        start, size = model.interval(step_ids)
        model.learn(step_ids, size)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _NARROWEST)
        positions = next_word.take(renorm_lanes)
        next_word[renorm_lanes] = positions + 1
        code[renorm_lanes] = (
            code.take(renorm_lanes) << _WORD_BITS
        ) | shifted_words.take(positions, mode="clip")
        width[renorm_lanes] <<= _WORD_BITS
    ids = decoded.T.ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise UnusableInputError(
            "a block of token ids does not decode to what was written"
        )
    return ids
