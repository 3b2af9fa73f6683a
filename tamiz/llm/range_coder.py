"""Block compression of token ids using adaptive context mixing and range coding.

Three models predict each id: the frequencies of all ids so far (order 0), the id that usually followed the
previous one (order 1), and the id that usually followed the previous two (order 2). Their mixture drives a
64-bit range coder. The mixing weights are learned online, separately for each predictor confidence
state. All arithmetic uses integers, so decoding is deterministic across machines.

A block's ids are split into lanes processed in lockstep. The lanes share the models, and each has its own
coder, so a step takes a few vectorized operations. No state is shared between blocks.

Layout, little-endian: the magic "TMZ1"; uint32 id count, alphabet size and CRC-32 of the ids; a uint16
word count per lane; the lanes' uint32 words; a uint32 CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from tamiz.llm.texts import lengths_to_offsets

MAGIC = b"TMZ1"
LANE_IDS = 512

_HEADER = struct.Struct("<4sIII")
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 1 << 17
_WORD = 1 << 32

MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _SuccessorPredictor:
    """Predict the next id for each context by streaming majority vote, with a saturating counter from 0 to 3."""

    # Counter transition table, indexed by 2 * lead + hit.
    _NEXT_LEAD = np.array([0, 1, 0, 2, 1, 3, 2, 3], np.int32)

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts, self.guess, self.lead = contexts, entries >> 2, entries & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        candidate = self.guess + (ids - self.guess) * (self.lead == 0)
        self._entries.put(
            self._contexts, (candidate << 2) | self._NEXT_LEAD.take(2 * self.lead + hit)
        )


class _MixtureModel:
    """Model each lane's next-id distribution as intervals of [0, 2**_TOTAL_BITS), ordered by id."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted = []
        self._first = _SuccessorPredictor(alphabet_size)
        self._second = _SuccessorPredictor(_PAIR_SLOTS)
        self._credit = np.tile(np.array([[14], [1], [1]]) << _WEIGHT_BITS, 32)
        self._previous = np.zeros(n_lanes, np.int64)
        self._step = 0
        self._set_frequencies()
        self._set_weights()
        self._predict(self._previous)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        (weight, mass1, mass2), pred1, pred2 = (
            self._parts,
            self._first.guess,
            self._second.guess,
        )
        start1 = weight * self._starts.take(pred1) + mass2 * (pred2 < pred1)
        start2 = weight * self._starts.take(pred2) + mass1 * (pred1 <= pred2)
        mass_below = np.minimum(np.maximum(targets, start1) - start1, mass1)
        mass_below += np.minimum(np.maximum(targets, start2) - start2, mass2)
        return self._owners.take(((targets - mass_below) / weight).astype(np.int64))

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval, then update the models with `ids`."""
        (weight, mass1, mass2), pred1, pred2 = (
            self._parts,
            self._first.guess,
            self._second.guess,
        )
        indices = ids.astype(np.int64)
        hit1 = pred1 == ids
        hit2 = pred2 == ids
        shares = weight * self._frequencies.take(indices), mass1 * hit1, mass2 * hit2
        start = (
            weight * self._starts.take(indices)
            + mass1 * (pred1 < ids)
            + mass2 * (pred2 < ids)
        )
        width = shares[0] + shares[1] + shares[2]

        self._step += 1
        self._first.learn(ids, hit1)
        self._second.learn(ids, hit2)
        self._uncounted.append(ids)
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two and self._step < LANE_IDS:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._set_frequencies()
        if is_power_of_two or self._step % 16 == 0:
            # Online expectation-maximisation step: each model's responsibility is its share of the interval.
            for responsibility, share in zip(self._credit, shares):
                responsibility -= responsibility >> 2
                np.add.at(
                    responsibility,
                    self._states,
                    (share.astype(np.int64) << _WEIGHT_BITS) // width,
                )
            self._set_weights()
        self._predict(indices)
        return start.astype(np.uint64), width.astype(np.uint64)

    def _predict(self, latest_ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.predict(latest_ids)
        order2.predict((self._previous * 40503 + latest_ids) & (_PAIR_SLOTS - 1))
        self._previous = latest_ids
        self._states = (
            8 * order1.lead + 2 * order2.lead + (order1.guess == order2.guess)
        ).astype(np.int64)
        mass1 = self._masses[0].take(self._states)
        mass2 = self._masses[1].take(self._states)
        self._parts = (
            (1 << _WEIGHT_BITS) - ((mass1 + mass2) >> _FREQUENCY_BITS),
            mass1,
            mass2,
        )

    def _set_frequencies(self) -> None:
        total = 1 << _FREQUENCY_BITS
        smoothed = 64 * self._counts + 1
        frequencies = 1 + smoothed * (total - len(smoothed)) // smoothed.sum()
        frequencies[smoothed.argmax()] += total - frequencies.sum()
        self._frequencies, self._starts = frequencies.astype(
            np.int32
        ), lengths_to_offsets(frequencies).astype(np.int32)
        self._owners = None

    def _set_weights(self) -> None:
        weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)


def compress(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress ids in the range [0, `alphabet_size`) into a self-contained block."""
    if (
        not 0 < alphabet_size <= MAX_ALPHABET
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < alphabet_size
    ):
        raise ValueError(f"Ids must lie in an alphabet of at most {MAX_ALPHABET}.")
    n_lanes, n_steps = _lane_shape(len(ids))
    lanes = np.zeros((n_lanes, n_steps), np.int32)
    lanes.ravel()[: len(ids)] = ids

    mixture = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    words = np.zeros((n_steps + 2) * n_lanes, np.uint32)
    cursor = np.arange(n_lanes)
    for row in np.ascontiguousarray(lanes.T):
        start, width = mixture.advance(row)
        span >>= _TOTAL_BITS
        start *= span
        low += start
        span *= width
        carry_positions = cursor[low < start]
        while len(carry_positions):
            carry_positions -= n_lanes
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0]
        renorm_lanes = np.flatnonzero(span < _WORD)
        positions = cursor.take(renorm_lanes)
        renorm_low = low.take(renorm_lanes)
        words[positions], cursor[renorm_lanes] = renorm_low >> 32, positions + n_lanes
        low[renorm_lanes], span[renorm_lanes] = (
            renorm_low << 32,
            span.take(renorm_lanes) << 32,
        )
    words[cursor], words[cursor + n_lanes] = low >> 32, low % _WORD

    lane_sizes = cursor // max(1, n_lanes) + 2
    lane_words = words.reshape(n_steps + 2, n_lanes)[: lane_sizes.max(initial=0)].T
    payload = lane_words[np.arange(lane_words.shape[1]) < lane_sizes[:, None]]
    body = _HEADER.pack(MAGIC, len(ids), alphabet_size, _checksum(ids))
    body += lane_sizes.astype("<u2").tobytes() + payload.astype("<u4").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into little-endian uint32 ids. Raises `CorruptBlockError` if the block is corrupt."""
    if (
        not block.startswith(MAGIC)
        or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]
    ):
        raise CorruptBlockError("The block's bytes don't match their checksum.")
    _, n_ids, alphabet_size, checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _lane_shape(n_ids)
    lane_sizes = np.frombuffer(block, "<u2", n_lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(
        block, "<u4", lane_sizes.sum(), _HEADER.size + 2 * n_lanes
    ).astype(np.uint64)

    mixture = _MixtureModel(alphabet_size, n_lanes)
    cursor = lengths_to_offsets(lane_sizes)[:-1] + 2
    code = (words[cursor - 2] << 32) | words[cursor - 1]
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    rows = np.empty((n_steps, n_lanes), np.int32)
    for row in rows:
        span >>= _TOTAL_BITS
        row[:] = mixture.find((code // span).astype(np.int32))
        start, width = mixture.advance(row)
        code -= start * span
        span *= width
        renorm_lanes = np.flatnonzero(span < _WORD)
        positions = cursor.take(renorm_lanes)
        code[renorm_lanes], cursor[renorm_lanes] = (
            code.take(renorm_lanes) << 32
        ) | words.take(positions), positions + 1
        span[renorm_lanes] = span.take(renorm_lanes) << 32

    ids = rows.T.astype("<u4", order="C").ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("The decoded ids don't match their checksum.")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // LANE_IDS)
    return n_lanes, -(-n_ids // max(1, n_lanes))


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
