"""Arithmetic coding of one block of token ids under an adaptive mixture of order-0, 1 and 2 predictions.

A block is split into lanes of equal length. Each lane has its own range coder, all lanes share one
model, and one vectorized numpy step encodes the next id of every lane. Only integer arithmetic is used, so
blocks are portable across machines. An encoded block has the following little-endian layout:

    header     magic ``TKRC``, number of ids, number of lanes, alphabet size in bytes (4 bytes each)
    alphabet   a zlib-compressed bitmap of the ids that occur
    lanes      the number of digits in each lane (4 bytes each)
    digits     each lane's code as 24-bit digits, most significant first
"""

import struct
import zlib

import numpy as np

from shelfledger.llm.batches import lengths_to_bounds

HEADER_FORMAT = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAGIC = b"TKRC"
MAX_LANES = 2048
MIN_LANE_LENGTH = 256
MAX_ALPHABET = 1 << 19

# The range width stays between 2**32 and 2**56. Total frequencies stay below 2**24, so one digit always renormalizes it.
DIGIT_BITS = 24
RENORMALIZATION_BITS = 32
FULL_RANGE = 1 << (RENORMALIZATION_BITS + DIGIT_BITS)
MAX_ORDER_0_TOTAL = 1 << 20
MAX_BONUS_FACTOR = 7

ORDER_2_SLOTS = 1 << 17
N_CONFIDENCE_CONTEXTS = 32
FULL_CREDIT = 256
# Update to a prediction's saturating confidence counter (0 to 3), indexed by confidence * 2 + hit.
CONFIDENCE_DELTAS = np.array([0, 1, -1, 1, -1, 1, -1, 0], np.int32)


class CorruptBlockError(ValueError):
    """Raised when a stored block fails decoding or checksum validation."""


class ContextMixer:
    """Adaptive context-mixing model that predicts the next symbol of every lane.

    Order 0 uses the symbol frequencies observed so far. Orders 1 and 2 each predict one symbol from the
    previous one or two symbols, and add a bonus to that symbol's frequency. The bonuses act as mixture
    weights: each order is credited with its share of the probability of the actual symbols. Credit is tracked
    per confidence context, which combines the confidence of both predictions and whether they agree.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._n_symbols = n_symbols
        self._n_steps = 0
        self._seen = np.zeros(n_symbols, np.int64)
        self._credit = np.outer([8, 2, 2], np.full(N_CONFIDENCE_CONTEXTS, FULL_CREDIT))
        self._pending = []
        # Each slot stores predicted symbol * 4 + confidence. The order-1 slots come first.
        self._memory = np.zeros(n_symbols + ORDER_2_SLOTS, np.int32)
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._recount()
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Look up the current contexts and return each lane's total frequency."""
        self._entries = self._memory.take(self._slots)
        self._guesses, self._trust = self._entries >> 2, self._entries & 3
        self._situation = (
            self._trust[0] * 8
            + self._trust[1] * 2
            + (self._guesses[0] == self._guesses[1])
        )
        self._bonuses = self._bonus_table.take(self._situation, axis=1)
        return self._bonuses[0] + self._bonuses[1] + self._starts[-1]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``.

        A predicted symbol's bonus immediately precedes its order-0 interval.
        """
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(self._n_symbols, dtype=np.int32), self._sizes
            )
        bonus_starts = self._starts.take(self._guesses)
        order_1_is_later = self._guesses[0] > self._guesses[1]
        bonus_starts[0] += self._bonuses[1] * order_1_is_later
        bonus_starts[1] += self._bonuses[0] * ~order_1_is_later
        bonus_offsets = np.minimum(
            np.maximum(targets, bonus_starts) - bonus_starts, self._bonuses
        )
        return self._symbol_at.take(targets - bonus_offsets[0] - bonus_offsets[1])

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval starts and sizes of the actual symbols, and update the model with them."""
        index = symbols.astype(np.int64)
        hits = symbols == self._guesses
        bonus_offsets = self._bonuses * (symbols > self._guesses)
        hit_bonuses = self._bonuses * hits
        starts = self._starts.take(index) + bonus_offsets[0] + bonus_offsets[1]
        sizes = self._sizes.take(index) + hit_bonuses[0] + hit_bonuses[1]

        transition = self._trust * 2 + hits
        replacement = (transition == 0) * ((symbols << 2) - self._entries)
        self._memory.put(
            self._slots,
            self._entries + CONFIDENCE_DELTAS.take(transition) + replacement,
        )
        self._slots[1] = (
            (self._slots[0] * 40503 + index) & (ORDER_2_SLOTS - 1)
        ) + self._n_symbols
        self._slots[0] = index

        self._pending.append(index)
        self._n_steps += 1
        if self._n_steps < 16 or self._n_steps % 16 == 0:
            shares = hit_bonuses.astype(np.int64) * FULL_CREDIT // sizes
            self._credit -= self._credit >> 2
            for credit, share in zip(
                self._credit, [FULL_CREDIT - shares[0] - shares[1], *shares]
            ):
                np.add.at(credit, self._situation, share)
            if self._n_steps.bit_count() == 1 or self._n_steps % 128 == 0:
                self._recount()
            self._reweigh()
        return starts, sizes

    def _recount(self) -> None:
        """Update the order-0 frequencies with the symbols buffered since the last call."""
        if self._pending:
            self._seen += np.bincount(
                np.concatenate(self._pending), minlength=self._n_symbols
            )
            self._pending.clear()
        scale = min(32 * self._n_symbols, MAX_ORDER_0_TOTAL - self._n_symbols)
        self._sizes = (1 + self._seen * scale // max(self._seen.sum(), 1)).astype(
            np.int32
        )
        self._starts = lengths_to_bounds(self._sizes).astype(np.int32)
        self._symbol_at = None

    def _reweigh(self) -> None:
        total = int(self._starts[-1])
        bonuses = 1 + total * self._credit[1:] // self._credit[0]
        self._bonus_table = np.minimum(bonuses, MAX_BONUS_FACTOR * total).astype(
            np.int32
        )


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more non-negative ids with a freshly initialized model."""
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[ids] = True
    n_symbols = int(is_present.sum())
    n_lanes = min(MAX_LANES, -(-len(ids) // MIN_LANE_LENGTH))
    if n_symbols > MAX_ALPHABET:
        raise ValueError(f"A block may hold at most {MAX_ALPHABET} different ids.")
    n_steps = -(-len(ids) // n_lanes)
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    model = ContextMixer(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, FULL_RANGE)
    digits = np.empty((n_steps + 2, n_lanes), np.int32)
    is_emitted = np.ones((n_steps + 2, n_lanes), bool)
    for step, row in enumerate(
        np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T)
    ):
        unit = width // model.predict()
        start, size = model.accept(row)
        low += unit * start
        width = unit * size
        is_emitted[step] = needs_renorm = width < 1 << RENORMALIZATION_BITS
        digits[step] = digit = (low >> RENORMALIZATION_BITS) * needs_renorm
        shift = needs_renorm * DIGIT_BITS
        low = (low - (digit << RENORMALIZATION_BITS)) << shift
        width <<= shift
    # Flush two final digits, chosen so that the code stays in the interval whichever byte follows.
    low += 0xFF
    digits[-2], digits[-1] = low >> RENORMALIZATION_BITS, (low >> 8) & (
        (1 << DIGIT_BITS) - 1
    )

    alphabet = zlib.compress(np.packbits(is_present))
    header = struct.pack(HEADER_FORMAT, MAGIC, len(ids), n_lanes, len(alphabet))
    return b"".join(
        [
            header,
            alphabet,
            is_emitted.sum(axis=0).astype("<u4"),
            _digits_to_bytes(digits.T[is_emitted.T]),
        ]
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Corruption that still decodes must be caught by the caller's checksum."""
    try:
        return _decode(block)
    except (struct.error, zlib.error, IndexError, ValueError) as error:
        raise CorruptBlockError(
            f"A block of token ids can't be decoded: {error}"
        ) from error


def _decode(block: bytes) -> np.ndarray:
    magic, n_ids, n_lanes, alphabet_bytes = struct.unpack_from(HEADER_FORMAT, block)
    if magic != MAGIC or not 0 < n_lanes <= MAX_LANES:
        raise ValueError("unknown header")
    lanes_offset = HEADER_BYTES + alphabet_bytes
    bitmap = np.frombuffer(zlib.decompress(block[HEADER_BYTES:lanes_offset]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
    cursor = lengths_to_bounds(np.frombuffer(block, "<u4", n_lanes, lanes_offset))[:-1]
    # The decoder is initialized with seven bytes, so later reads are offset by one byte from the stored digits.
    stream = np.frombuffer(block[lanes_offset + 4 * n_lanes :] + bytes(5), np.uint8)
    digits = (np.ndarray(len(stream) // 3, ">u4", stream, 1, 3) >> 8).astype(np.int32)
    code = stream[3 * cursor].astype(np.int64)
    for _ in range(2):
        code = code << DIGIT_BITS | digits[cursor]
        cursor += 1

    model = ContextMixer(len(alphabet), n_lanes)
    width = np.full(n_lanes, FULL_RANGE)
    symbols = np.empty((-(-n_ids // n_lanes), n_lanes), np.int32)
    for row in symbols:
        unit = width // model.predict()
        row[:] = model.find((code // unit).astype(np.int32))
        start, size = model.accept(row)
        width = unit * size
        needs_renorm = width < 1 << RENORMALIZATION_BITS
        shift = needs_renorm * DIGIT_BITS
        code = (code - unit * start) << shift | digits.take(cursor) * needs_renorm
        width <<= shift
        cursor += needs_renorm
    return alphabet[symbols.T.ravel()[:n_ids]]


def _digits_to_bytes(digits: np.ndarray) -> bytes:
    """Propagate carries in place, then serialize each digit as three big-endian bytes."""
    carry_indices = np.flatnonzero(digits >= 1 << DIGIT_BITS)
    while len(carry_indices):
        digits[carry_indices] -= 1 << DIGIT_BITS
        digits[carry_indices - 1] += 1
        carry_indices = carry_indices[digits[carry_indices - 1] >= 1 << DIGIT_BITS] - 1
    return np.stack(
        [(digits >> shift).astype(np.uint8) for shift in (16, 8, 0)], axis=1
    ).tobytes()
