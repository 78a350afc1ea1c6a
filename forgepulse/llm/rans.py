"""Block format for token files: interleaved rANS coding with a single static frequency table.

See Duda, "Asymmetric numeral systems", 2013, and Giesen, "Interleaved entropy coders", 2014.
Token `i` of a block is assigned to coder `i mod lanes`, so each step advances all coders at once.
All numbers are little-endian:

    header      "RANS", CRC-32 of the frequency table, CRC-32 of the ids, document count, lane count
    doc_ids     int64 per document
    lengths     uint32 per document
    states      uint64 per lane: the initial decoder state
    stream      uint32 words, in decoding order
    trailer     CRC-32 of all the above
"""

import struct
import zlib

import numpy as np

from forgepulse.llm.arrays import Ragged, lengths_to_offsets

MAGIC = b"RANS"
HEADER = "<4sIIII"
# Frequencies sum to 2 ** PRECISION. States lie in [L, L << WORD_BITS), with L = STATE_LOWER_BOUND.
PRECISION = 20
WORD_BITS = 32
STATE_LOWER_BOUND = 2**31
# Each lane stores an eight-byte state, so amortise that overhead over this many tokens.
TOKENS_PER_LANE = 256


class CorruptBlockError(ValueError):
    """A block is damaged, or was written under another frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that sum to 2 ** PRECISION, giving each used id at least 1."""
    is_used = counts > 0
    free_slots = 2**PRECISION - int(is_used.sum())
    if free_slots < 0:
        raise ValueError(f"at most {2**PRECISION} different ids can be coded")
    frequencies = (counts * (free_slots / max(counts.sum(), 1))).astype(
        np.int64
    ) + is_used
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


class BlockCodec:
    """Encodes and decodes blocks. Each block decodes independently, given the frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.table_crc = _crc(frequencies)
        self.widths = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies).astype(np.uint64)
        self.slot_ids = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)

    def encode(self, doc_ids: np.ndarray, documents: Ragged) -> bytes:
        ids = documents.values
        num_lanes = len(ids) // TOKENS_PER_LANE + 1
        states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
        stream = []
        for start in reversed(range(0, len(ids), num_lanes)):
            symbols = ids[start : start + num_lanes].astype(np.intp)
            state = states[: len(symbols)]
            freqs = self.widths[symbols]
            renorm_lanes = np.flatnonzero(
                state >= freqs * np.uint64(STATE_LOWER_BOUND >> PRECISION << WORD_BITS)
            )
            stream.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, freqs)
            state[:] = (quotient << PRECISION) + remainder + self.starts[symbols]
        body = b"".join(
            [
                struct.pack(
                    HEADER, MAGIC, self.table_crc, _crc(ids), len(doc_ids), num_lanes
                ),
                doc_ids.astype("<i8").tobytes(),
                documents.lengths.astype("<u4").tobytes(),
                states.astype("<u8").tobytes(),
                *reversed(stream),
            ]
        )
        return body + _crc_trailer(body)

    def decode(self, block: bytes) -> tuple[np.ndarray, Ragged]:
        body, trailer = block[:-4], block[-4:]
        if not body.startswith(MAGIC) or trailer != _crc_trailer(body):
            raise CorruptBlockError("a block's bytes do not match their checksum")
        _, table_crc, ids_crc, num_docs, num_lanes = struct.unpack_from(HEADER, body)
        if table_crc != self.table_crc:
            raise CorruptBlockError("a block was written under another frequency table")
        section_ends = np.cumsum(
            [struct.calcsize(HEADER), 8 * num_docs, 4 * num_docs, 8 * num_lanes]
        )
        _, doc_ids, lengths, states, stream = np.split(
            np.frombuffer(body, np.uint8), section_ends
        )
        offsets = lengths_to_offsets(lengths.view("<u4"))
        ids = self._decode_ids(
            states.view("<u8").copy(), stream.view("<u4"), offsets[-1]
        )
        if _crc(ids) != ids_crc:
            raise CorruptBlockError("a block's ids do not match their checksum")
        return doc_ids.view("<i8").copy(), Ragged(ids, offsets)

    def _decode_ids(
        self, states: np.ndarray, stream: np.ndarray, num_tokens: int
    ) -> np.ndarray:
        ids = np.empty(num_tokens, "<u4")
        for start in range(0, num_tokens, len(states)):
            state = states[: num_tokens - start]
            slots = state & np.uint64(2**PRECISION - 1)
            symbols = self.slot_ids[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(state)] = symbols
            state[:] = (
                self.widths[symbols] * (state >> PRECISION)
                + slots
                - self.starts[symbols]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << WORD_BITS) | stream[
                : len(renorm_lanes)
            ]
            stream = stream[len(renorm_lanes) :]
        return ids


def _crc_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _crc(values: np.ndarray) -> int:
    return zlib.crc32(values.astype("<u4"))
