"""The token file format: fixed-width, bit-packed token ids in independently readable blocks.

All numbers are little-endian::

    blocks          BLOCK_TOKENS ids each, fewer in the last; id i takes bits i * width to (i + 1) * width - 1
    block offsets   int64[n_blocks + 1], in bytes from the start of the file
    doc ids         int64[n_docs], ascending
    doc bounds      int64[n_docs + 1], in tokens
    footer          width, ids per block, n_blocks and n_docs as int64, then MAGIC
"""

import struct
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reviewloom.llm.batches import lengths_to_offsets

MAGIC = b"TOKBITS1"
FOOTER = "<4q8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
BLOCK_TOKENS = 2**16
WORD_BITS = 64


def required_bit_width(vocab_size: int) -> int:
    return max(1, (vocab_size - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each. 64 ids fill exactly ``width`` words, so each of the 64 lanes is vectorized."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"an id does not fit in {width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % WORD_BITS))
        .reshape(-1, WORD_BITS)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, WORD_BITS)
        words[word] |= values << shift
        if shift + width > WORD_BITS:
            words[word + 1] |= values >> (WORD_BITS - shift)
    return words.T.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(packed: bytes, width: int, n_ids: int) -> np.ndarray:
    words = (
        np.frombuffer(packed + bytes(-len(packed) % (8 * width)), "<u8")
        .reshape(-1, width)
        .T.copy()
    )
    lanes = np.empty((WORD_BITS, words.shape[1]), "<u4")
    for lane in range(WORD_BITS):
        word, shift = divmod(lane * width, WORD_BITS)
        values = words[word] >> shift
        if shift + width > WORD_BITS:
            values |= words[word + 1] << (WORD_BITS - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.ravel()[:n_ids]


def write_token_file(
    stream: pa.NativeFile,
    parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    width: int,
) -> tuple[np.ndarray, int]:
    """Stream ``(doc ids, token ids, bounds)`` parts to a token file. Return all doc ids and the total token count."""
    doc_ids = []
    lengths = []
    block_sizes = []
    pending = np.zeros(0, np.uint32)
    for part_doc_ids, ids, bounds in parts:
        doc_ids.append(part_doc_ids.copy())
        lengths.append(np.diff(bounds))
        pending = np.concatenate([pending, ids])
        while len(pending) > BLOCK_TOKENS:
            block_sizes.append(stream.write(pack_bits(pending[:BLOCK_TOKENS], width)))
            pending = pending[BLOCK_TOKENS:]
    block_sizes.append(stream.write(pack_bits(pending, width)))
    doc_ids = np.concatenate(doc_ids)
    doc_bounds = lengths_to_offsets(np.concatenate(lengths))
    stream.write(
        np.concatenate([lengths_to_offsets(block_sizes), doc_ids, doc_bounds])
        .astype("<i8")
        .tobytes()
    )
    stream.write(
        struct.pack(FOOTER, width, BLOCK_TOKENS, len(block_sizes), len(doc_ids), MAGIC)
    )
    return doc_ids, int(doc_bounds[-1])


class TokenFileReader:
    """Random-access reader for an open token file. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = file.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := file.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.width, self.block_tokens, n_blocks, n_docs, _ = struct.unpack(
            FOOTER, footer
        )
        index_bytes = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self.block_offsets, self.doc_ids, self.doc_bounds = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self.block_tokens)
        offsets = self.block_offsets[
            first_block : -(-stop // self.block_tokens) + 1
        ].tolist()
        blocks = [
            self.file.read_at(end - offset, offset) for offset, end in pairwise(offsets)
        ]
        ids = [
            unpack_bits(block, self.width, self.block_tokens)
            for block in blocks or [b""]
        ]
        return np.concatenate(ids)[offset_in_block : offset_in_block + stop - start]
