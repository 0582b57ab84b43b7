"""Packing of tokenized documents into fixed-length training sequences.

Each task packs its own rows by online best fit: a piece goes where it leaves
the least free space.  Only a fixed number of sequences is open at a time, kept
in a bitset by free space; if no open one has room, the fullest is closed for a
new one.  No shuffle is needed, and a repeated task packs the same way again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")
# How byte_bpe_50k splits text before merging bytes, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
# White space runs from this length on would exhaust the tokenizer's pattern matcher.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


class Tokenizer:
    """The byte-level BPE tokenizer whose vocabulary is in ``byte_bpe_50k.tiktoken``."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            self._ranks = {
                base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        self._words = self._encoding(SPLIT)
        self._spaces = None

    def _encoding(self, split: str):
        import tiktoken

        return tiktoken.Encoding("byte_bpe_50k", pat_str=split, mergeable_ranks=self._ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text of any length."""
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last white space before a word belongs to what follows; the others are merged as one piece.
            end = run.end() - (run.end() < len(text))
            self._spaces = self._spaces or self._encoding(r"\s+")
            parts += [self._words.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self._spaces.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self._words.encode_to_numpy(text[at:], allowed_special="all")])


class OpenSequences:
    """Up to ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self._capacity, self._limit, self._next = capacity, limit, first_id
        self._open = 0
        self._spaces = 0  # Bit f is set if a sequence with f free places is open.
        self._by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of at most ``capacity`` tokens."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._open == self._limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            space, sequence = self._capacity, self._next
            self._next += 1
        if space > length:
            self._by_space[space - length].append(sequence)
            self._spaces |= 1 << (space - length)
            self._open += 1
        return sequence, self._capacity - space

    def _take(self, space: int) -> int:
        sequence = self._by_space[space].pop()
        if not self._by_space[space]:
            self._spaces &= ~(1 << space)
        self._open -= 1
        return sequence


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, open_sequences: int = 1024,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    A document is its token ids and an end id of 0; a null or empty text is the
    end id alone.  Only documents longer than ``capacity`` are cut: into full
    pieces, the first taking what is over.  ``tokens`` has a piece's ids as
    little-endian 32-bit numbers, ``start`` the ids of the document before it.
    Within a batch the longest pieces are placed first.  Repeated rows are
    packed each on their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(folder)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(tokenizer.encode(text or ""), END_ID).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
            places = [(0, 0)] * len(pieces)
            for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][3]):
                places[i] = sequences.place(pieces[i][3])
            columns = list(zip(*(p + q for p, q in zip(pieces, places)))) or [()] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, PIECES)
