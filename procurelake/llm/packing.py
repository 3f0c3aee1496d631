"""Packing tokenised documents into training windows of one length.

Every partition packs its own documents online. A level array counts the open
windows of each fill level. A document's last piece goes where it leaves the
smallest sum of squared counts (Csirik et al., the sum-of-squares algorithm), so
no fill level piles up and most windows close exactly full. What is still open at
the end is cut and joined into full windows; a last rest is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

WINDOW = 2048

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    """A fast encoder with the ids of a ``tokenizers`` file of byte-level BPE."""
    import tiktoken

    model, letters = json.loads(vocabulary), _byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoding(vocabulary: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(vocabulary)


def encode(text: str, vocabulary: bytes) -> np.ndarray:
    """The token ids of a text of any length."""
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The fast encoder's splitter gives up on blanks in a row by the million.
        return np.array(_patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class SumOfSquaresPacker:
    """Places pieces of at most ``window`` tokens; yields ``(sequence, pieces)`` when done.

    A piece is ``(document, start, tokens, document_tokens)``.
    """

    def __init__(self, window: int = WINDOW, most_open: int = 4096):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.n_open = 0

    def place(self, piece: tuple) -> Iterator[list[tuple]]:
        size, n = len(piece[2]), self.counts
        if size == self.window:
            yield [piece]
            return
        # Filling a window of level h to h + size changes the sum of squares by
        # 2 * (n[h + size] - n[h]) + 2; a new window by 2 * n[size] + 1; closing
        # one by 1 - 2 * n[h].
        change = 2 * (n[size:] - n[: self.window + 1 - size]) + 2
        change[-1] = 1 - 2 * n[self.window - size]
        change[n[: self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * n[size] + 1
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        if level:
            n[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
            return
        self.open[level + size].append(pieces)
        n[level + size] += 1
        self.n_open += 1
        if self.n_open > self.most_open:
            yield from self.join(last=False)

    def join(self, last: bool = True) -> Iterator[list[tuple]]:
        """Cut and join what the open windows hold into full ones."""
        held = deque(p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces)
        self.open.clear()
        self.counts[:] = 0
        self.n_open = 0
        left = sum(len(p[2]) for p in held)
        while left >= self.window or (last and left):
            room = need = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            sequence = []
            while need:
                doc, start, tokens, total = held.popleft()
                part = tokens[:need]
                sequence.append((doc, start, part, total))
                if len(part) < len(tokens):
                    held.appendleft((doc, start + len(part), tokens[len(part) :], total))
                need -= len(part)
            left -= room
            yield sequence
        if left:
            self.open[left].append(list(held))
            self.counts[left] = self.n_open = 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise every text and pack it: one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. ``end_id`` closes every
    document. NULL and empty texts are one end token. Repeated rows are packed
    each. Windows that are still open when a partition has more than 4,096 of them are cut
    and joined early, which bounds memory. ``tokenizer_file`` is read on the driver and sent to the tasks once.
    """
    with open(os.path.expanduser(tokenizer_file), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = StructType(
        [StructField(doc_id, docs.schema[doc_id].dataType)]
        + [StructField(n, BinaryType() if n == "token_ids" else LongType()) for n in ("start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows = SumOfSquaresPacker(window), []
        sequence = TaskContext.get().partitionId() << 36
        arrow_schema = None

        def add(sequences: Iterator[list[tuple]]) -> int:
            nonlocal sequence
            size = 0
            for pieces in sequences:
                offset = 0
                for doc, start, tokens, total in pieces:
                    rows.append((doc, start, len(tokens), tokens.astype("<u4").tobytes(), total, sequence, offset))
                    offset += len(tokens)
                sequence += 1
                size += offset
            return size

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)
            rows.clear()
            return batch

        size = 0
        for batch in batches:
            if arrow_schema is None:
                arrow_schema = pa.schema([(doc_id, batch.schema.field(0).type)] + [(f.name, pa.binary() if f.name == "token_ids" else pa.int64()) for f in schema.fields[1:]])
            for doc, body in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(body.as_py() or "", vocabulary.value), np.uint32(end_id))
                for start in range(0, len(ids), window):
                    size += add(packer.place((doc.as_py(), start, ids[start : start + window], len(ids))))
                if size > 2_000_000:
                    yield flush()
                    size = 0
        add(packer.join())
        if rows:
            yield flush()

    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string")).mapInArrow(pack, schema)
