"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece belongs to size class j if j such pieces fit in a sequence but j + 1 do not. A sequence of
class j is closed as soon as it has j pieces. Pieces are never compared with each other, so each
task packs its own rows, keeping one open sequence per class, and no shuffle is needed.

Standard harmonic packing can waste up to half of a sequence on padding. Here, a piece that would
leave too much of its slot empty is split to fill a slot of the next class exactly, and the remainder
is reclassified. Every length has a class. The sequences still open at the end of a task, at most
2 * sqrt(capacity) of them, are concatenated and split at the capacity.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomsift.llm.documents import KEY, select_keyed_texts
from roomsift.llm.tasks import batch_by_size, slice_text_batches
from roomsift.llm.tokens import ID_TYPE, Encoder

SEQUENCE_FIELDS = """
    sequence_id bigint, length bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""

# Large batches reduce the number of passes over the encoder's cache.
_ENCODE_BATCH_BYTES = 6 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split after ``length`` tokens. The head is copied so it doesn't keep the document's buffer alive."""
        doc_id, doc_tokens, start, ids = self
        head = (start, ids[:length].copy())
        tail = (start + length, ids[length:])
        return type(self)(doc_id, doc_tokens, *head), type(self)(
            doc_id, doc_tokens, *tail
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of up to ``capacity`` tokens.

    A document is split if the unused space in its slot would exceed ``slack`` times its token count.
    More slack means fewer splits and more padding. With a slack of 1, only documents longer than a
    sequence are split when assigning size classes.
    """

    capacity: int = 2048
    slack: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.slack < 0:
            raise ValueError(
                f"capacity must be positive, and slack not negative: {self}"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield the list of pieces in each packed sequence."""
        return self._end_to_end(self._by_class(documents))

    def _by_class(self, documents: Iterable[Piece]) -> Iterator[list[Piece] | Piece]:
        """Pack by size class, yielding completed sequences and then the individual leftover pieces."""
        open_sequences = defaultdict(list)
        for remainder in documents:
            while len(remainder.ids):
                length = min(len(remainder.ids), self.capacity)
                num_slots = self.capacity // length
                if (
                    self.capacity // num_slots - length
                    > self.slack * remainder.doc_tokens
                ):
                    num_slots = self.capacity // (self.capacity // (num_slots + 1))
                piece, remainder = remainder.cut(self.capacity // num_slots)
                open_sequences[num_slots].append(piece)
                if len(open_sequences[num_slots]) == num_slots:
                    yield open_sequences.pop(num_slots)
        yield from chain(*open_sequences.values())

    def _end_to_end(
        self, items: Iterable[list[Piece] | Piece]
    ) -> Iterator[list[Piece]]:
        open_sequence = []
        remaining_capacity = self.capacity
        for item in items:
            if isinstance(item, list):
                yield item
                continue
            while len(item.ids):
                piece, item = item.cut(remaining_capacity)
                open_sequence.append(piece)
                remaining_capacity -= len(piece.ids)
                if not remaining_capacity:
                    yield open_sequence
                    open_sequence = []
                    remaining_capacity = self.capacity
        if open_sequence:
            yield open_sequence


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packer: HarmonicPacker = HarmonicPacker(),
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences with the ``SEQUENCE_FIELDS`` schema.

    Every token appears exactly once, and each text is terminated by ``end_id``. ``ids`` holds
    little-endian 32-bit integers: ``length`` tokens, padded to capacity with ``pad_id`` unless the
    length is a power of two. A null or empty text produces only the end token. All rows are packed,
    including duplicates and rows with a null ID. Sequence IDs are unique but not consecutive.
    Which pieces share a sequence depends on the partitioning, but not on row order within a partition.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_FIELDS))
    end_bytes, pad_bytes = (
        np.array(value, ID_TYPE).tobytes() for value in (end_id, pad_id)
    )

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches, max_bytes=_ENCODE_BATCH_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.frombuffer(encoded.as_py() + end_bytes, ID_TYPE)
                yield Piece(doc_id, len(ids), 0, ids)

    def build_row(sequence_id: int, pieces: list[Piece]) -> tuple:
        *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
        padding = 0 if length.bit_count() == 1 else packer.capacity - length
        piece_metadata = [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]
        return (
            sequence_id,
            length,
            b"".join([*(piece.ids for piece in pieces), pad_bytes * padding]),
            piece_metadata,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            sequence_ids = count(first_batch["task"][0].as_py() << 32)
            rows = map(
                build_row,
                sequence_ids,
                packer.pack(encode_documents(chain([first_batch], batches))),
            )
            for chunk in batch_by_size(
                rows, lambda row: len(row[2]), _ENCODE_BATCH_BYTES
            ):
                yield pa.record_batch(list(zip(*chunk)), schema)

    sorted_df = select_keyed_texts(documents).sortWithinPartitions(*KEY)
    texts_df = sorted_df.select("doc_id", "text", F.spark_partition_id().alias("task"))
    return texts_df.mapInArrow(pack_partition, SEQUENCE_FIELDS)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's ``ids`` and their CRC-32 checksum."""
    bytes_per_id = ID_TYPE.itemsize
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_ids = F.expr(
        f"substring(ids, offset * {bytes_per_id} + 1, length * {bytes_per_id})"
    )
    return pieces_df.withColumn("ids", piece_ids).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
