"""Token ids of a corpus in compact binary files.

Ids are packed in patched frame-of-reference blocks of 128: the block's
smallest id is subtracted, the rest is stored in as many bits as nine tenths of
the block's values need, and the few larger values go to an exception list.

A table of token ids is a folder of Parquet files. Parquet carries the packed
bytes, so Spark's commit protocol and any Hadoop file system apply. One row is
a segment: a run of whole documents in document order.

============  =====================================================================
``part``      number of the file's range of documents; parts are in document order
``first``     position of the segment's first id within its part
``doc_ids``   documents of the segment, in order
``lengths``   ids of each of them, end id included
``payload``   the ids, packed by :func:`pack`
============  =====================================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokenizer import SharedTokenizer

BLOCK = 128
#: Share of a block's values that its bit width must hold.
PACKED_SHARE = 0.9
#: A segment is closed once it holds so many ids; documents are never split.
SEGMENT_IDS = 1 << 16
#: Bytes before a block's packed bits: minimum (4), bit width (1), number of exceptions (1).
BLOCK_HEAD = 6

SEGMENTS = "part int, first long, doc_ids array<long>, lengths array<long>, payload binary"
DECODED = "part int, first long, doc_id long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids.

    Layout, little-endian: number of ids (u32), number of blocks (u32), byte
    offset of each block (u32), then the blocks. A block holds its minimum
    (u32), bit width (u8), exception count (u8), the packed bits, the
    exceptions' places (u8 each) and their values less the minimum (u32 each).
    """
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(2, "<u4").tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], np.uint32)
    padded[:n] = ids
    grid = padded.reshape(blocks, BLOCK)
    low = grid.min(axis=1)
    rest = grid - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1]
    width = np.sort(bits, axis=1)[:, int(np.ceil(PACKED_SHARE * BLOCK)) - 1]
    over = bits > width[:, None]
    exceptions = over.sum(axis=1)
    sizes = BLOCK_HEAD + width * (BLOCK // 8) + 5 * exceptions
    head = 8 + 4 * blocks
    start = head + np.concatenate([[0], np.cumsum(sizes)[:-1]])
    out = np.zeros(head + int(sizes.sum()), np.uint8)
    out[:head] = np.concatenate([[n, blocks], start]).astype("<u4").view(np.uint8)
    out[start[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[start + 4] = width
    out[start + 5] = exceptions
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        planes = (np.where(over[rows], 0, rest[rows])[:, :, None] >> np.arange(w, dtype=np.uint32)) & 1
        packed = np.packbits(planes.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        out[(start[rows] + BLOCK_HEAD)[:, None] + np.arange(packed.shape[1])] = packed
    row, place = np.nonzero(over)
    if len(row):
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        lists = start[row] + BLOCK_HEAD + width[row] * (BLOCK // 8)
        out[lists + nth] = place
        values = lists + exceptions[row] + 4 * nth
        out[values[:, None] + np.arange(4)] = rest[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes()


def unpack(payload: bytes) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    raw = np.frombuffer(payload, np.uint8)
    n, blocks = np.frombuffer(payload, "<u4", 2).tolist()
    if not n:
        return np.zeros(0, np.uint32)
    start = np.frombuffer(payload, "<u4", blocks, 8).astype(np.int64)
    low = raw[start[:, None] + np.arange(4)].copy().view("<u4")
    width, exceptions = raw[start + 4].astype(np.int64), raw[start + 5].astype(np.int64)
    rest = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = raw[(start[rows] + BLOCK_HEAD)[:, None] + np.arange(w * (BLOCK // 8))]
        planes = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        rest[rows] = planes @ (np.uint32(1) << np.arange(w, dtype=np.uint32))
    row = np.repeat(np.arange(blocks), exceptions)
    if len(row):
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        lists = start[row] + BLOCK_HEAD + width[row] * (BLOCK // 8)
        values = lists + exceptions[row] + 4 * nth
        rest[row, raw[lists + nth]] = raw[values[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    return (rest + low).reshape(-1)[:n]


def write_token_ids(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``documents`` (``doc_id``, ``text``) and write the ids to ``path``.

    Documents are written in ascending ``doc_id`` order (null first), each
    followed by ``end_id``; a null text counts as empty and gives the end id
    alone. Repeated ids and repeated rows each keep their own entry, in the
    order of a hash of the text. An empty table gives an empty folder of files.
    Other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        docs, lengths, ids = [], [], []

        def close() -> pa.RecordBatch:
            payload = pack(np.concatenate(ids))
            columns = [[part], [first], [docs], [lengths], [payload]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["part", "first", "doc_ids", "lengths", "payload"],
            )

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc, encoded in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                docs.append(doc)
                lengths.append(len(encoded) + 1)
                ids.append(np.append(encoded, np.uint32(end_id)))
                if sum(lengths) >= SEGMENT_IDS:
                    yield close()
                    first += sum(lengths)
                    docs, lengths, ids = [], [], []
        if docs:
            yield close()

    (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(segments, SEGMENTS)
        .write.parquet(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token-id table: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, lengths, payload = (column[row].as_py() for column in batch.columns)
                ids = unpack(payload).astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                pieces = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(docs), part, np.int32)),
                        pa.array(first + starts),
                        pa.array(docs, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["part", "first", "doc_id", "n_tokens", "ids"],
                )

    # One row for each part, so the running sum and the broadcast are as small as the list of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    return (
        segments.mapInArrow(decode, DECODED)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids")
    )
