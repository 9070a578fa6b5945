"""Packing documents into training sequences of several context sizes.

A document's whole windows of the largest size are cut off first. What is left
of it is routed to the smallest context size that holds it. Each size is then
packed, longest first: a document opens a window, and the gap behind it is
filled from the shorter sizes, with the longest piece that fits or, when none
does, with a cut of the shortest. Every window ends up exactly full. The last
tokens of a pool go to windows of ever smaller powers of two, so nothing is
padded.

Packing needs no shuffle: a task packs the documents that it reads, a few
megabytes at a time.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.plans import workspace

SIZES = (2048, 1024, 512, 256)
END_ID = 1

#: Windows of the largest size, or as many tokens in smaller ones, that one training step takes.
STEP_WINDOWS = 64

Piece = tuple[int, int, int]  # document, start, length


def powers(window: list[Piece]) -> list[list[Piece]]:
    """Cut the pieces of a window that isn't full into windows of falling powers of two."""
    total, cut = sum(length for _, _, length in window), []
    pieces = window[::-1]
    for bit in range(total.bit_length() - 1, -1, -1):
        room, own = total & (1 << bit), []
        while room:
            doc, start, length = pieces.pop()
            take = min(room, length)
            own.append((doc, start, take))
            if take < length:
                pieces.append((doc, start + take, length - take))
            room -= take
        if own:
            cut.append(own)
    return cut


def pack(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> list[list[Piece]]:
    """Windows that hold every token of documents with these lengths once.

    ``sizes`` are falling powers of two. Every window's total is one of them,
    but for the last few, which are smaller powers of two.
    """
    largest = sizes[0]
    windows = [[(doc, start, largest)] for doc, n in enumerate(lengths) for start in range(0, n - n % largest, largest)]
    rest = sorted((n % largest, doc, n - n % largest) for doc, n in enumerate(lengths) if n % largest)
    for size in sizes:
        while rest and (rest[-1][0] > size // 2 or size == sizes[-1]):
            length, doc, start = rest.pop()
            window, gap = [(doc, start, length)], size - length
            while gap and rest:
                fit = bisect_right(rest, gap, key=lambda piece: piece[0])
                length, doc, start = rest.pop(max(fit - 1, 0))
                if length > gap:
                    insort(rest, (length - gap, doc, start + gap))
                    length = gap
                window.append((doc, start, length))
                gap -= length
            windows += powers(window) if gap else [window]
    return windows


def balance(totals: list[int], largest: int, step_windows: int = STEP_WINDOWS) -> list[int]:
    """A step group for every window: each group gets its share of every context size.

    Windows of one size are spread evenly over the groups, so that groups hold
    nearly equal numbers of tokens and the same mix of sizes.
    """
    steps = max(1, round(sum(totals) / (largest * step_windows)))
    count: dict[int, int] = {}
    for total in totals:
        count[total] = count.get(total, 0) + 1
    seen, groups = dict.fromkeys(count, 0), []
    for total in totals:
        groups.append(seen[total] * steps // count[total])
        seen[total] += 1
    return groups


OUTPUT = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "context_size bigint, step_id bigint")


def pack_documents(docs: DataFrame, vocabulary: str, sizes: tuple[int, ...] = SIZES, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text", pattern: str = bpe.SPLIT_PATTERN) -> DataFrame:
    """Encode all whole texts, end each with ``end_id`` and pack them into sequences.

    One row per piece: the document's id, where the piece starts among the
    document's ids, its length and checksum, the document's number of ids, and
    its place: sequence, offset there, the sequence's context size, and the
    step group that should train on it. A null or empty text is its end id
    alone. Rows with the same id are packed as separate documents; other
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    if any(s & (s - 1) or s < 1 for s in sizes) or list(sizes) != sorted(set(sizes), reverse=True):
        raise ValueError("context sizes must be falling powers of two")
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, token_bytes = bpe.joint_encoder(vocabulary, pattern)
        sequence = step = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, ids, counts in bpe.encode_batch_jointly(batch.column("text"), coder, token_bytes):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)  # after each document's own ids
                totals = (counts + 1).tolist()
                begins = (ends - counts + np.arange(len(counts))).tolist()
                windows = pack(totals, sizes)
                filled = [sum(length for _, _, length in w) for w in windows]
                groups = balance(filled, sizes[0])
                rows = [(doc, start, length, zlib.crc32(ids[begins[doc] + start: begins[doc] + start + length].tobytes()),
                         totals[doc], sequence + k, offset, filled[k], step + groups[k])
                        for k, window in enumerate(windows) for (doc, start, length), offset in zip(window, offsets(window))]
                sequence += len(windows)
                step += max(groups, default=-1) + 1
                columns = np.array(rows, np.int64).reshape(-1, 9).T
                names = [f.split()[0] for f in OUTPUT.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(columns[0] + first)), *map(pa.array, columns[1:])], names=["id", *names])

    kind = narrow.schema["id"].dataType.simpleString()
    workspace.ship_library(docs.sparkSession)
    return narrow.mapInArrow(packed, f"id {kind}, {OUTPUT}").withColumnRenamed("id", id_column)


def offsets(window: list[Piece]) -> list[int]:
    """Where each piece of a window begins."""
    at = np.cumsum([0, *(length for _, _, length in window)])
    return at[:-1].tolist()


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 tokens."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(files, "byte_bpe_50k.json"))
