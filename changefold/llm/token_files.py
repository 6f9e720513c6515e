"""Token ids as packed binary files for training.

Documents are tokenised in order of their ids and packed in blocks.  A block
ranks its ids by how often it has them and writes the ranks, so that frequent
ids take one byte.  Two bits for each id, kept apart from the data, say how many
bytes it takes; four ids share one control byte.  A reader finds all lengths by
one table lookup and gathers the bytes without a loop over the ids.

The blocks are rows of Parquet files, so Spark commits them and repeats lost
tasks.  A block's columns: ``part`` and ``start`` (its place: ids before it in
its part), ``n_ids``, ``doc_ids``, ``lengths``, ``ranked`` (the ids by rank), ``control``, ``data``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from changefold.llm.word_tokenizer import portions, shared_tokenizer, with_end

BLOCK_IDS = 1_000_000
#: Bytes taken by each of the four ids of a control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by rank, control bytes and data of some ids below 2**32."""
    if len(ids) and ids.max() < 2**22:  # a table of all ids is small
        counts, places = np.bincount(ids), ids
        values = np.arange(len(counts))
    else:
        values, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.empty(len(values), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    codes = rank[places]
    more = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    fours = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = codes.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[out.view("<u4").reshape(-1)]


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Tokenise whole texts and write them to ``path`` in ascending order of ``doc_id``, nulls first.

    ``tokenizer`` is the path, on every machine, of a file for ``WordTokenizer``.
    Every document ends with ``end_id``; null and empty texts have no other id.
    Repeated rows are written as often as they come, rows of one ``doc_id`` in
    order of their texts.  An empty table gives files without blocks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, part, start = shared_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for few in chain.from_iterable(map(portions, batches)):
            ids, stops = with_end(*tokenize(few.column("text")), end_id)
            lengths = np.diff(stops, prepend=0).astype("<u4")
            cuts = np.unique(np.searchsorted(stops, np.arange(BLOCK_IDS, len(ids) + BLOCK_IDS, BLOCK_IDS)).clip(max=len(stops) - 1)) + 1
            for first, last in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
                some = ids[stops[first] - lengths[first] : stops[last - 1]]
                names = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), few.column("doc_id").slice(first, last - first))
                row = [part, start, len(some), lengths[first:last].tobytes(), *pack(some)]
                columns = [pa.array([value], kind) for value, kind in zip(row, arrow.types[:-1])]
                yield pa.RecordBatch.from_arrays([*columns, names.cast(arrow.types[-1])], schema=arrow)
                start += len(some)

    schema = StructType.fromDDL("part int, start long, n_ids long, lengths binary, ranked binary, control binary, data binary")
    schema = schema.add("doc_ids", ArrayType(documents.schema["doc_id"].dataType))
    arrow = to_arrow_schema(schema)
    texts = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    texts.mapInArrow(blocks, schema).write.parquet(path)


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: its first id's place among all ids, its number of ids and their checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    files = spark.read.parquet(path)
    ends = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    first, total = {}, 0
    for row in ends:  # one for each task that wrote a part
        first[row["part"]] = total
        total += row["n"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i] for c in batch.schema.names}
                lengths = np.frombuffer(block["lengths"].as_py(), "<u4").astype(np.int64)
                ids = unpack(*(block[c].as_py() for c in ("ranked", "control", "data")), int(lengths.sum()))
                stops = np.cumsum(lengths)
                raw, begins = memoryview(ids.astype("<u4").tobytes()), stops - lengths
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(begins + (first[block["part"].as_py()] + block["start"].as_py())), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.drop("n_ids").mapInArrow(rows, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
