"""Packing tokenised documents into windows of a fixed number of ids.

Documents stay in the task that reads them and are packed in groups of about
``GROUP_IDS`` ids, so nothing is shuffled and a group fits in memory at any size of
the table.  In each group:

1. Most documents stay whole.  Multiway differencing deals them to windows: the two
   partial partitions with the largest imbalance are merged so that the fullest
   windows of one meet the emptiest of the other, until one partition is left.  Its
   windows are nearly equal.  If one of them exceeds the capacity, another window is
   added and the documents are dealt again.
2. The longest documents, which have to be cut anyway, fill the room left in these
   windows and then windows of their own.
3. The last ids of a group form windows of 1024, 512, ... ids, since a window with a
   power of two needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heapreplace, heappop
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from changefold.llm.word_tokenizer import gather, portions, shared_tokenizer, with_end

GROUP_IDS = 2**19


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items to near-equal windows: each window's total and its items' numbers, fullest first.

    Windows without items are left out.
    """
    total = itemgetter(0)
    # A partial partition: its imbalance, a number against ties, and (total, items) of its filled windows.
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, number, one = heappop(heap)
        other = heap[0][2]
        alone, others = windows - len(other), windows - len(one)
        met = [(a + b, (x, y)) for (a, x), (b, y) in zip(one[alone:], reversed(other[others:]))] if others < len(other) else []
        merged = one[:alone] + other[:others] + met
        merged.sort(key=total, reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapreplace(heap, (least - merged[0][0], number, merged))

    def items(tree: int | tuple) -> list[int]:
        found, left = [], [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left.extend(node)
            else:
                found.append(node)
        return found

    return [(size, items(tree)) for size, tree in heap[0][2]] if heap else []


def balance(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Deal whole items, none above ``capacity``, to as few near-equal windows as hold them."""
    windows = -(-sum(sizes) // capacity)
    while (dealt := difference(sizes, windows)) and dealt[0][0] > capacity:
        windows += 1
    return dealt


def pack_group(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces of documents with these numbers of ids: window, place in it, document, start and length.

    Every window holds ``capacity`` ids or a smaller power of two.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    cut = sum(size > capacity for size in sizes)
    while True:
        whole, spare = order[cut:], sum(sizes[i] for i in order[:cut])
        dealt = balance([sizes[i] for i in whole], capacity)
        lacking = sum(capacity - size for size, _ in dealt) - spare
        if lacking <= 0:
            break
        while lacking > 0 and cut < len(order):  # the next longest documents are cut as well
            lacking -= sizes[order[cut]]
            cut += 1
    pieces, rooms = [], []
    for window, (size, items) in enumerate(dealt):
        place = 0
        for item in items:
            pieces.append((window, place, whole[item], 0, sizes[whole[item]]))
            place += sizes[whole[item]]
        rooms.append((window, size))
    left = spare - sum(capacity - size for size, _ in dealt)
    rooms = [(window, size, capacity) for window, size in rooms if size < capacity]
    fresh = len(dealt)
    while left:
        size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        rooms.append((fresh, 0, size))
        fresh, left = fresh + 1, left - size
    slots = iter(rooms)
    window, place, end = next(slots, (0, 0, 0))
    for item in order[:cut]:
        start = 0
        while start < sizes[item]:
            if place == end:
                window, place, end = next(slots)
            length = min(end - place, sizes[item] - start)
            pieces.append((window, place, item, start, length))
            start, place = start + length, place + length
    return sorted(pieces)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of at most ``capacity`` ids that hold all ids of all documents once.

    ``tokenizer`` is the path, on every machine, of a file for ``WordTokenizer``.
    Each document's ids end with ``end_id``; null and empty texts have no other id.
    ``capacity`` is a power of two, and so is the length of every sequence.

    Returns ``sequence_id`` (unique, with gaps), ``ids`` (little-endian 32-bit
    numbers) and ``pieces`` in their order: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``offset`` (ids of the sequence before
    it) and ``doc_tokens`` (all ids of the document).  Repeated rows and null
    ``doc_id`` are packed like any others; an empty table gives no sequences.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, number = shared_tokenizer(tokenizer), TaskContext.get().partitionId() << 32
        for few in chain.from_iterable(map(portions, batches)):
            ids, stops = with_end(*tokenize(few.column("text")), end_id)
            sizes = np.diff(stops, prepend=0)
            first = 0
            while first < len(sizes):
                before = stops[first] - sizes[first]
                last = max(first + 1, int(np.searchsorted(stops, before + GROUP_IDS, side="right")))
                window, place, item, start, length = np.array(pack_group(sizes[first:last].tolist(), capacity), np.int64).T
                begins = np.flatnonzero(place == 0)
                begin = stops[first + item] - sizes[first + item] + start
                packed, ends = gather(ids, begin, length)
                heads = np.append(ends[begins] - length[begins], len(packed))
                columns = [few.column("doc_id").take(pa.array(first + item)), *map(pa.array, (start, length, place, sizes[first + item]))]
                pieces = pa.StructArray.from_arrays(columns, fields=list(arrow.field("pieces").type.value_type))
                data = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer((4 * heads).astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(len(begins))), data.cast(arrow.field("ids").type),
                     pa.ListArray.from_arrays(pa.array(np.append(begins, len(item)), pa.int32()), pieces).cast(arrow.field("pieces").type)],
                    schema=arrow,
                )
                number, first = number + len(begins), last

    piece = StructType().add("doc_id", documents.schema["doc_id"].dataType)
    for name in ("start", "length", "offset", "doc_tokens"):
        piece = piece.add(name, "long")
    schema = StructType().add("sequence_id", "long").add("ids", "binary").add("pieces", ArrayType(piece))
    arrow = to_arrow_schema(schema)
    return documents.select("doc_id", "text").mapInArrow(sequences, schema)
