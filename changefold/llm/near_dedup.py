"""MinHash near-duplicates through a multi-index Hamming join.

A document's signature is a row of 16-bit MinHash values.  It is cut into
chunks, and of every chunk all variants with one value left out are keys.  By
the pigeonhole principle, two signatures with fewer than twice as many
differing values as there are chunks share such a key.  The number of chunks
follows from the wanted similarity, so that a pair at the very threshold is
missed less than once in 2,000 times, and more similar ones far more rarely.

Documents with equal shingle sets are one node from the start.  Nodes that
keys connect form clusters; a document can only be linked inside its cluster.
There, links are confirmed on the full shingle sets: small clusters many at a
time, large ones in pairs of blocks, first with some of their nodes and then only
for nodes that these did not connect.  Each task returns who is linked as a star
around the smallest node, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.words import Remembered
from changefold.operators.components import connected_components
from changefold.session import checkpointed

CHUNK = 7
BLOCK = 256


def chunks_needed(similarity: float, missed: float = 5e-4) -> int:
    """Chunks for which pairs at ``similarity`` are missed at most so often."""
    differ = 1 - similarity
    one_chunk = 1 - sum(comb(CHUNK, k) * differ**k * similarity ** (CHUNK - k) for k in (0, 1))
    return max(1, int(np.ceil(np.log(missed) / np.log(max(one_chunk, 1e-12)))))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes; words are hashed once and remembered up to a bound."""

    def __init__(self, words: int):
        self.words, self.mixers = words, odd_numbers(words, 5)
        self.known = Remembered(xxhash.xxh64_intdigest)

    def __call__(self, text: bytes | None) -> np.ndarray:
        parts = (text or b"").lower().split()  # for bytes: A-Z, and space and 9 to 13
        if not parts:
            return np.empty(0, np.uint64)
        if len(parts) < self.words:
            return np.array([xxhash.xxh64_intdigest(b" ".join(parts), seed=len(parts))], np.uint64)
        codes = np.array([self.known[w] for w in parts], np.uint64)
        n = len(parts) - self.words + 1
        mixed = np.zeros(n, np.uint64)
        for i, m in enumerate(self.mixers):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * m + codes[i : i + n]
        return np.unique((mixed ^ (mixed >> np.uint64(32))) * self.mixers[0])


def signature(shingles: np.ndarray, mixers: np.ndarray) -> np.ndarray:
    """16 bits for each mixer: of the shingle whose hash it makes smallest."""
    least = np.full(len(mixers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[start : start + 2048, None] * mixers).min(axis=0))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype("<u2")


def described(documents: DataFrame, words: int, chunks: int) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit name of the set, and its signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, mixers = Shingler(words), odd_numbers(chunks * CHUNK, 7)
        for batch in batches:
            sizes, names, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingler(text.as_py())
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles, mixers).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_name", "signature"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, f"doc_id {kind}, n_shingles long, set_name binary, signature binary"
    )


def keyed(nodes: DataFrame, chunks: int) -> DataFrame:
    """``(key, node)`` for every chunk of a node's signature and every value left out of it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = odd_numbers(chunks * CHUNK, 11).reshape(1, chunks, CHUNK)
        salts = odd_numbers(chunks * CHUNK, 13).reshape(1, chunks, CHUNK)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, chunks, CHUNK)
            parts = (values.astype(np.uint64) + np.uint64(1)) * factors
            keys = (parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts + salts) * factors[0, 0, 0]
            nodes = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), chunks * CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], ["key", "node"])

    return nodes.select("node", "signature").mapInArrow(rows, "key long, node long")


def candidate_clusters(nodes: DataFrame, chunks: int) -> DataFrame:
    """``(node, component)`` for all nodes that share a key with another one."""
    keys = checkpointed(keyed(nodes, chunks))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    return connected_components(keys.join(shared.select("key", "first"), "key"), "first", "node")


def common_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set in ``rows`` with every one in ``columns``."""
    if len(rows) == len(columns) == 1:
        return np.array([[len(np.intersect1d(rows[0], columns[0], assume_unique=True))]])
    a, b = np.concatenate(rows), np.concatenate(columns)
    both = np.intersect1d(a, b)
    row_of, column_of = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (rows, columns))
    out = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, len(both), 4096):
        part = both[start : start + 4096]
        dense = []
        for values, owner, n in ((a, row_of, len(rows)), (b, column_of, len(columns))):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            m = np.zeros((n, len(part)), np.float32)
            m[owner[hit], at[hit]] = 1
            dense.append(m)
        out += dense[0] @ dense[1].T
    return out.astype(np.int64)


def stars(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``rows`` and ``columns`` as pairs of each node and the smallest one it reaches."""
    found, open_rows, open_columns = [], np.ones(len(rows), bool), np.ones(len(columns), bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        if not open_rows[start]:
            continue
        new_rows, members = np.array([start]), []
        open_rows[start] = False
        while len(new_rows):
            members.append(rows[new_rows])
            new_columns = np.flatnonzero(linked[new_rows].any(axis=0) & open_columns)
            open_columns[new_columns] = False
            members.append(columns[new_columns])
            new_rows = np.flatnonzero(linked[:, new_columns].any(axis=1) & open_rows)
            open_rows[new_rows] = False
        nodes = np.unique(np.concatenate(members))
        found += [(int(nodes[0]), int(x)) for x in nodes[1:]]
    return found


def dealt_to_tasks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` in tasks that together compare every ``open`` node with all of its component.

    ``sizes`` has the nodes ``n`` of each component, and in how many blocks its
    ``opened`` and ``settled`` ones are cut.  Components with one block go many to a
    task; others get one for each pair of blocks of which one or both are open.
    """
    single = F.col("opened") + F.col("settled") == 1
    groups = sizes.filter(single).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BLOCK + 1
    place = F.xxhash64("node", F.lit("block"))
    block = F.when(F.col("open"), F.pmod(place, "opened")).otherwise(F.col("opened") + F.pmod(place, "settled")).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("open"), F.col("opened") + F.col("settled")).otherwise(F.col("opened")).cast("int") - 1)
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    return (
        members.join(sizes, "component").withColumn("block", block).withColumn("other", F.explode(others))
        .withColumn("task", F.when(single, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(pair))
        .select("task", "component", "block", "node", "shingles")
    )


def links_in_tasks(dealt: DataFrame, similarity: int) -> DataFrame:
    """``(component, a, b)`` with pairs that connect the nodes which each task finds linked."""

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        for component, cluster in group.groupby("component", sort=False):
            sides = []
            for _, side in cluster.groupby("block"):
                sets = [np.frombuffer(x, np.uint64) for x in side["shingles"]]
                sides.append((side["node"].to_numpy(), sets, np.array([len(s) for s in sets])))
            (a, sets_a, sizes_a), (b, sets_b, sizes_b) = sides[0], sides[-1]
            common = common_counts(sets_a, sets_b)
            hits = 100 * common >= similarity * (sizes_a[:, None] + sizes_b[None, :] - common)
            if len(sides) == 1:
                np.fill_diagonal(hits, False)
            found += [(component, *link) for link in stars(hits, a, b)]
        return pd.DataFrame(found, columns=["component", "a", "b"], dtype="int64")

    return dealt.groupBy("task").applyInPandas(linked, "component long, a long, b long")


def confirmed_links(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all nodes linked at ``similarity`` percent.

    ``members`` has ``component``, ``node`` (a hash) and the full set as ``shingles``.
    The smallest nodes of each component, about ``BLOCK``, are compared with all
    others first.  Those linked to the busiest of them need no comparison among
    themselves; only the nodes left open are compared with the rest.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    sizes = checkpointed(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).withColumns({"opened": F.lit(1), "settled": (blocks - 1).cast("int")}))
    smallest = (F.col("settled") == 0) | ((F.col("node") / 2.0**64 + 0.5) * (F.col("settled") + 1) < 1)
    large = sizes.filter("settled > 0").select("component", "settled")
    first = members.join(sizes.select("component", "settled"), "component").withColumn("open", smallest).drop("settled")
    links = links_in_tasks(dealt_to_tasks(first, sizes), similarity)
    if large.isEmpty():
        return links
    links = checkpointed(links)
    counts = links.join(large, "component").groupBy("component", "a").count()
    busiest = counts.groupBy("component").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    settled = links.join(busiest, ["component", "a"]).select(F.col("b").alias("node"), F.lit(False).alias("open")).distinct()
    rest = members.select("component", "node").join(large, "component").filter(~smallest).drop("settled")
    rest = checkpointed(rest.join(settled, "node", "left").withColumn("open", F.coalesce("open", F.lit(True))))
    cut = [F.ceil(F.count_if(which) / BLOCK).cast("int").alias(name) for name, which in (("opened", F.col("open")), ("settled", ~F.col("open")))]
    sizes = checkpointed(rest.groupBy("component").agg(F.count(F.lit(1)).alias("n"), *cut).filter("opened > 0"))
    if sizes.isEmpty():
        return links
    again = members.join(rest.select("node", "open"), "node")
    return links.unionByName(links_in_tasks(dealt_to_tasks(again, sizes), similarity))


def near_duplicates(documents: DataFrame, words: int = 5, similarity: int = 80, missed: float = 5e-4) -> DataFrame:
    """Every document with the size of its shingle set and its group.

    Documents are linked if their sets of ``words``-word shingles (A-Z in lower
    case) are similar to ``similarity`` percent; ``component_id`` is the
    smallest ``doc_id`` (an integer) that links reach.  Texts with fewer words
    are one shingle.  Null or blank texts, and documents without id, stay alone.
    Repeated rows stay repeated; an empty table gives an empty result.  ``missed``
    is how often a pair at the very threshold may go unseen; less costs more keys.
    """
    chunks = chunks_needed(similarity / 100, missed)
    rows = checkpointed(described(documents, words, chunks))
    nodes = checkpointed(
        rows.filter("set_name is not null and doc_id is not null").groupBy("set_name")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
        .withColumn("node", F.xxhash64("set_name"))
    )
    clusters = candidate_clusters(nodes, chunks)
    wanted = checkpointed(clusters.join(nodes.select("node", "doc_id", "set_name"), "node"))

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler(t.as_py()).tobytes() for t in batch.column("text")]
            # Rows that repeat an id with another text have another set.
            same = pa.array([xxhash.xxh3_128_digest(s) == n.as_py() for s, n in zip(sets, batch.column("set_name"))], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("component"), batch.column("node"), pa.array(sets, pa.binary())], ["component", "node", "shingles"]
            ).filter(same)

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    members = texts.join(wanted, "doc_id").select("component", "node", "set_name", "text").mapInArrow(
        with_shingles, "component long, node long, shingles binary"
    ).dropDuplicates(["node"])
    links = connected_components(confirmed_links(checkpointed(members), similarity))
    named = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select("set_name", "component_id")
    return rows.join(ids, "set_name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``documents`` with one document left of each group, repeated rows included."""
    decided = near_duplicates(documents, words, similarity).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    dropped = decided.filter(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*documents.columns)
