"""The manifest against a plain tree over rows made up for these tests."""

import collections
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from changefold.llm import queries
from changefold.llm.manifest import dataset_manifest, proof_root

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves, fan=3):
    """The root, and for each leaf the siblings before and after its way up."""
    proofs, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(place):
            run = leaves[p // fan * fan : p // fan * fan + fan]
            proofs[i].append(("".join(run[: p % fan]), "".join(run[p % fan + 1 :])))
            place[i] = p // fan
        leaves = [digest("".join(leaves[i : i + fan])) for i in range(0, len(leaves), fan)]
    return leaves[0], proofs


def plain_manifest(rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = plain_tree([leaf_of(r) for r in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    return [
        (row, leaf_of(row), trees[name][0], root, proof + above[i])
        for i, name in enumerate(names) for row, proof in zip(groups[name], trees[name][1])
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "é", "", None, "B"]), "en", i % 7, "line\n" * (i % 5) + f"t{i}") for i in range(200)]
    return rows + [(200, "alone", None, None, None), (None, "a", "en", 1, "no id"), (3, *rows[3][1:]), (3, *rows[3][1:]), (300, "a", "en", 0, "")]


def test_manifest_matches_a_plain_tree(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    # Other columns may be named like those that the work adds.
    documents = documents.selectExpr("*", "1 as position", "2 as root", "'x' as `group`").repartition(4)
    want = sorted((str(r[0]), *rest[:3], [tuple(s) for s in rest[3]]) for r, *rest in plain_manifest(rows))
    for levels in (1, 2, 8):
        got = dataset_manifest(documents, COLUMNS, "source", "doc_id", fan=3, levels=levels)
        assert got.filter(proof_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
        assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got.collect()) == want
    assert dataset_manifest(documents.limit(0), COLUMNS, "source", "doc_id").count() == 0
    one = dataset_manifest(documents.filter("doc_id = 200"), COLUMNS, "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root == leaf_of(rows[200]) and one.proof == []


def test_job_finds_changed_documents(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, queries.verified_documents(spark, str(tmp_path)).collect()), key=str)
    want = []
    for row, leaf, subroot, root, proof in plain_manifest(rows):
        seen = row
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4]:
            seen = (*row[:4], row[4].replace("\n", ""))
        folded = leaf_of(seen)
        for before, after in proof:
            folded = digest(before + folded + after)
        want.append((row[0], leaf, subroot, root, digest("".join(b + a for b, a in proof)), folded, folded == root))
    assert got == sorted(want, key=str) and {True, False} == {r[-1] for r in got}
