"""Token windows against the tokenizer library, on texts made up for these tests."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from changefold.llm import queries
from changefold.llm.packing import balance, pack_documents, pack_group
from changefold.llm.word_tokenizer import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_windows(pieces, sizes, capacity):
    """``pieces`` (window, place, item, start, length) hold each item once, in full windows or powers of two."""
    items, windows = collections.defaultdict(list), collections.defaultdict(list)
    for window, place, item, start, length in pieces:
        items[item].append((start, length))
        windows[window].append((place, length))
    for runs in (*items.values(), *windows.values()):
        ends = np.cumsum([length for _, length in sorted(runs)])
        assert [place for place, _ in sorted(runs)] == [0, *ends[:-1]]
    assert {i: sum(n for _, n in runs) for i, runs in items.items()} == dict(sizes)
    lengths = [sum(n for _, n in runs) for runs in windows.values()]
    assert all(n <= capacity and n & (n - 1) == 0 for n in lengths)
    return lengths


@pytest.mark.parametrize("count", [0, 1, 2, 7, 300])
def test_groups_are_packed_without_padding(count):
    rng = random.Random(count)
    for capacity in (1, 64, 2048):
        sizes = [int(rng.lognormvariate(5, 1.5)) + 1 for _ in range(count)]
        lengths = check_windows(pack_group(sizes, capacity), enumerate(sizes), capacity)
        assert sum(n < capacity for n in lengths) < capacity.bit_length()


def test_windows_are_nearly_equal_and_never_too_full():
    rng = random.Random(5)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    dealt = balance(sizes, 2048)
    assert sorted(i for _, items in dealt for i in items) == list(range(400))
    assert all(total == sum(sizes[i] for i in items) <= 2048 for total, items in dealt)
    assert dealt[0][0] - dealt[-1][0] < 2048 / 20 and len(dealt) - sum(sizes) / 2048 < 3
    assert [total for total, _ in balance([5, 5, 5], 8)] == [5, 5, 5]  # two windows would do by their sum


def test_sequences_hold_all_ids_once(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " \n", "It's <|endoftext|> *** É.", *(" ".join(rng.choices(["ba", "Lomi", "ra.", "99", "é!!"], k=rng.randint(1, 400))) for _ in range(300)), "long word " * 9000]
    rows = [(i, t, "made up", i) for i, t in enumerate(texts)] + [(None, "no id", "x", 0), (9, texts[9], "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int").repartition(3)
    packed = pack_documents(documents, PATH, capacity=512).collect()
    whole, found = WordTokenizer(PATH).whole, collections.defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 512 and len(ids) & (len(ids) - 1) == 0
        assert [p.offset for p in row.pieces] == [0, *np.cumsum([p.length for p in row.pieces])[:-1]]
        for p in row.pieces:
            found[p.doc_id].append((p.start, ids[p.offset : p.offset + p.length].tolist(), p.doc_tokens))
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert found.keys() == {r[0] for r in rows}
    for name, text in [(r[0], r[1]) for r in rows if r[0] != 9]:
        ids = [x for _, some, _ in sorted(found[name]) for x in some]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1] and {n for *_, n in found[name]} == {len(ids)}
    assert sum(len(some) for _, some, _ in found[9]) == 2 * found[9][0][2]
    assert pack_documents(documents.limit(0), PATH).count() == 0

    # The job gives the place and checksum of every piece.
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.packed_pieces(spark, str(tmp_path)).filter(F.col("doc_id") != 9).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.doc_id].append(r)
    for name, pieces in by.items():
        ids = np.array([x for _, some, _ in sorted(found[name]) for x in some], "<u4")
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
