"""Quality rules: word statistics, and a line model that finds boilerplate.

A linear-chain conditional random field labels every line of a text as content
or boilerplate, from the make-up of its characters and from the labels of its
neighbours.  A document stays if most of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of bytes: 0 white space, 1 lower case and other letters, 2 capitals, 3 digits,
#: 4 junk symbols, 5 sentence ends and commas, 6 other signs, 7 later bytes of a character.
KIND = np.full(256, 6, np.uint8)
for kind, members in (
    (0, b" \t\n\x0b\x0c\r"), (1, bytes(range(97, 123)) + bytes(range(192, 256))), (2, bytes(range(65, 91))),
    (3, b"0123456789"), (4, b"#*$%&|<>"), (5, b".,;:?"), (7, bytes(range(128, 192))),
):
    KIND[list(members)] = kind
FEATURES = 9
WINDOW = 64


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each line that has a word: its features, and its number of words."""
    kinds = KIND[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(np.frombuffer(b"\n" + text[:-1], np.uint8) == 10)
    sums = np.stack([np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(7)], axis=1)
    solid = kinds != 0
    begins = solid & ~np.concatenate([[False], solid[:-1]])
    words = np.add.reduceat(begins.astype(np.int32), starts)
    keep = words > 0
    sums, words = sums[keep].astype(float), words[keep]
    signs = sums[:, 1:].sum(axis=1)
    shares = sums[:, 2:] / signs[:, None]
    return np.column_stack([
        np.ones(len(words)), shares * 4, signs / words / 8, sums[:, 4] / words, np.minimum(words, 50) / 50,
    ]), words


@dataclass(frozen=True)
class LineModel:
    """Weights of content over boilerplate by feature; transition scores by label (1: content) before and after."""

    weights: np.ndarray
    moves: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely sequence of labels (Viterbi)."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        junk, content, back = 0.0, scores[0], []
        for s in scores[1:]:
            from_junk, from_content = junk + bc > content + cc, junk + bb > content + cb
            back.append((not from_content, not from_junk))
            junk, content = max(junk + bb, content + cb), max(junk + bc, content + cc) + s
        out = [content >= junk]
        for before in reversed(back):
            out.append(before[out[-1]])
        return np.array(out[::-1])


#: Keeps every line; for corpora without labelled documents of both kinds.
KEEP_ALL = LineModel(np.eye(FEATURES)[0], np.zeros((2, 2)))


def fit_line_model(sequences: list[np.ndarray], labels: list[int], steps: int = 150) -> LineModel:
    """Maximise the likelihood of labelled line sequences, all of a document's lines sharing its label."""
    if len(set(labels)) < 2:
        return KEEP_ALL
    cut = [(s[i : i + WINDOW], y) for s, y in zip(sequences, labels) for i in range(0, len(s), WINDOW)]
    x, mask = np.zeros((len(cut), WINDOW, FEATURES)), np.zeros((len(cut), WINDOW), bool)
    for i, (s, _) in enumerate(cut):
        x[i, : len(s)], mask[i, : len(s)] = s, True
    y = np.array([c[1] for c in cut])
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    theta, speed, mean, square = np.zeros(FEATURES + 4), 0.15, 0.0, 0.0
    lengths = mask.sum(axis=1)
    for step in range(1, steps + 1):
        w, moves = theta[:FEATURES], theta[FEATURES:].reshape(2, 2)
        unary = np.stack([np.zeros(mask.shape), x @ w], axis=2)
        ahead, behind = np.zeros(unary.shape), np.zeros(unary.shape)
        ahead[:, 0] = unary[:, 0]
        for t in range(1, WINDOW):
            nxt = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + unary[:, t]
            ahead[:, t] = np.where(mask[:, t, None], nxt, ahead[:, t - 1])
        for t in range(WINDOW - 2, -1, -1):
            after = behind[:, t + 1] + unary[:, t + 1]
            nxt = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            behind[:, t] = np.where(mask[:, t + 1, None], nxt, 0.0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * mask
        wrong = ((y[:, None] * mask) - content) * balance[:, None]
        gradient = np.zeros(FEATURES + 4)
        gradient[:FEATURES] = np.einsum("nt,ntf->f", wrong, x)
        pair = ahead[:, :-1, :, None] + moves + (unary + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(pair) * mask[:, 1:, None, None]).sum(axis=1)
        seen = np.zeros((len(cut), 2, 2))
        seen[np.arange(len(cut)), y, y] = lengths - 1
        gradient[FEATURES:] = ((seen - expected) * balance[:, None, None]).sum(axis=0).ravel()
        gradient -= 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def train_line_model(documents: DataFrame, labels: DataFrame, most: int = 3000) -> LineModel:
    """Fit on up to ``most`` labelled documents, picked by a hash of their id; their whole texts count."""
    picked = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(most)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t)[0].astype("<f4").tobytes() if t and t.strip() else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found, pa.binary())], ["quality", "lines"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(picked, "doc_id").select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        rows, "quality int, lines binary"
    ).filter("length(lines) > 0").collect()
    sample.sort(key=lambda r: (r.quality, r.lines))
    return fit_line_model([np.frombuffer(r.lines, "<f4").reshape(-1, FEATURES).astype(float) for r in sample], [r.quality for r in sample])


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words which the text has more than once."""
    n = len(words) - 2
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
    triples = pairs[:-1] * len(ids) + codes[2:]
    order = np.argsort(triples, kind="stable")
    same = np.diff(triples[order]) == 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(n + 2, bool)
    for i in range(3):
        covered[i : i + n] |= again
    return int(covered.sum())


def judged(text: bytes | None, model: LineModel, content_share: float) -> tuple:
    """One document's row of ``rate_documents``, without its id."""
    words = (text or b"").split()  # for bytes: at space and 9 to 13
    if not words:
        return 0, 0, 0, 0, 0, True, 0.0, False
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=8)
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    features, counts = line_features(text)
    share = float(counts[model.labels(features)].sum() / counts.sum())
    return len(words), int(kinds[1:7].sum()), int(kinds[4]), len(lines) - len(set(lines)), repeats, failed, share, not failed and share >= content_share


def rate_documents(documents: DataFrame, model: LineModel, content_share: float = 0.5) -> DataFrame:
    """``documents`` with word statistics, the share of words in content lines, and whether to keep each.

    Too few words, or more than half of them in repeated runs, fail a document
    outright.  Null, empty and blank texts have no words and fail.  Repeated rows
    are rated one by one.  A column named like an added one is replaced.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "base_failed": "boolean", "content_share": "double", "kept": "boolean"}
    types = [{"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[t] for t in added.values()]
    own = [c for c in documents.columns if c.lower() not in added]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judged(t, model, content_share) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(added), types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in own] + columns, own + list(added))

    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in own] + [f"{c} {t}" for c, t in added.items()])
    return documents.select(*own).mapInArrow(rows, schema)
