"""SentencePiece encoding and decoding for models of the merge (BPE) type.

A text is encoded from left to right with the longest piece that an
Aho-Corasick automaton finds at each place.  A piece may follow another only
if merging the two texts anew gives these same two pieces; else the next
shorter one is tried, and places from which nothing leads on are marked and not
entered again.  The result equals merging the whole text step by step, but takes
time in proportion to its length.  Pieces never reach over a word's start, so
words are encoded one by one and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.words import Remembered

SPACE = "▁"
DOCUMENTS_AT_ONCE = 500


class Codec:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {i: int(p[3:5], 16) for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        usable = [i for i in range(len(self.pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in usable}
        self.scores = {self.pieces[i]: model.get_score(i) for i in usable}
        self.texts = [" ⁇ " if model.is_unknown(i) else "" if model.is_control(i) else p.replace(SPACE, " ") for i, p in enumerate(self.pieces)]
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("pieces of this model reach over the starts of words")
        apart = "" if any("\n" in p for p in self.ids) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|\n")
        self.follows = Remembered(lambda pair: self.merged(pair[0] + pair[1]) == [p for p in pair if p], 500_000)
        self.known = Remembered(self._word)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best pair again and again."""
        parts, scores = list(text), self.scores
        while True:
            best, top = -1, -np.inf
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and score > top:
                    best, top = i, score
            if best < 0:
                return parts
            parts[best : best + 2] = [parts[best] + parts[best + 1]]

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters that no piece has stand alone."""
        # Matches come in order of their ends, so the longest from each place comes last.
        longest = {end - length + 1: length for end, length in self.automaton.iter(text)}
        dead, path, at, before, piece = bytearray(len(text) + 1), [], 0, "", None
        follows, shorter = self.follows, self.shorter
        while at < len(text):
            if piece is None:
                length = longest.get(at)
                if length is None:
                    path.append(text[at])
                    at, before = at + 1, ""
                    continue
                piece = text[at : at + length]
            end = at + len(piece)
            if not dead[end] and follows[before, piece]:
                path.append(piece)
                at, before, piece = end, piece, None
                continue
            piece = shorter[piece]
            while piece is None:
                dead[at] = 1
                last = path.pop()
                at -= len(last)
                piece = shorter[last]
                before = path[-1] if path and path[-1] in self.ids else ""
        return path

    def _word(self, word: str) -> tuple[bytes, str]:
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(self.model.unk_id())
        return array("i", ids).tobytes(), self.plain(ids)

    def plain(self, ids: list[int]) -> str:
        """The text of some ids within a document, spaces at its start included."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids])
        out, run = [], bytearray()
        for i in ids:
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            out += run.decode(errors="replace"), self.texts[i]
            run.clear()
        return "".join(out) + run.decode(errors="replace")

    def encode(self, text: str) -> np.ndarray:
        return self.both(text)[0]

    def decode(self, ids: list[int]) -> str:
        return self.plain(ids).removeprefix(" ")

    def both(self, text: str) -> tuple[np.ndarray, str]:
        """A text's ids, and the text that these ids give."""
        words = self.word.findall(self.model.normalize(text)) if text else []
        found = [self.known[w] if len(w) < 60 else self._word(w) for w in words]
        return np.frombuffer(b"".join([f[0] for f in found]), "<i4"), "".join([f[1] for f in found]).removeprefix(" ")


@lru_cache(maxsize=1)
def shared_codec(path: str) -> Codec:
    """One codec for each Python process, so that its words stay known."""
    return Codec(path)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the text's ``ids`` and the ``decoded`` text of every document.

    ``model`` is the path of the model file on every machine.  No begin or end
    ids are added.  Null and empty texts give no ids and an empty text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = shared_codec(model).both
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids, texts = zip(*(both(t.as_py() or "") for t in part.column("text")))
                ends = np.cumsum([0, *map(len, ids)]).astype("<i4")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        rows, f"doc_id {kind}, ids array<int>, decoded string"
    )
