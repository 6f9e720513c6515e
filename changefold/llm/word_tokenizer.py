"""Token ids of whole texts, worked out once for each different word.

A batch of texts is split into words and these are numbered by Arrow; Python sees
each different word once, the tokenizer only those not met before.  The ids of all
texts are then gathered from a table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What a tokenizer file must say for its ids to be those of single words.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PARTS = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
WORD_END = "</w>"
#: Signs that form a part of their own when they close a word.
CLOSING = ".,!?;:#*$%&"
#: Words of one part that lower-casing and composing leave as they are.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
ENDS_PLAIN = "[a-z0-9ß-öø-ÿ]$"
TEXT_BYTES = 4_000_000
WORDS_JOINED = 100


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` with these starts and sizes, one after another, and where each ends."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + sizes, sizes)], ends


def chosen(values: np.ndarray, stops: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` of the runs that end at ``stops``, one after another, and where each ends."""
    starts = np.concatenate([[0], stops[:-1]])[wanted]
    return gather(values, starts, stops[wanted] - starts)


def portions(batch: pa.RecordBatch, column: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of at most ``most`` bytes of text, or of a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def listed(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Ids from a tokenizer that ignores case and whose tokens never reach over white space.

    Other tokenizer files are refused.  At most about ``most`` words stay known.
    """

    def __init__(self, path: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        steps = (told["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        model = told["model"]
        if told["normalizer"] != LOWER_CASE or steps[0].get("pattern") != PARTS or model.get("end_of_word_suffix") != WORD_END or told["post_processor"]:
            raise ValueError(f"{path} does not hold a lower-casing tokenizer of single words")
        self.whole = Tokenizer.from_str(json.dumps(told))
        plain = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *steps[1:]]}
        self.plain = Tokenizer.from_str(json.dumps(told | {"normalizer": None, "added_tokens": [], "pre_tokenizer": plain}))
        self.closes = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.closes[[i for token, i in model["vocab"].items() if token.endswith(WORD_END)]] = True
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {"": 0}
        self.ids, self.stops = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Work out words not known yet.  Closing signs are tokens of their own, so that a word is
        tokenised once however it is closed."""
        column = pa.array(words, pa.string())
        stems = pc.utf8_rtrim(column, characters=CLOSING)
        stems = listed(pc.if_else(pc.match_substring_regex(stems, ENDS_PLAIN), stems, column))
        tails = [word[len(stem) :] for word, stem in zip(words, stems)]
        self._tokenize([w for w in dict.fromkeys(stems + tails) if w not in self.numbers])
        closed = [(w, s, t) for w, s, t in zip(words, stems, tails) if t]
        if closed:
            parts = np.array([[self.numbers[s], self.numbers[t]] for _, s, t in closed]).reshape(-1)
            ids, stops = chosen(self.ids, self.stops, parts)
            self._add([w for w, _, _ in closed], ids, stops[1::2])

    def _tokenize(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN.fullmatch(w)]
        others = [w for w in words if not PLAIN.fullmatch(w)]
        joined = [" ".join(plain[i : i + WORDS_JOINED]) for i in range(0, len(plain), WORDS_JOINED)]
        encoded = self.plain.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        self._add(plain, ids, np.flatnonzero(self.closes[ids]) + 1)
        found = [e.ids for e in self.whole.encode_batch_fast(others, add_special_tokens=False)]
        self._add(others, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(f) for f in found], dtype=np.int64))

    def _add(self, words: list[str], ids: np.ndarray, stops: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.stops), len(self.stops) + len(words))))
        self.stops = np.concatenate([self.stops, len(self.ids) + stops])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one text after another, and where each text's end; null is empty."""
        texts = pc.fill_null(texts, "")
        # Special tokens are spelt with these signs and keep their case.
        lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        coded = lists.flatten().dictionary_encode()
        words = listed(coded.dictionary)
        if len(self.numbers) > self.most:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            unknown = [words[i] for i in new]
            self._learn(unknown)
            numbers[new] = [self.numbers[w] for w in unknown]
        ids, stops = chosen(self.ids, self.stops, numbers[coded.indices.to_numpy()])
        ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
        return ids, np.concatenate([[0], stops])[ends]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python process, so that its words stay known."""
    return WordTokenizer(path)


def with_end(ids: np.ndarray, stops: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, stops, np.uint32(end_id)), stops + np.arange(1, len(stops) + 1)
