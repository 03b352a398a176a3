"""Byte-pair encoding and decoding of text columns through a table of distinct words.

Texts are cut into words on their bytes, each distinct word is encoded once and kept in a table, and the ids go
back to the texts by position. Decoding looks every id up in the table of pieces. Both run inside the tasks that
read the texts, so no text is shuffled; the word table lives as long as the Python worker and is bounded.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from balancete.llm.words import as_binary, ragged, slices, text_bytes, word_starts

#: Distinct words kept by a worker before its table starts anew.
TABLE_WORDS = 600_000
_NEVER = np.iinfo(np.int32).max
_PLAIN = "^ ?[A-Za-z\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{FF}]+$"
_PROBE = "The plain word, a naïve Été; it's 42\nDon't  stop.\n\n x_y (ok) ÀB\tz "


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTable:
    """Ids of distinct words under one tokenizer file."""

    def __init__(self, path: str, most: int = TABLE_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core for each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.most = most
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.pieces = self._pieces(vocab, spec.get("added_tokens", []))
        self.byte_decoder = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        characters, suffix = byte_characters(), model.get("end_of_word_suffix") or ""
        self.first = np.array([vocab.get(c, -1) for c in characters], np.int64)
        self.last = np.array([vocab.get(c + suffix, -1) for c in characters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        self.pairs = pa.array(np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.keeps_blank = self._library([" a"]) != self._library(["a"])
        self.clear()
        self.by_words = self._suits(pairs, vocab)
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _pieces(self, vocab: dict, added: list[dict]) -> pa.Array:
        """The bytes of every id."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        names = vocab | {t["content"]: t["id"] for t in added}
        out = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            out[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        return pa.array(out, pa.large_binary())

    def _suits(self, pairs: list, vocab: dict) -> bool:
        """Whether words can be encoded one by one here.

        Each merge must make a new piece of older ones, the normaliser must keep or lower plain letters, and a
        probe text must agree with the library.
        """
        made = {int(m): k for k, m in enumerate(self.merged)}
        in_order = len(made) == len(pairs) and all(made.get(vocab[x], -1) < k for k, p in enumerate(pairs) for x in p)
        letters = "".join(c for c in map(chr, range(256)) if re.fullmatch("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
        normal = self.tokenizer.normalizer.normalize_str(letters) if self.tokenizer.normalizer else letters
        self.lowers = normal == letters.lower()
        if not in_order or normal not in (letters, letters.lower()) or (self.first < 0).any() or (self.last < 0).any():
            return False
        ids, _ = self._by_words(pa.array([_PROBE]))
        return ids.tolist() == self._library([_PROBE])[0]

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge that joins each symbol in `at` with the next of its word, as its place in the list of merges."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = pc.index_in(pa.array(symbols[at] << 32 | symbols[after]), value_set=self.pairs).fill_null(_NEVER).to_numpy()
        return np.where((word[at] == word[after]) & (after > at), found, _NEVER)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words and how many each has; all words take their next merge at the same time."""
        symbols, n = self.first[data], len(offsets) - 1
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(n), np.diff(offsets))
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            over = best == _NEVER
            done.append((word[over], symbols[over]))
            at = np.flatnonzero((rank == best) & ~over)
            place = np.arange(len(at))  # in a run of equal symbols only every other pair can merge
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
            at = at[(place - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = ~over
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            now = np.concatenate([now, now[now > 0] - 1])
            if len(now):
                rank[now] = self._ranks(symbols, word, now)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=n)

    def _learn(self, words: pa.Array) -> None:
        """Encode words that are new and add them to the table."""
        texts = words.cast(pa.large_string())
        plain = pc.match_substring_regex(texts, _PLAIN)
        spelled = texts.filter(plain)
        if not self.keeps_blank:
            spelled = pc.utf8_ltrim(spelled, " ")
        if self.lowers:
            spelled = pc.utf8_lower(spelled)
        ids, lengths = self._merge(*text_bytes(spelled))
        others = self._library(texts.filter(pc.invert(plain)).to_pylist())
        ids = np.concatenate([ids, np.array([i for x in others for i in x], np.uint32)])
        lengths = np.concatenate([lengths, np.fromiter(map(len, others), np.int64, len(others))]).astype(np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.argsort(np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)], kind="stable")
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.words = pa.concat_arrays([self.words, words])
        self.starts, self.lengths, self.ids = np.concatenate([self.starts, starts[place]]), np.concatenate([self.lengths, lengths[place]]), np.concatenate([self.ids, ids])

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        starts = word_starts(data, offsets)
        coded = as_binary(data, starts).dictionary_encode()
        if len(self.words) > self.most:
            self.clear()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        new = pc.is_null(known).to_numpy(zero_copy_only=False)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        if new.any():
            place[new] = len(self.words) + np.arange(new.sum())
            self._learn(coded.dictionary.filter(pa.array(new)))
        at = place[coded.indices.to_numpy()]
        lengths = self.lengths[at]
        upto = np.r_[0, np.cumsum(lengths)]
        return self.ids[ragged(self.starts[at], lengths)], upto[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array and the offset of each text's ids, n + 1 long."""
        texts = texts.fill_null("")
        if not self.by_words:
            return _joined([np.array(x, np.uint32) for x in self._library(texts.to_pylist())])
        marked = np.zeros(len(texts), bool)
        for s in self.special:  # a special token in a text is one id, whatever its words
            marked |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._by_words(texts)
        ids, offsets = self._by_words(texts)
        whole = iter(self._library(texts.filter(pa.array(marked)).to_pylist()))
        return _joined([np.array(next(whole), np.uint32) if m else ids[a:b] for m, a, b in zip(marked, offsets[:-1], offsets[1:], strict=True)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each range of ids; bytes that are no UTF-8 become U+FFFD."""
        if not self.byte_decoder:
            return pa.array([self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())
        joined = self.pieces.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
        data = joined.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(ends[offsets])), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    return ids.astype(np.uint32), np.r_[0, np.cumsum([len(x) for x in parts], dtype=np.int64)].astype(np.int64)


@lru_cache(maxsize=4)
def word_table(path: str) -> WordTable:
    """The worker's table for a tokenizer file; it serves all tasks that the worker runs."""
    pa.set_memory_pool(pa.system_memory_pool())  # gives memory back between batches
    return WordTable(path)


def _encoded(texts: pa.Array, path: str) -> pa.Array:
    parts = []
    for part in slices(texts):
        ids, offsets = word_table(path).encode(part)
        parts.append(as_binary(ids.astype("<u4", copy=False).view(np.uint8), offsets * 4).cast(pa.binary()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _decoded(coded: pa.Array, path: str) -> pa.Array:
    parts = []
    for part in slices(coded.fill_null(b"")):
        data, offsets = text_bytes(part)
        parts.append(word_table(path).decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column as the tokenizer file at `path` gives them, without added special tokens.

    The result is binary: the ids one after another as little-endian unsigned 32-bit integers. Null and empty
    texts give no ids; the string of a special token inside a text is that token.
    """

    @arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _encoded(texts, path)

    return ids_of(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of token ids as `encode` returns them, special tokens included; null gives an empty text."""

    @arrow_udf("string")
    def text_of(coded: pa.Array) -> pa.Array:
        return _decoded(coded, path)

    return text_of(ids)


def round_trip(text: Column | str, path: str) -> Column:
    """Struct of `ids` as `encode` gives them and the `text` that `decode` makes of these, in one pass over the texts."""

    @arrow_udf("struct<ids: binary, text: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], names=["ids", "text"])

    return there_and_back(text)
