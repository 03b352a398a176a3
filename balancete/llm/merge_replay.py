"""Byte-level byte-pair encoding by replaying all merges over a corpus at once, from a file of ranks.

The texts that a Python worker meets are a corpus, of which it keeps the distinct stretches, mostly words, between
places where the split pattern surely cuts. The words of new ones lie one after another, and an index leads from the rank of each token pair to its positions in them. Ranks are taken in ascending
order. A merge looks only at the two pairs beside it, so a word of any length costs no more than its own merges.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from balancete.llm.words import as_binary, ragged, text_bytes, word_starts

#: How texts are split into words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are looked up together; it bounds the memory of a task whatever the length of its texts.
STEP_BYTES = 4 << 20
#: Distinct stretches of a corpus, after which a new one begins.
KNOWN = 1_200_000
#: Token pairs whose ranks are remembered.
PAIRS = 500_000
_UNASSIGNED = "͸"


@lru_cache(maxsize=1)
def newer_characters() -> dict[int, str]:
    """Letters and digits of a Unicode version that tiktoken doesn't know yet, each with a character that no version assigns."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        newer |= {*regex.findall(kind, every)} - {*bytes(known.encode_ordinary(every)).decode()}
    return dict.fromkeys(map(ord, newer), _UNASSIGNED)


class _PairRanks(dict):
    """The token that two neighbouring ones make, or -1; a pair is the left one's rank above the right one's."""

    def __init__(self, rank: dict[bytes, int], pieces: list[bytes]):
        self.rank, self.pieces = rank, pieces

    def __missing__(self, pair: int) -> int:
        found = self[pair] = self.rank.get(self.pieces[pair >> 32] + self.pieces[pair & 0xFFFFFFFF], -1)
        return found


class Ranks:
    """The tokens of a rank file, in which a token's rank is its id, with the ids of the stretches of text met so far."""

    def __init__(self, rank: dict[bytes, int], pattern: str = PATTERN, most: int = KNOWN):
        self.rank, self.most = rank, most
        self.pattern = regex.compile(pattern)
        self.newer = {*map(chr, newer_characters())}
        pieces = [b""] * (max(rank.values()) + 1)
        for piece, r in rank.items():
            pieces[r] = piece
        self.pieces = pa.array(pieces, pa.large_binary())
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        self.merged = _PairRanks(rank, pieces)
        self.forget()

    def forget(self) -> None:
        """Begin a new corpus."""
        self.merged.clear()
        self.stretches = pa.array([], pa.large_binary())
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def words(self, text: str) -> Iterable[str]:
        """The words of a text in turn."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.pattern.findall(text)
        return (text[slice(*m.span())] for m in self.pattern.finditer(text.translate(newer_characters())))

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array and the offset of each word's, n + 1 long."""
        data, offsets = text_bytes(pa.array(words, pa.large_binary()))
        n, merged = len(data), self.merged
        symbols = self.byte[data]
        begins, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        begins[offsets], ends[offsets[1:] - 1] = True, True
        left = np.flatnonzero(~ends[:n])
        pairs, kind = np.unique(symbols[left] << 32 | symbols[left + 1], return_inverse=True)
        ranks = np.array([merged[p] for p in pairs.tolist()], np.int64)[kind] if len(pairs) else left
        order = np.argsort(ranks, kind="stable")
        found, first = np.unique(ranks[order], return_index=True)
        if len(merged) > PAIRS:
            merged.clear()
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(left[order], first[1:])) if r >= 0}
        token = symbols.tolist()
        after = np.where(ends[:n], -1, np.arange(1, n + 1)).tolist()
        before = np.where(begins[:n], -1, np.arange(-1, n - 1)).tolist()
        waiting, disordered = list(places), []
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            for at in sorted(places.pop(rank)):
                right = after[at]
                if right < 0 or token[at] < 0 or merged[token[at] << 32 | token[right]] != rank:
                    continue  # an earlier merge took one of the two
                token[at], token[right] = rank, -1
                after[at] = beyond = after[right]
                if beyond >= 0:
                    before[beyond] = at
                    new = merged[rank << 32 | token[beyond]]
                    if new >= 0:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(waiting, new)
                        if new < rank:
                            disordered.append(at)
                previous = before[at]
                if previous >= 0:
                    new = merged[token[previous] << 32 | rank]
                    if new >= 0:
                        if new in places:
                            places[new].append(previous)
                        else:
                            places[new] = [previous]
                            heappush(waiting, new)
                        if new < rank:
                            disordered.append(at)
        symbols = np.array(token, np.int64)
        counts = np.concatenate([[0], np.cumsum(symbols >= 0)])[offsets]
        ids = symbols[symbols >= 0].astype(np.uint32)
        if not disordered:
            return ids, counts
        # a merge made a pair of a lower rank: in such a word the order of single merges counts
        parts = np.split(ids, counts[1:-1])
        for k in np.unique(np.searchsorted(offsets, disordered, "right") - 1).tolist():
            parts[k] = self.one_by_one(words[k])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def one_by_one(self, word: bytes) -> np.ndarray:
        """Ids of a word, merging the leftmost pair of the lowest rank each time."""
        token, n, merged = self.byte[np.frombuffer(word, np.uint8)].tolist(), len(word), self.merged
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        pair = lambda at: merged[token[at] << 32 | token[after[at]]]
        waiting = [(pair(at), at) for at in range(n - 1) if pair(at) >= 0]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            right = after[at]
            if right < 0 or token[at] < 0 or pair(at) != rank:
                continue
            token[at], token[right], after[at] = rank, -1, after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (at, before[at]):
                if left >= 0 and after[left] >= 0 and pair(left) >= 0:
                    heappush(waiting, (pair(left), left))
        return np.array([t for t in token if t >= 0], np.uint32)

    def learn(self, stretches: pa.Array) -> None:
        """Encode stretches that are new in the corpus. A word that is a token itself is never merged from parts."""
        place: defaultdict[str, int] = defaultdict(count().__next__)  # of each distinct word
        found, sizes = array("q"), array("q")
        for stretch in stretches.cast(pa.large_string()).to_pylist():
            before = len(found)
            found.extend(map(place.__getitem__, self.words(stretch)))
            sizes.append(len(found) - before)
        words = [w.encode() for w in place]
        whole = np.array([self.rank.get(w, -1) for w in words], np.int64)
        ids, offsets = self.replay([w for w, token in zip(words, whole) if token < 0])
        starts, counts = np.arange(len(words)), np.ones(len(words), np.int64)
        starts[whole < 0], counts[whole < 0] = len(words) + offsets[:-1], np.diff(offsets)
        word, ends = np.array(found, np.int64), np.cumsum(np.array(sizes, np.int64))
        upto = np.concatenate([[0], np.cumsum(counts[word])])
        upto = upto[np.concatenate([[0], ends])]
        self.stretches = pa.concat_arrays([self.stretches, stretches])
        self.starts, self.counts = np.concatenate([self.starts, upto[:-1] + len(self.ids)]), np.concatenate([self.counts, np.diff(upto)])
        self.ids = np.concatenate([self.ids, np.concatenate([whole.astype(np.uint32), ids])[ragged(starts[word], counts[word])]])

    def ids_of(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches in one array, and how many each has."""
        if len(self.stretches) > self.most:
            self.forget()
        coded = stretches.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.stretches)
        new = pc.is_null(known)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self.stretches) + np.arange(known.null_count)
        if known.null_count:
            self.learn(coded.dictionary.filter(new))
        at = place[coded.indices.to_numpy()]
        return self.ids[ragged(self.starts[at], self.counts[at])], self.counts[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array and the offset of each text's ids, n + 1 long; null counts as empty."""
        data, offsets = text_bytes(texts)
        parts, upto = [np.zeros(0, np.uint32)], np.zeros(len(offsets), np.int64)
        begin, total, step = 0, 0, STEP_BYTES
        while begin < len(data):
            end = min(begin + step, len(data))
            first, last = np.searchsorted(offsets, [begin, end + 1])
            starts = word_starts(data[begin:end], np.concatenate([[0], offsets[first:last] - begin]))
            if end < len(data):  # the last stretch may go on
                if len(starts) < 3:
                    step *= 2
                    continue
                starts = starts[:-1]
                end = begin + int(starts[-1])
            ids, counts = self.ids_of(as_binary(data[begin:end], starts))
            parts.append(ids)
            last = np.searchsorted(offsets, end + 1)
            upto[first:last] = total + np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets[first:last] - begin)]
            begin, total, step = end, total + len(ids), STEP_BYTES
        return np.concatenate(parts), upto

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes of each range of ids."""
        data, ends = text_bytes(self.pieces.take(pa.array(ids)))
        return as_binary(data, ends[offsets])


@lru_cache(maxsize=2)
def load_ranks(path: str, pattern: str = PATTERN) -> Ranks:
    """The tokens of a rank file: a line for each, with its bytes in base 64 and its rank."""
    pa.set_memory_pool(pa.system_memory_pool())  # gives memory back between batches
    with open(path, "rb") as lines:
        return Ranks({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}, pattern)


def encode(text: Column | str, path: str, pattern: str = PATTERN) -> Column:
    """Token ids of a text column by the rank file at `path`, without special tokens.

    The result is binary: the ids one after another as little-endian unsigned 32-bit integers. Null and empty texts
    give no ids.
    """

    @arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, offsets = load_ranks(path, pattern).encode(texts)
        return as_binary(ids.astype("<u4", copy=False).view(np.uint8), offsets * 4).cast(pa.binary())

    return ids_of(text)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes of token ids as `encode` returns them; null gives none. They are UTF-8 for the ids of a whole text."""

    @arrow_udf("binary")
    def bytes_of(coded: pa.Array) -> pa.Array:
        data, offsets = text_bytes(coded)
        return load_ranks(path).decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4).cast(pa.binary())

    return bytes_of(ids)
