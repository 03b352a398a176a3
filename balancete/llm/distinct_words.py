"""Byte-pair encoding of a whole table through one table of its distinct words, and decoding by a join of ids to pieces.

Texts are cut into words in blocks of some megabytes. A block keeps its distinct words once, and its texts become
places in that word list. Blocks are stored once, dealt by their number, and never move again. Only their word lists
do, compressed and dealt into shares by a hash of the word: each share encodes its distinct words once and answers
every block with the ids of the words that it asked for; by position these go to the texts.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from balancete.llm.bpe import WordTable, word_table
from balancete.llm.words import as_binary, ragged, slices, text_bytes, word_starts
from balancete.session import store_by

#: Bytes of text in a block. Larger blocks repeat fewer words and take more memory.
BLOCK_BYTES = 16 << 20
#: Shares of the words for each shuffle partition; several even out their sizes.
SHARES = 4
#: Words of a block that are turned into ids and text at once; it bounds the memory beside the result.
WORDS_AT_ONCE = 1 << 20
#: Ends a word in a packed list; UTF-8 never has this byte.
_END = 0xFF


def _word_offsets(table: WordTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts, the offsets between their words and those between the texts.

    A text with a special token stays one word, and so does every text if the tokenizer can't be used word by word.
    """
    data, offsets = text_bytes(texts)
    if not table.by_words:
        return data, np.unique(offsets), offsets
    starts = word_starts(data, offsets)
    for special in table.special:
        for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
            starts = starts[(starts <= offsets[i]) | (starts >= offsets[i + 1])]
    return data, starts, offsets


def _packed(data: np.ndarray) -> bytes:
    """Compressed bytes of an array, after their number."""
    raw = data.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), kind)


def _packed_places(places: np.ndarray) -> bytes:
    """Places by bytes of equal weight; frequent words have low places, so most high bytes are zero."""
    return _packed(np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T))


def _unpacked_places(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(_unpacked(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packed_words(words: pa.Array, ends: np.ndarray) -> list[bytes]:
    """The words up to each of the ends as one compressed list; lists without words are empty."""
    data, offsets = text_bytes(words)
    data, offsets = np.insert(data, offsets[1:], _END), offsets + np.arange(len(offsets))
    return [_packed(data[offsets[a] : offsets[b]]) if b > a else b"" for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]


def _unpacked_words(lists: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of packed lists in one array, and where each list begins, with the end."""
    parts = [_unpacked(x, np.uint8) for x in lists if x]
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    ends = np.flatnonzero(data == _END)
    upto = np.searchsorted(ends, np.cumsum([0, *(int.from_bytes(x[:8], "little") for x in lists)]))
    return as_binary(data[data != _END], np.r_[0, ends - np.arange(len(ends))]), upto


def _share_of(words: pa.Array, shares: int) -> np.ndarray:
    """The share of each word, by a polynomial hash of its bytes."""
    data, offsets = text_bytes(words)
    if not len(words):
        return np.zeros(0, np.int64)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    hashed = np.add.reduceat((data.astype(np.uint64) + 1) * powers[np.arange(len(data)) - np.repeat(offsets[:-1], lengths)], offsets[:-1])
    return ((hashed >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def _cut(path: str, shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, text) to one row for each block: its keys, the words in each text, their places, and the distinct words.

    Distinct words are listed by share and by their bytes. `seen` says how often each occurs; places count from the
    most frequent one, in the order of the list where words are equally frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, begin = batch.column(0), batch.column(1).fill_null(""), 0
            for part in slices(texts, BLOCK_BYTES):
                data, starts, offsets = _word_offsets(word_table(path), part)
                coded = as_binary(data, starts).dictionary_encode()
                counts = np.diff(np.searchsorted(starts, offsets)).astype(np.int32)
                words, at = coded.dictionary, coded.indices.to_numpy()
                share, listed = _share_of(words, shares), pc.array_sort_indices(words).to_numpy().astype(np.int64)
                listed = listed[np.argsort(share[listed], kind="stable")]
                seen = np.bincount(at, minlength=len(words))[listed]
                place = np.empty(len(words), np.uint32)
                place[listed[_by_frequency(seen)]] = np.arange(len(words))
                lists = _packed_words(words.take(pa.array(listed)), np.cumsum(np.bincount(share, minlength=shares)))
                one = [pa.array([secrets.randbits(63)], pa.int64())]
                one += [_single(x) for x in (keys.slice(begin, len(part)), pa.array(counts))]
                one += [pa.array([x], pa.binary()) for x in (_packed_places(place[at]), _packed(seen.astype("<u4")))]
                yield pa.RecordBatch.from_arrays([*one, _single(pa.array(lists, pa.binary()))], names=["block", "keys", "counts", "places", "seen", "words"])
                begin += len(part)

    return run


def _by_frequency(seen: np.ndarray) -> np.ndarray:
    return np.argsort(-seen.astype(np.int64), kind="stable")


def _single(values: pa.Array) -> pa.Array:
    """One list of all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _word_ids(word: Column | str, path: str) -> Column:
    @arrow_udf("array<int>")
    def ids_of(words: pa.Array) -> pa.Array:
        ids, offsets = word_table(path).encode(words)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))

    return ids_of(word)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The bytes of every token id of a tokenizer file, as `id` and `piece`; one row for each entry of its vocabulary."""
    found = word_table(path).pieces.cast(pa.binary())
    return spark.createDataFrame(pa.table({"id": pa.array(range(len(found)), pa.int32()), "piece": found}))


def encode_words(words: DataFrame, path: str, *by: str) -> DataFrame:
    """The distinct values of the column `word` with their token `ids` and the bytes that these decode to, `spelled`.

    Columns named in `by` must follow from the word. They are kept, and the result is dealt by them.
    """
    ids = words.select(*by, "word").distinct().withColumn("ids", _word_ids("word", path))
    if by:  # before the pieces make the rows longer
        ids = ids.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
    each = ids.select(*by, "word", F.posexplode_outer("ids").alias("at", "id"))
    # the vocabulary is the tokenizer's, whatever the size of the corpus
    spelled = each.join(F.broadcast(pieces(words.sparkSession, path)), "id", "left").groupBy(*by, "word")
    order = F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("at", "id", F.hex("piece").alias("piece")))))
    return spelled.agg(order.alias("order")).select(*by, "word", F.col("order.id").alias("ids"), F.unhex(F.array_join("order.piece", "")).alias("spelled"))


def _listed_words(asked: pa.Array) -> pa.Array:
    words, upto = _unpacked_words(asked.field("words").to_pylist())
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), words.cast(pa.large_string()).cast(pa.string()))


def _column(table: pa.Table, name: str) -> pa.Array:
    chunks = table[name].chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], table[name].type)


def _answer(asked: pa.Table, found: pa.Table) -> pa.Table:
    """For each block that asks for words of a share their ids, in its order; `spelled` is null where they decode to the words themselves."""
    asking = _column(asked, "asked")
    words, upto = _unpacked_words(asking.field("words").to_pylist())
    known, ids, spelled = (_column(found, c) for c in ("word", "ids", "spelled"))
    known, spelled = known.cast(pa.large_string()).cast(pa.large_binary()), spelled.cast(pa.large_binary())
    at = pc.index_in(words, value_set=known).to_numpy()
    lengths, flat = pc.list_value_length(ids).to_numpy().astype(np.int64), ids.flatten().to_numpy()
    starts, other = np.cumsum(lengths) - lengths, pc.not_equal(known, spelled).to_numpy(zero_copy_only=False)
    rows = []
    for a, b in zip(upto[:-1], upto[1:], strict=True):
        own = at[a:b]
        changed = _packed_words(spelled.take(pa.array(own)), np.array([b - a]))[0] if other[own].any() else None
        rows.append((_packed(lengths[own].astype("<u4")), _packed(flat[ragged(starts[own], lengths[own])].astype("<u4")), changed))
    columns = [pa.array(x, pa.binary()) for x in zip(*rows, strict=True)]
    return pa.table([asking.field("block"), _column(asked, "share"), *columns], names=["of_block", "share", "lengths", "ids", "spelled"])


def _join_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of one block from the ids and bytes of its words."""
    keys, counts = (blocks[c].chunk(0)[0].values for c in ("keys", "counts"))
    upto = np.r_[0, np.cumsum(counts.to_numpy(), dtype=np.int64)]
    places, order = _unpacked_places(blocks["places"][0].as_py()), _by_frequency(_unpacked(blocks["seen"][0].as_py(), "<u4"))
    lists, answers = blocks["words"][0].as_py(), answers.sort_by("share").to_pylist()
    for x in answers:
        lists[x["share"]] = x["spelled"] or lists[x["share"]]
    lengths, ids = (np.concatenate([np.zeros(0, "<u4"), *(_unpacked(x[c], "<u4") for x in answers)]) for c in ("lengths", "ids"))
    lengths = lengths.astype(np.int64)
    starts, lengths, spelled = (np.cumsum(lengths) - lengths)[order], lengths[order], _unpacked_words(lists)[0].take(pa.array(order))
    parts, begin = [], 0
    while begin < len(keys):
        end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + WORDS_AT_ONCE, "right")) - 1)
        at, ends = places[upto[begin] : upto[end]], upto[begin : end + 1] - upto[begin]
        coded = as_binary(ids[ragged(starts[at], lengths[at])].view(np.uint8), np.r_[0, np.cumsum(lengths[at])][ends] * 4)
        data, offsets = text_bytes(spelled.take(pa.array(at)))
        decoded = as_binary(data, offsets[ends])
        try:
            decoded = decoded.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8 become U+FFFD
            decoded = pa.array([t.decode("utf-8", "replace") for t in decoded.to_pylist()], pa.string())
        parts.append(pa.table({"key": keys.slice(begin, end - begin), "ids": coded.cast(pa.binary()), "text": decoded}))
        begin = end
    return pa.concat_tables(parts)


def round_trips(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its `key`, the token `ids` of its text and the `text` that these decode to.

    The ids are those of the tokenizer file at `path` without added special tokens, one after another as little-endian
    unsigned 32-bit integers; a special token's string inside a text is that token. Null and empty texts have no ids
    and decode to an empty text. Repeated rows and keys give one row each, null keys too, and an empty table gives
    none. Other columns are ignored. The tokenizer must decode on bytes.
    """
    if not word_table(path).byte_decoder:
        raise ValueError(f"{path} doesn't decode by joining the bytes of its pieces")
    key_type = docs.select(F.col(key).alias("key")).schema[0]
    cut = StructType(
        [
            StructField("block", LongType()),
            StructField("keys", ArrayType(key_type.dataType)),
            StructField("counts", ArrayType(IntegerType())),
            StructField("places", BinaryType()),
            StructField("seen", BinaryType()),
            StructField("words", ArrayType(BinaryType())),
        ]
    )
    joined = StructType([key_type, StructField("ids", BinaryType()), StructField("text", StringType())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut_up = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(_cut(path, SHARES * parts), cut)
    blocks = store_by(cut_up, "words", "block", parts).frame
    lists = blocks.select("block", F.posexplode("words").alias("share", "words")).filter(F.octet_length("words") > 0)
    # as one column, so that both uses below need the same rows and Spark shuffles them once
    asked = lists.select("share", F.struct("block", "words").alias("asked")).repartition(parts, "share")
    words = asked.select(F.col("share").alias("of_share"), F.explode(arrow_udf(_listed_words, "array<string>")("asked")).alias("word"))
    found = encode_words(words, path, "of_share")
    answers = asked.groupBy("share").cogroup(found.groupBy("of_share")).applyInArrow(_answer, "of_block long, share int, lengths binary, ids binary, spelled binary")
    # a block holds some megabytes of text, or one longer text
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_join_up, joined)
