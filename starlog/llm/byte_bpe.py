"""Byte-level byte-pair encoding with a given table of merge ranks, and its inverse.

Spark's higher-order functions fold the ranked merges over the bytes of distinct words,
with the ranks as a literal map in the plan.  Most of a corpus consists of few words, so
the most frequent ones are encoded once and shared; of the others, each task encodes a word
when it first meets it.  No text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table

# The split pattern that goes with the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
BUCKET_BITS = 14
# Words that are encoded beforehand and sent to all executors: so many, of so many bytes.
SHARED_WORDS, SHARED_BYTES = 1 << 19, 64
# Longer words (in bytes) are not folded, as that would take time with the square of the length.
LONG_WORD = 256
# A task forgets its own words after so many, which bounds its memory.
TASK_WORDS = 1 << 19
# A pair's rank is kept as a multiple of this, which leaves room for its place in the word.
PLACES = 1 << 32
# Tokens that are decoded at a time.
PIECES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it as often as needed; unlike elements of an array, what
    an aggregate passes on is not copied."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda kept, _: kept, body)


def _rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks by hexadecimal token as one literal: many small maps, as a map is searched from
    its start."""
    buckets: list[dict[str, int]] = [{} for _ in range(1 << BUCKET_BITS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        buckets[zlib.crc32(key.encode()) >> (32 - BUCKET_BITS)][key] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def merged(word: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of one word, as an array<int> expression.

    The word is a row of tokens, in hexadecimal digits, between two nulls; beside each token goes the rank of the pair
    that it makes with the next one.  Each step joins the pair of the lowest rank, the leftmost
    of equals, and looks up only the two pairs that this makes.  The work grows with the square
    of the word's length; ``merged_long`` suits long words.
    """
    def encoded(table: Column) -> Column:
        def rank(token: Column) -> Column:
            bucket = F.shiftright(F.crc32(token.cast("binary")), 32 - BUCKET_BITS).cast("int")
            return F.try_element_at(F.get(table, bucket), token)

        def entry(token: Column, following: Column) -> Column:
            return F.struct(token.alias("token"), (rank(F.concat(token, following))
                                                   * F.lit(PLACES)).alias("pair"))

        def join(state: Column, at: Column) -> Column:
            def token(i: Column) -> Column:
                return F.get(state, i)["token"]

            return _let(F.concat(token(at), token(at + 1)), lambda new: F.flatten(F.array(
                F.slice(state, F.lit(1), at - 1),
                F.array(entry(token(at - 1), new), entry(new, token(at + 2))),
                F.slice(state, at + 3, F.size(state)))))

        def step(state: Column, _: Column) -> Column:
            # The rank is in the upper half and the place in the lower one, so one search for the
            # least number finds both.
            ranked = F.transform(state, lambda x, i: x["pair"] + i)
            return _let(F.array_min(ranked), lambda best: F.when(
                best.isNull(), state).otherwise(
                join(state, best.bitwiseAND(F.lit(PLACES - 1)).cast("int"))))

        def fold(digits: Column) -> Column:
            def byte(i: Column) -> Column:
                two = F.when(i < size, F.substring(digits, i * 2 - 1, F.lit(4)))
                return F.struct(F.substring(digits, i * 2 - 1, F.lit(2)).alias("token"),
                                (rank(two) * F.lit(PLACES)).alias("pair"))

            end = F.array(F.struct(F.lit(None).cast("string").alias("token"),
                                   F.lit(None).cast("bigint").alias("pair")))
            start = F.flatten(F.array(end, F.transform(F.sequence(F.lit(1), size), byte), end))
            return _let(rank(digits), lambda whole: F.when(
                whole.isNotNull(), F.array(whole)).otherwise(F.aggregate(
                    F.sequence(F.lit(2), size), start, step, lambda done: F.transform(
                        F.slice(done, F.lit(2), F.size(done) - 2), lambda x: rank(x["token"])))))

        return _let(F.hex(word.cast("binary")), fold)

    size = F.octet_length(word)
    return _let(_rank_table(ranks), encoded)


def merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word, in time that hardly grows faster than its length."""
    # Where the token that begins at a byte ends (0: none begins there), and the one before begins.
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
    waiting: list[tuple[int, int]] = []

    def offer(first: int) -> None:
        if first >= 0 and ends[first] < len(word):
            rank = ranks.get(word[first:ends[ends[first]]])
            if rank is not None:
                heapq.heappush(waiting, (rank, first))

    for first in range(len(word)):
        offer(first)
    while waiting:
        rank, first = heapq.heappop(waiting)
        middle = ends[first]
        # Pairs that have changed since they were offered are passed over.
        if middle in (0, len(word)) or ranks.get(word[first:ends[middle]]) != rank:
            continue
        ends[first], ends[middle] = ends[middle], 0
        before[ends[first]] = first
        offer(first)
        offer(before[first])
    return [ranks[word[first:end]] for first, end in enumerate(ends) if end]


class _Words(dict):
    """Numbers for words; ``new`` lists those numbered since it was last emptied."""

    def __init__(self, shared: list[str]):
        super().__init__(zip(shared, range(len(shared))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = len(self)
        return self[word]


def _flat(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of lists of token ids, and all their ids in a row."""
    return (ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
            ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32))


def _with_long(codes: pa.ListArray, long: list[str], ranks: dict[bytes, int]
               ) -> tuple[np.ndarray, np.ndarray]:
    """``_flat`` of ``codes``, in which the long words, listed in order, are still null."""
    if not long:
        return _flat(codes)
    missing = np.flatnonzero(codes.is_null().to_numpy(zero_copy_only=False))
    sizes, values = _flat(pc.fill_null(codes, pa.scalar([], codes.type)))
    found = [merged_long(word.encode(), ranks) for word in long]
    at = (np.cumsum(sizes) - sizes)[missing]
    sizes[missing] = [len(ids) for ids in found]
    return sizes, np.insert(values, np.repeat(at, sizes[missing]), np.concatenate(found))


def frequent_words(df: DataFrame, text: str) -> DataFrame:
    """The commonest words (``word``) of all texts, at most SHARED_WORDS."""
    words = df.select(F.explode(F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0))).alias("word"))
    return (words.where(F.octet_length("word") <= SHARED_BYTES).groupBy("word").count()
            .where("count > 1").orderBy(F.desc("count"), "word").limit(SHARED_WORDS)
            .select("word"))


Batches = Iterator[pa.RecordBatch]


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
           keep: list[str] | None = None,
           then: tuple[Callable[[Batches], Batches], str] | None = None) -> DataFrame:
    """The columns ``keep`` (all if not given) and ``ids``, the tokens of each whole text.

    A null or empty text has no tokens.  A column named ``ids`` is replaced.  ``then``, a
    function of Arrow batches and the schema of its result, is applied to these columns in the
    same Python process, so the ids need not pass through the JVM.
    """
    kept = [c for c in (keep or df.columns) if c != "ids"]
    fields = {f.name: f.dataType.simpleString() for f in df.schema}
    columns = ", ".join(f"`{c}` {fields[c]}" for c in kept)
    shared = frequent_words(df, text)
    parallel = df.sparkSession.sparkContext.defaultParallelism
    known = shared.repartition(4 * parallel).select(
        "word", merged(F.col("word"), ranks).alias("ids")).toArrow()
    words = df.sparkSession.sparkContext.broadcast(known["word"].combine_chunks())
    codes = df.sparkSession.sparkContext.broadcast(_flat(known["ids"].combine_chunks()))
    table = df.sparkSession.sparkContext.broadcast(ranks)
    pattern = SPLIT

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as numbers of words, with the words that the task has not met before."""
        split, numbers = regex.compile(pattern).findall, _Words(words.value.to_pylist())
        for batch in batches:
            size = max(1, (16 << 20) * len(batch) // max(batch.column("_text").nbytes, 1))
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                refs, sizes, new, fresh = [], [0], [], []
                for value in part.column("_text").to_pylist():
                    fresh.append(len(numbers) > len(words.value) + TASK_WORDS)
                    if fresh[-1]:
                        numbers = _Words(words.value.to_pylist())
                    refs += map(numbers.__getitem__, split(value or ""))
                    sizes.append(len(refs))
                    new.append(numbers.new)
                    numbers.new = []
                refs = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                                pa.array(np.array(refs, dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], refs,
                     pa.array(new, pa.list_(pa.string())), pa.array(fresh)],
                    [*kept, "_refs", "_new", "_fresh"])

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of words to tokens.  Rows come in the order in which they were numbered."""
        sizes, values = codes.value
        for batch in batches:
            fresh = batch.column("_fresh").to_numpy(zero_copy_only=False).astype(bool)
            edges = [0, *(int(i) for i in np.flatnonzero(fresh) if i), len(batch)]
            for first, last in zip(edges, edges[1:]):
                part = batch.slice(first, last - first)
                if last > first and fresh[first]:
                    sizes, values = codes.value
                long = part.column("_long").flatten().to_pylist()
                new_sizes, new_values = _with_long(part.column("_codes").flatten(), long,
                                                   table.value if long else {})
                sizes = np.concatenate([sizes, new_sizes])
                values = np.concatenate([values, new_values])
                refs = part.column("_refs")
                bounds = np.concatenate([[0], np.cumsum(refs.value_lengths().to_numpy())])
                at = refs.flatten().to_numpy()
                # Each word's tokens are copied from where they begin in ``values``.
                ends = np.concatenate([[0], np.cumsum(sizes[at])])
                shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
                ids = values[np.repeat(shift, sizes[at]) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.ListArray.from_arrays(
                        pa.array(ends[bounds].astype(np.int32)), pa.array(ids))], [*kept, "ids"])

    rows = df.select(*kept, F.col(text).alias("_text")).mapInArrow(
        numbered, f"{columns}, _refs array<int>, _new array<string>, _fresh boolean")
    rows = rows.select(
        *kept, "_refs", "_fresh",
        F.filter("_new", lambda w: F.octet_length(w) > LONG_WORD).alias("_long"),
        F.transform("_new", lambda w: F.when(F.octet_length(w) <= LONG_WORD, merged(w, ranks)))
        .alias("_codes"))
    if then:
        return rows.mapInArrow(lambda batches: then[0](resolved(batches)), then[1])
    return rows.mapInArrow(resolved, f"{columns}, ids array<int>")


def joined_pieces(ids: pa.ListArray, pieces: pa.Array) -> Iterator[memoryview]:
    """For each list of ids, the pieces at these places, one after the other; none for null."""
    sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(ids):
        # Some lists at a time, and at least one, so that memory does not grow with the batch.
        last = max(int(np.searchsorted(ends, ends[first] + PIECES, side="right")) - 1, first + 1)
        taken = pieces.take(ids.slice(first, last - first).flatten())
        at = np.frombuffer(taken.buffers()[1], dtype=np.int64) if len(taken) else np.zeros(1, int)
        data = memoryview(taken.buffers()[2] or b"")
        for i in range(first, last):
            yield data[at[ends[i] - ends[first]]:at[ends[i + 1] - ends[first]]]
        first = last


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every token, in the order of the ids."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens of each row stand for, joined.

    No tokens give no bytes.  A column named ``decoded`` is replaced.
    """
    df = df.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    tokens = df.sparkSession.sparkContext.broadcast(_token_bytes(ranks))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.tobytes() for x in joined_pieces(batch.column(ids), tokens.value)]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return df.mapInArrow(joined, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None
                    ) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(docs, ranks_path)


def token_digests(docs: DataFrame, ranks_path: str | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``document_tokens`` for given documents, followed by their columns ``keep``; the rank
    file is by default the multilingual one of the folder in the environment variable
    TOKENIZER_DIR."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                  "byte_bpe_multi_50k.tiktoken"))
    tokens = _token_bytes(ranks)
    numbers = pa.array([b"%d," % i for i in range(len(tokens))], pa.large_binary())
    tables = docs.sparkSession.sparkContext.broadcast((numbers, tokens))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, tokens = tables.value
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids.value_lengths().cast(pa.int64()),
                 pa.array([sha256(x[:-1]).hexdigest() for x in joined_pieces(ids, numbers)],
                          pa.string()),
                 pa.array([sha256(x).hexdigest() for x in joined_pieces(ids, tokens)],
                          pa.string()), *(batch.column(c) for c in keep)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return encode(docs, ranks, keep=["doc_id", *keep], then=(
        digests, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string{more}"))
