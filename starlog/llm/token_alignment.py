"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers encode the whole text.  Where a token of each ends at the same byte and the
next token of each starts with a space, the text can be cut: such anchors leave short windows,
mostly single words, of token ids.  What a window's ids align to never changes, so it is
worked out once and remembered by the two id tuples.

How often two tokens are linked is counted over the whole corpus.  Documents are numbered in
chunks of bounded size.  Counts are looked up per chunk: a pair of tokens that every document
has is shuffled once for each chunk, not for each document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.byte_bpe import SPLIT, joined_pieces
from starlog.llm.tables import corpus_table, written

# Texts are encoded in pieces of about this many characters, which bounds the memory.  A cut
# before a single space between two words changes no token.
PIECE = 1 << 18
CUT = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
# Bytes of text in a chunk of documents, and in a batch that a task returns.
CHUNK, BATCH = 8 << 20, 2 << 20
# A task forgets its windows after so many.
WINDOWS = 1 << 17


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary (JSON) whose ids follow its merges.

    Such files write each byte as a printable character: itself if it is one, else the next
    free character from U+0100 on.
    """
    model = json.loads(vocabulary)["model"]
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][left + right] for left, right in merges]
    if ids != sorted(set(ids)):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    made = [*byte, *(left + right for left, right in merges)]
    return {bytes(map(byte.__getitem__, token)): model["vocab"][token] for token in made}


class Ragged:
    """Lists of whole numbers, one after the other in one array, taken by their numbers."""

    def __init__(self):
        self.sizes, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def extend(self, sizes: np.ndarray, values: np.ndarray) -> None:
        self.sizes = np.concatenate([self.sizes, sizes])
        self.values = np.concatenate([self.values, values])

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists at these places, and where each list ends among them."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        shift = (np.cumsum(self.sizes) - self.sizes)[at] - ends + sizes
        return self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())], ends


class Windows(dict):
    """Numbers for windows, keyed by their packed token ids, A's and then B's.

    ``new`` lists those not yet aligned; ``links`` and ``groups`` hold what the others align to.
    """

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []
        self.links, self.groups = Ragged(), Ragged()

    def __missing__(self, window: bytes) -> int:
        self.new.append(window)
        self[window] = len(self)
        return self[window]


class Aligner:
    """Aligns texts for two tokenizers, A (byte-level BPE) and B (sentence pieces)."""

    def __init__(self, vocabulary: str, pieces: bytes):
        ranks = byte_level_ranks(vocabulary)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            a_bytes[rank] = token
        b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_bytes, self.b_bytes = (pa.array(t, pa.large_binary()) for t in (a_bytes, b_bytes))
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in
                                      (a_bytes, b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in tokens]) for tokens in
                                        (a_bytes, b_bytes))
        # Ids as text, followed by a comma, by a bar (A's last of a group) or a semicolon (B's).
        self.ids = max(len(a_bytes), len(b_bytes))
        self.texts = pa.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.ids)],
                              pa.large_binary())
        self.known = Windows()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("\u2581", " ").encode()

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens of A and of B for some texts, and how many of each every text has.

        A text that the tokens of either do not give back has none.
        """
        pieces = [(i, piece) for i, text in enumerate(texts) if text for piece in _pieces(text)]
        a = [self.a.encode_to_numpy(" " + piece, disallowed_special=()) for _, piece in pieces]
        b = [np.array(ids) for ids in self.b.encode([piece for _, piece in pieces], num_threads=1)]
        broken = set()
        for ids, tokens in ((a, self.a_bytes), (b, self.b_bytes)):
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_flat(ids)))
            broken |= {i for (i, piece), given in zip(pieces, joined_pieces(lists, tokens))
                       if given.tobytes() != b" " + piece.encode()}
        counts = np.zeros((len(texts), 2), dtype=np.int64)
        for (i, _), one, other in zip(pieces, a, b):
            counts[i] += (0, 0) if i in broken else (len(one), len(other))
        whole = [n for n, (i, _) in enumerate(pieces) if i not in broken]
        return _flat([a[n] for n in whole]), _flat([b[n] for n in whole]), counts

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut tokens of the same bytes at their anchors: the windows' numbers, and A's cuts."""
        if not len(a):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        anchors = np.intersect1d(a_ends[np.append(self.a_spaced[a[1:]], True)],
                                 b_ends[np.append(self.b_spaced[b[1:]], True)], assume_unique=True)
        a_cuts = np.searchsorted(a_ends, anchors) + 1
        b_cuts = np.searchsorted(b_ends, anchors) + 1
        packed = np.empty(len(a) + len(b), np.int32)
        packed[np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]),
                                             np.diff(a_cuts, prepend=0))] = a
        packed[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = b + self.ids
        ids, ends, known = packed.tobytes(), ((a_cuts + b_cuts) * 4).tolist(), self.known
        numbers = [known[ids[i:j]] for i, j in zip([0, *ends], ends)]
        self.align_new()
        return np.array(numbers), a_cuts

    def align_new(self) -> None:
        """Align the windows met since the last call, all at once.

        Token ends of A or B cut the bytes into stretches that lie in one token of each: the
        links.  Ends of both close a group.
        """
        new, self.known.new = self.known.new, []
        if not new:
            return
        packed = np.frombuffer(b"".join(new), np.int32).astype(np.int64)
        sizes = np.array([len(ids) // 4 for ids in new])
        of_a = packed < self.ids
        a, b = packed[of_a], packed[~of_a] - self.ids
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([a_ends, b_ends]))
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        window_ends = a_ends[np.cumsum(of_a)[np.cumsum(sizes) - 1] - 1]
        self.known.links.extend(
            np.diff(np.searchsorted(ends, window_ends) + 1, prepend=0), links)
        # In the text of the groups, A's tokens of a group come first, then B's.
        a_closes = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_closes = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        before_a = np.append(0, np.flatnonzero(b_closes) + 1)[np.cumsum(a_closes) - a_closes]
        before_b = (np.flatnonzero(a_closes) + 1)[np.cumsum(b_closes) - b_closes]
        texts = np.empty(len(packed), np.int64)
        texts[np.arange(len(a)) + before_a] = a + self.ids * a_closes
        texts[np.arange(len(b)) + before_b] = b + 2 * self.ids * b_closes
        self.known.groups.extend(sizes, texts)

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """The columns ALIGNED of some texts, but for their chunk."""
        if len(self.known) > WINDOWS:
            self.known = Windows()
        a, b, counts = self.tokens(texts)
        at, a_cuts = self.windows(a, b)
        # Texts end where windows do.
        text_ends = np.append(0, np.searchsorted(a_cuts, np.cumsum(counts[:, 0]), side="right"))

        def per_text(lists: Ragged) -> tuple[np.ndarray, np.ndarray]:
            values, ends = lists.take(at)
            return values, np.append(0, ends)[text_ends]

        marks, mark_ends = per_text(self.known.groups)
        groups = pa.array([str(x[:-1], "utf-8") for x in joined_pieces(
            pa.ListArray.from_arrays(pa.array(mark_ends, pa.int32()), pa.array(marks)),
            self.texts)], pa.string())
        n_groups = np.diff(np.append(0, np.cumsum(marks >= 2 * self.ids))[mark_ends])
        links, link_ends = per_text(self.known.links)
        found = [np.unique(links[first:last], return_counts=True)
                 for first, last in zip(link_ends, link_ends[1:])]
        ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in found)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(n_groups),
             pa.array(np.diff(link_ends)), groups,
             pa.ListArray.from_arrays(ends, pa.array(_flat([pairs for pairs, _ in found]))),
             pa.ListArray.from_arrays(ends, pa.array(_flat([times for _, times in found])))],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int64)


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces, without the spaces at which it is cut."""
    first = 0
    while cut := CUT.search(text, first + PIECE):
        yield text[first:cut.start()]
        first = cut.end()
    yield text[first:]


ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links array<bigint>, times array<bigint>, chunk bigint")


def align(df: DataFrame, byte_level_path: str, pieces_path: str, text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """Align the tokens of each whole text, space first, for a byte-level BPE vocabulary (JSON)
    and a sentence-piece model.

    Adds to the columns ``keep`` (all if not given), replacing any of the same name:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of each, groups between the bytes at
      which tokens of both end, and pairs of tokens that share bytes;
    - ``groups``: token ids as ``a1,a2|b1;a3|b2,b3``;
    - ``links``, ``times``: the distinct linked pairs, as ``a << 32 | b``, and how often;
    - ``chunk``: documents of about CHUNK bytes of text have the same number.

    Texts that are null, empty or not given back by the tokens of either have zeros and empty
    lists.  Memory grows with a text only by its own results and the longest run of it that has
    no single space.
    """
    made = [field.split()[0] for field in ALIGNED.split(", ")]
    kept = [c for c in (keep or df.columns) if c not in made]
    fields = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in kept)
    with open(byte_level_path, encoding="utf-8") as one, open(pieces_path, "rb") as other:
        models = df.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, filled, chunk = None, CHUNK, 0
        for batch in batches:
            aligner = aligner or Aligner(*models.value)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("_text")), 0).to_numpy()
                              + 1, dtype=np.int64)
            first = 0
            while first < len(batch):
                # Texts of about BATCH bytes, and at least one.
                done = sizes[first - 1] if first else 0
                last = max(int(np.searchsorted(sizes, done + BATCH)), first + 1)
                part = batch.slice(first, last - first)
                if filled >= CHUNK:
                    filled, chunk = 0, part.column("_row")[0].as_py()
                filled += int(sizes[last - 1] - done)
                found = aligner.align(part.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *found.columns,
                     pa.array(np.full(len(part), chunk, dtype=np.int64))], [*kept, *made])
                first = last

    return df.select(*kept, F.col(text).alias("_text"), F.monotonically_increasing_id()
                     .alias("_row")).mapInArrow(aligned, fields + ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``chunk``, ``links`` and ``times`` of aligned documents by corpus-wide figures.

    A pair's count is the number of documents that hold it linked.  ``count_sum`` adds up the
    counts of a document's links; ``n_best`` is the number of links whose count is the highest
    that their A token has with any B token.  ``aligned`` is read twice, so it should be a
    written table.
    """
    in_chunk = aligned.select("chunk", F.explode("links").alias("link")) \
        .groupBy("chunk", "link").count()
    totals = in_chunk.groupBy("link").agg(F.sum("count").alias("documents")) \
        .withColumn("a", F.shiftright("link", 32))
    best = totals.groupBy("a").agg(F.max("documents").alias("most"))
    totals = totals.join(best, "a").select("link", "documents",
                                           (F.col("documents") == F.col("most")).alias("best"))
    counted = in_chunk.select(F.col("chunk").alias("of"), "link").join(totals, "link")
    kept = [c for c in aligned.columns if c not in ("chunk", "links", "times")]
    fields = "".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}, " for c in kept)

    def scored(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        docs = docs.combine_chunks()
        links = docs.column("links").combine_chunks()
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        at = np.searchsorted(counts.column("link").to_numpy(), links.flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])

        def per_document(values: np.ndarray) -> pa.Array:
            sums = np.concatenate([[0], np.cumsum(values)])[ends]
            return pa.array(np.diff(sums), pa.int64())

        best = counts.column("best").to_numpy().astype(np.int64)
        return docs.select(kept).append_column("n_best", per_document(times * best[at])) \
            .append_column("count_sum", per_document(
                times * counts.column("documents").to_numpy()[at]))

    return aligned.groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(
        scored, f"{fields}n_best bigint, count_sum bigint")


def document_alignments(spark: SparkSession, data_dir: str, byte_level_path: str | None = None,
                        pieces_path: str | None = None) -> DataFrame:
    """Alignment figures of every document, with a digest of its groups.

    The vocabularies are by default the English byte-level one and the sentence-piece one of
    the folder in the environment variable TOKENIZER_DIR.
    """
    def default(name: str) -> str:
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align(docs, byte_level_path or default("byte_bpe_50k.json"),
                    pieces_path or default("piece_bpe_32k.model"), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                                            "count_sum", "groups_sha256")
