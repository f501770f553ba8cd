"""Token alignment against a plain comparison of byte ranges, on texts made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlog.llm import token_alignment
from tests.llm.test_operators import ODD, SCHEMA, sentence

TEXTS = [None, "", " ", "a", "  two  spaces ", "It's naïve,\tcafé\r\n\n漢字🙂 ¿qué? x\x1c y", sentence(1),
         sentence(1), "<|endoftext|> <s> <0x41> <unk>", "▁ mark", "1234 5.6e7 ​", "a" * 3000,
         sentence(5, 3000), " " * 50 + "x", "é ﬁ"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignments(texts):
    """For each text: a's ids, b's ids, groups and links, by walking over all byte ranges."""
    one = Tokenizer.from_file(files()[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        if not text:
            yield [], [], [], []
            continue
        a = one.encode(" " + text, add_special_tokens=False).ids
        b = other.encode(text)
        a_bytes = [bytes(byte[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(other.id_to_piece(i)[1:-1], 16)]) if other.is_byte(i)
                   else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            yield [], [], [], []
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
            spans.append([(end - len(t), end) for end, t in zip(ends, tokens)])
        links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (s2, e2) in zip(b, spans[1])
                 if s < e2 and s2 < e]
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [([i for i, (_, e) in zip(a, spans[0]) if first < e <= last],
                   [j for j, (_, e) in zip(b, spans[1]) if first < e <= last])
                  for first, last in zip([0, *shared], shared)]
        yield a, b, groups, links


@pytest.mark.parametrize("piece", [None, 7, 200])
def test_alignment_equals_plain_byte_ranges(spark, monkeypatch, piece):
    if piece:  # short pieces, windows soon forgotten, a chunk for every few texts
        for name, value in (("PIECE", piece), ("WINDOWS", 3), ("BATCH", 100), ("CHUNK", 500)):
            monkeypatch.setattr(token_alignment, name, value)
    texts = TEXTS if not piece else [t for t in TEXTS if not t or len(t) < 2000]
    expected = list(plain_alignments(texts))
    counts = Counter(pair for *_, links in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .withColumns({"links": F.lit("x"), "link": F.lit(1), "best": F.lit(2)})
    aligned = token_alignment.align(df.repartition(3), *files())
    rows = token_alignment.with_link_counts(aligned).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = expected[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == \
            (len(a), len(b), len(groups), len(links)), texts[r["doc_id"]]
        assert r["groups"] == text
        assert r["count_sum"] == sum(counts[pair] for pair in links)
        assert r["n_best"] == sum(counts[pair] == best[pair[0]] for pair in links)


@pytest.mark.parametrize("rows", [ODD, []])
def test_every_document_has_a_row(spark, work_dir, rows):
    folder = f"{work_dir}/aligned-{len(rows)}"
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    found = token_alignment.document_alignments(spark, folder).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    for r in found:
        assert (r["groups_sha256"] == "") == (r["n_a"] == 0)
    if rows:
        [(_, _, groups, _)] = plain_alignments(["word"])
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert [r["groups_sha256"] for r in found if r["doc_id"] == 8] == \
            [hashlib.sha256(text.encode()).hexdigest()]
