"""Operators on tokens against the tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import bisect
import collections
import hashlib
import random

import numpy as np
import pytest

from incomelens.llm import alignment, pieces, tokens, word_tokens

SIGNS = ["a", "b", "s", "t", "re", "ve", "ll", "d", "S", "é", "ß", "語", "𝒳", "ⅷ", "1", "23", "٣", "'", "''", "’", "-", "!?", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\u0085", "\x1c", "\x00", "﻿", "🙂", "́", "͸", "\U00010065"]


@pytest.fixture(scope="module")
def texts():
    """Texts of odd signs in random order, ordinary sentences, nulls, empty texts, and a very long one."""
    draw = random.Random(11)
    odd = ["".join(draw.choices(SIGNS, k=draw.randrange(60))) for _ in range(400)]
    plain = ["It's what they'll say: we've 3 dogs, don't we?", "  two  spaces \n\n and lines\n", "'s", "x's't", " 's", "\n're", "<|endoftext|> is text here"]
    return [None, "", *odd, *plain, *plain, "long words " * 40_000 + "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use; the last doc_id stands twice."""
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(len(texts) - 1, "again", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, portion string").repartition(3)


def test_words_encoded_once_give_the_ids_of_whole_texts(spark, docs, texts):
    ranks = tokens.vocabulary(name="byte_bpe_multi_50k.tiktoken")
    coder = tokens.encoder(ranks)
    found = word_tokens.decode_ids(word_tokens.encode_texts(docs.checkpoint(), ranks), ranks).collect()
    want = sorted([(i, coder.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)] + [(len(texts) - 1, coder.encode_ordinary("again"), b"again")])
    assert sorted((r.doc_id, r.ids, bytes(r.data)) for r in found) == want


def test_token_digests(spark, texts, tmp_path):
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    coder = tokens.encoder(tokens.vocabulary(name="byte_bpe_multi_50k.tiktoken"))
    want = {}
    for i, text in rows:
        ids = coder.encode_ordinary(text or "")
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in word_tokens.document_word_tokens(spark, str(tmp_path)).collect()} == want


def test_no_texts(spark):
    ranks = tokens.vocabulary()
    assert word_tokens.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
    assert word_tokens.encode_texts(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), ranks).orderBy("doc_id").collect() == [(1, []), (2, [])]


def _plain_alignment(text):
    """Tokens of both kinds with their ends, the groups they form, and the links, token by token."""
    coder, sp = tokens.encoder(tokens.vocabulary()), pieces.processor(pieces.piece_model())
    a, b = coder.encode_ordinary(" " + text), sp.encode(text)
    kinds = lambda i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
    sides = [(a, [coder.decode_single_token_bytes(i) for i in a]), (b, [kinds(i) for i in b])]
    if not text or any(b"".join(x) != (" " + text).encode() for _, x in sides):
        return 0, 0, "", []
    ends = [np.cumsum([len(x) for x in own]).tolist() for _, own in sides]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[], []] for _ in common]
    for side, ((ids, _), own) in enumerate(zip(sides, ends)):
        for i, end in zip(ids, own):
            groups[bisect.bisect_left(common, end)][side].append(i)
    return len(a), len(b), ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups), [(x[-1], y[-1]) for x, y in groups]


def test_alignment_matches_a_plain_one(spark, docs, texts):
    aligned = alignment.align_tokens(docs, tokens.vocabulary(), pieces.piece_model()).checkpoint()
    rows = [*enumerate(texts), (len(texts) - 1, "again")]
    want = [(i, *_plain_alignment(t or "")) for i, t in rows]
    assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, list(zip(r.links_a, r.links_b))) for r in aligned.collect()) == sorted(want)
    counts = collections.Counter(pair for *_, links in want for pair in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    pairs = alignment.count_pairs(aligned)
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts
    found = alignment.with_support(aligned, pairs).collect()
    assert sorted((r.doc_id, r.n_best, r.count_sum) for r in found) == sorted((i, sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)) for i, *_, links in want)


def test_alignment_digests(spark, tmp_path):
    rows = [(1, "Two words"), (2, None), (3, ""), (4, "a ▁ sign that pieces read as a space"), (5, "Two words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert found[1].groups_sha256 == hashlib.sha256(_plain_alignment("Two words")[2].encode()).hexdigest()
    assert found[1].n_best == found[1].n_links == found[1].count_sum / 2 > 0
    assert all(tuple(found[i])[1:] == (0, 0, 0, 0, 0, 0, "") for i in (2, 3, 4))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_pairs(alignment.align_tokens(empty, tokens.vocabulary(), pieces.piece_model())).count() == 0
