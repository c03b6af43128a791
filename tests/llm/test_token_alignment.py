"""Token alignment against encodings of whole texts, token by token. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from stockpulse.llm import token_alignment
from stockpulse.llm.token_alignment import align

PARTS = [" ", "  ", "\n", "\t", "a", "bc", "é", "漢", "字", "🙂", "𝄞", ".", "'s", "12", "\xa0", "the ", "tion", "<|endoftext|>", "<s>", "\x00"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def encoders(files):
    byte_model = tokenizers.Tokenizer.from_file(files[0])
    byte_model.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def b_size(i):
        return 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())

    def encode(text):
        """Ids of both sides with the byte that each token ends at; byte-level entries have one letter per byte."""
        out = []
        for ids, size in ((byte_model.encode(" " + text, add_special_tokens=False).ids, lambda i: len(byte_model.id_to_token(i))),
                          (pieces.encode(text), b_size)):
            at, ends = 0, []
            for i in ids:
                at += size(i)
                ends.append(at)
            out.append((ids, ends))
        return out
    return encode


def test_groups_and_counts_match_whole_texts(spark, files):
    rng = random.Random(4)
    texts = [None, "", " ", "  ", "a", "a ", " a", "word ", "it's  we'll    z", "sign ▁ sign", "漢字 漢字漢字 é é "]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 16))) for _ in range(600)] + ["the word " * 9000, "漢字" * 3000]
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)] + [(None, "the tion", "x", -1), (4, "a", "x", -1)]
    # Extra columns have the names that the operator uses for its own results.
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, id long").repartition(5)
    encode = encoders(files)

    expected, links = {}, Counter()
    for i, text, *_ in rows:
        if not text or "▁" in text:
            expected[i, text] = (0, 0, [], "")
            continue
        (a, a_ends), (b, b_ends) = encode(text)
        place, groups, pairs, x, y = {e: k + 1 for k, e in enumerate(b_ends)}, [], [], 0, 0
        for k, end in enumerate(a_ends, 1):
            if end in place:
                groups.append(",".join(map(str, a[x:k])) + "|" + ",".join(map(str, b[y:place[end]])))
                x, y = k, place[end]
                pairs.append((a[x - 1], b[y - 1]))
        assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
        expected[i, text] = (len(a), len(b), pairs, ";".join(groups))
        links.update(pairs)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)

    got = align(docs, *files).collect()
    assert len(got) == len(rows)
    text_of = dict(enumerate(texts)) | {None: "the tion"}
    for r in got:
        n_a, n_b, pairs, groups = expected[r.id, text_of[r.id]]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(pairs), groups), text_of[r.id]
        assert r.count_sum == sum(links[p] for p in pairs)
        assert r.n_best == sum(links[p] == most[p[1]] for p in pairs)


def test_no_text(spark, files):
    rows = align(spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string").coalesce(1), *files).collect()
    assert [(r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == [(0, 0, 0, 0, 0, "")] * 2
    assert align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_tasks_encode_common_words_once_and_forget_rare_ones(files, monkeypatch):
    known = token_alignment.Known(token_alignment._sides(*files))
    encoded = []
    monkeypatch.setattr(known, "add", lambda raw, keys, add=known.add: (encoded.append(set(raw)), add(raw, keys)))

    def aligned(*texts):
        found = token_alignment.Aligned(pa.array(texts, pa.large_string()), known)
        return found.groups(), [x.tolist() for x in found.links()]

    first = aligned("red blue red", "漢字 blue")
    assert aligned("red blue red", "漢字 blue") == first
    assert encoded == [{b" red", b" blue", " 漢字 blue".encode()}]
    aligned("green")
    monkeypatch.setattr(token_alignment, "KEPT", 20)
    assert aligned("red blue red", "漢字 blue") == first
    monkeypatch.setattr(token_alignment, "KEPT", 0)
    assert aligned("red blue red", "漢字 blue") == first
    assert encoded[1:] == [{b" green"}, encoded[0]]
