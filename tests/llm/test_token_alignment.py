"""Token alignment against whole texts encoded one by one. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylens.llm import token_alignment
from staylens.llm.bpe import byte_letters
from staylens.llm.queries import PIECES_FILE, TOKENIZER_FILE
from staylens.llm.token_alignment import Alignment

ODD = [
    None, "", " ", "  two  spaces \n\n x\n", "\t\n \t x", "a  b ", "it's  don't\r\n'S", "end.\r\nNext", "a,b.c ,.; (x).", ".start", "﻿abc ﬁ ①",
    "日本 語　の 文", "\U0001d4b3y é́ \x00 a", "a\x1c b\x85c", "<s> </s> <unk> <|endoftext|> <0x41>", "lower▁bar here", "x▁", " ▁", "word" * 3000,
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, PIECES_FILE))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    marks = [" ", " ", " ", "\n", ", ", ". ", ".\n\n", "-", "é", "\U0001f600", "'s "]
    prose = ["".join(rng.choice(["ka", "the", "ing", "Mo", "7", "str"]) + rng.choice(["", *marks]) for _ in range(200)) for _ in range(60)]
    return [*ODD, *prose, prose[0], prose[0], "A very long text. " * 4000]


def expected(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    a, b, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_letters()
    a.encode_special_tokens = True
    groups, links = [], []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        names = [a.id_to_token(i) for i in ids[0]], [b.id_to_piece(i) for i in ids[1]]
        parts = [bytes(letters[c] for c in n) for n in names[0]], [bytes([int(n[3:-1], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids[1], names[1])]
        groups.append([])
        links.append([])
        if not text or not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups[-1] = [[[i for i, e in zip(side, at) if low < e <= high] for side, at in zip(ids, ends)] for low, high in zip([0, *both], both)] if len(text) < 5000 else None
        i = j = 0
        while i < len(ids[0]):
            links[-1].append((ids[0][i], ids[1][j]))
            i, j = i + (ends[0][i] <= ends[1][j]), j + (ends[1][j] <= ends[0][i])
    counts = Counter(pair for each in links for pair in each)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    out = []
    for found, linked in zip(groups, links):
        text = None if found is None else ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        digest = None if text is None else sha256(text.encode()).hexdigest() if text else ""
        out.append((len(linked), sum(counts[x] == most[x[1]] for x in linked), sum(counts[x] for x in linked), None if found is None else len(found), digest))
    return out


@pytest.mark.parametrize("share", [token_alignment.FREQUENT_SHARE, 0.01, 2.0])
def test_alignment_matches_whole_texts(spark, texts, files, monkeypatch, share):
    """The same whether all id pairs, some or none are broadcast."""
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    docs = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, links string, n long, row int").repartition(3)
    got = {r["doc_id"]: r for r in Alignment(spark, *files).report(docs).collect()}
    assert len(got) == len(texts)
    for k, (n_links, n_best, count_sum, n_groups, digest) in enumerate(expected(texts, files)):
        assert (got[k]["n_links"], got[k]["n_best"], got[k]["count_sum"]) == (n_links, n_best, count_sum), texts[k]
        if digest is not None:
            assert (got[k]["n_groups"], got[k]["groups_sha256"]) == (n_groups, digest)


def test_words_are_remembered_for_a_while_only(texts, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 20)
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        both = token_alignment.TwoTokenizers(a.read(), b.read())
    words = [both.words(" " + t) if t else [] for t in texts]
    assert ["".join(w) for w in words] == [" " + t if t else "" for t in texts]
    together = list(both.aligned(words))
    assert [next(both.aligned([w])) for w in words] == together


def test_empty_table_and_missing_ids(spark, files):
    kind = "doc_id long, text string"
    both = Alignment(spark, *files)
    assert not both.report(spark.createDataFrame([], kind)).collect()
    rows = both.report(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], kind)).orderBy("n_a").collect()
    assert [(r["doc_id"], r["n_a"], r["count_sum"]) for r in rows] == [(1, 0, 0), (None, 2, 4), (None, 2, 4)]
