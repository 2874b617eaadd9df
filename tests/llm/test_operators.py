"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library
from xxhash import xxh64_intdigest

import corpus_pipeline
from staylens.llm import bpe, decontamination, exact_dedup, language_model, licenses, line_dedup, quality, queries, sharding, simhash, toxicity
from staylens.llm.components import components
from staylens.llm.labels import held_out
from staylens.llm.license_names import KEYS
from staylens.llm.queries import TOKENIZER_FILE
from staylens.llm.words import blocks, distinct, runs, tallied

SYLLABLES = "ka lo mi ru te sa no vi pe du".split()


def prose(rng: random.Random, words: int) -> str:
    """Invented prose: made-up words in lines of about ten."""
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(out[k : k + 10]).capitalize() + "." for k in range(0, words, 10))


def plain(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Invented documents with copies, near copies, shared lines, null and empty texts and repeated rows."""
    rng = random.Random(5)
    rows = [(k, prose(rng, rng.choice([3, 40, 120, 400]))) for k in range(120)]
    shared = prose(rng, 10)
    rows += [(200 + k, rows[7][1].upper() if k % 2 else rows[7][1]) for k in range(60)]
    rows += [(300 + k, rows[20][1] + f" {SYLLABLES[k % 10]}") for k in range(20)]
    rows += [(400 + k, shared + "\n" + prose(rng, 30) + "\n" + shared) for k in range(15)]
    rows += [(500, None), (501, ""), (502, " \n\t "), (503, "É è"), (504, "é è"), (505, "word " * 30_000)]
    return rows + [rows[3], rows[3], (None, "no id here"), (None, rows[7][1])]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """The corpus as a table whose other columns have names that operators use themselves."""
    data = [(d, t, 1, "x", "y") for d, t in corpus]
    return spark.createDataFrame(data, "doc_id long, text string, row int, digest string, label string").repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, row int, digest string, label string")


def test_word_hashes_tell_words_apart():
    texts = ["a b  c a", None, "", "A\tb", "ab " * 3]
    (block,) = blocks(pa.array(texts), 2)
    hashes, bounds = block.words()
    names = [w for t in texts for w in (t or "").lower().split()]
    assert bounds.tolist() == [0, 4, 4, 4, 6, 9]
    assert [names.index(n) for n in names] == [hashes.tolist().index(h) for h in hashes.tolist()]
    assert runs(hashes, bounds, 3)[1].tolist() == [0, 2, 2, 2, 3, 4]
    assert distinct(hashes).tolist() == tallied(hashes)[0].tolist() == sorted(set(hashes.tolist()))
    assert not len(distinct(hashes[:0])) and not len(tallied(hashes[:0])[0])


def test_exact_groups_match_a_dictionary(docs, corpus, nothing):
    groups = defaultdict(list)
    for d, t in corpus:
        groups[plain(t)].append(d)
    want = Counter()
    for text, ids in groups.items():
        keep = max((d for d in ids if d is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want.update((d, keep, len(ids), d == keep, sha) for d in ids)
    got = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got) == want
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_one_exact_copy_stays(docs, corpus, nothing):
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(plain(r.text) for r in rows) == Counter({plain(t) for _, t in corpus})
    assert {r.doc_id for r in rows if plain(r.text) == plain(corpus[7][1])} == {259}
    assert exact_dedup.drop_exact_copies(nothing).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark, nothing):
    records = spark.range(5000).selectExpr("id doc_id", "id % 97 size")
    first = {tuple(r) for r in sharding.shuffled_shards(records, 16, "size", 3, 20_000).collect()}
    again = {tuple(r) for r in sharding.shuffled_shards(records.repartition(7), 16, "size", 3, 20_000).collect()}
    assert {r[0] for r in first} == {r[0] for r in again} == set(range(5000))
    by_shard = defaultdict(list)
    for _, _, shard, slot in first:
        by_shard[shard].append(slot)
    assert sorted(by_shard) == list(range(16)) and {len(v) for v in by_shard.values()} == {312, 313}
    assert all(sorted(v) == list(range(len(v))) for v in by_shard.values())
    moved = sum(a[0] > b[0] for a, b in zip(*(iter(sorted(first, key=lambda r: (r[3], r[2]))),) * 2))
    assert 0.4 < moved / 2500 < 0.6
    assert sharding.shuffled_shards(nothing, 16, "row").count() == 0


def test_written_shards_hold_every_document(spark, docs, corpus, scratch):
    sharding.write_shards(docs, f"{scratch}/shards", 4, bucket_bytes=50_000)
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(corpus)
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect())[0] >= len(corpus) // 4
    for shard in range(4):
        files = sorted(Path(scratch, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [s for f in files for s in pq.read_table(f, partitioning=None)["slot"].to_pylist()]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_equal_rows_spread_over_all_buckets(spark, scratch):
    """Made-up rows, most of them equal in every column, with a column named like a size."""
    rows = spark.range(6000).selectExpr("if(id < 5000, 0, id) doc_id", "'same text' text", "7 _bytes")
    placed = sharding.write_shards(rows, f"{scratch}/equal", 3, bucket_bytes=6000)
    assert placed.where("_bytes = 7").count() == 6000 and {r["count"] for r in placed.groupBy("shard").count().collect()} == {2000}
    buckets = sharding.shuffled_shards(rows, 3, F.lit(10), bucket_bytes=6000).where("doc_id = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(buckets) > 5 and max(r["count"] for r in buckets) < 1000


def test_shard_report_comes_from_whole_written_documents(spark, docs, corpus, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    found = queries.shuffled_shards(spark, scratch)
    assert spark.read.parquet(found.inputFiles()[0].split("/shard=")[0]).where("text is not null").count() == len(corpus) - 1
    sizes = Counter((r.doc_id, r.size, r.text_crc32) for r in found.collect())
    assert sizes == Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in corpus)


def test_known_license_sentences_can_be_found():
    forms = [f for forms in licenses.SENTENCES.values() for f in forms]
    assert len(forms) == len(set(forms)) and all(any(m in f for m in licenses.MARKS) for f in forms)
    assert {part for _, rule in licenses.RULES for part in rule} == set(licenses.SENTENCES) | set(KEYS.values())


def test_license_rules_need_their_sentences_in_order(spark, nothing):
    bsd = [licenses.SENTENCES[k][0].capitalize() + "." for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = {
        1: "Some words.\nReleased under the MIT License.\nMore words.",
        2: "\n".join(bsd),
        3: "\n".join(bsd[:3]),
        4: "\n".join([bsd[1], bsd[0]]),
        5: "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
        6: "A license was mentioned, no more.",
        7: None,
        8: "",
    }
    found = licenses.license_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r.licenses for r in found.collect()}
    assert got == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 4: [], 5: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert licenses.license_report(nothing).count() == 0


def test_wrapped_and_commented_notices_are_found(spark):
    gpl = """ * Copyright (C) 2001 Some Body
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    mit = """MIT License

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    texts = [gpl, mit, "/*\n" + "\n".join(f" * {x}" for x in mit.split("\n")) + "\n */", "A title\nMIT License\nMore"]
    rows = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    assert [r.licenses for r in rows] == [["GPL-2.0-or-later"], ["MIT"], ["MIT"], ["MIT"]]
    assert rows[0].sentence_ids == ["gpl-free", "gpl-terms", "gpl2-or-later"]
    assert rows[1].sentence_ids == rows[2].sentence_ids == ["mit-name", "mit-grant", "mit-notice"]


def test_usual_notices_and_spdx_lines_are_found(spark):
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": ["MIT", "Apache-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": ["CC-BY-ND-3.0"],
        "Licensed under CC BY-SA 2.5": ["CC-BY-SA-2.5"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": ["AGPL-3.0-only"],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This project is not licensed under the MIT License.": None,
    }
    found = licenses.license_report(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string"))
    got = {r.doc_id: r.licenses for r in found.collect()}
    assert {t: got.get(k) for k, t in enumerate(notices)} == notices


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = Library.from_file(path)
    odd = ["I'll  say\r\n\n it's 12½ x<|endoftext|> y", "日本語 " * 9, "a" * 900, "\x00\x1c\x85 　z", "<|endoftext|>", "👩‍👩‍👧 ok"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(odd)], "doc_id long, text string"))
    tokens = bpe.Tokenizer(spark, path)
    ids = tokens.encode(rows["text"])
    for r in rows.select("text", ids.alias("ids")).withColumn("back", tokens.decode("ids")).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == library.decode(want, skip_special_tokens=False) == (r.text or "")


def test_long_words_merge_like_short_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pairs = bpe.BytePairs(file.read())
    rng = random.Random(2)
    for _ in range(200):
        word = "".join(rng.choices("abcdeinorst", k=rng.randint(1, 150))).encode()
        assert pairs._long_tokens(word) == pairs.tokens(word)


def test_fingerprints_and_groups_match_brute_force(docs, corpus, nothing):
    def fingerprint(text):
        words = plain(text).split() if text else []
        hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(d, fingerprint(t)) for d, t in corpus if d != 505]
    prints.append((505, fingerprint("word word word")))
    parent = list(range(len(prints)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 3:
                parent[root(i)] = root(j)
    members = defaultdict(list)
    for k, (d, _) in enumerate(prints):
        members[root(k)].append(d)
    least = {r: min((d for d in ids if d is not None), default=None) for r, ids in members.items()}
    want = Counter((d, f, least[root(k)]) for k, (d, f) in enumerate(prints))
    got = simhash.near_duplicates(docs, 3, 3).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert simhash.near_duplicates(nothing, 3, 3).count() == 0


def test_joined_trie_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(5):
        values = rng.choice(rng.integers(0, 2**63, 4, dtype=np.uint64), 200)
        for _ in range(5):
            values = values ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
        values = np.unique(values)
        label = list(range(len(values)))
        for i in range(len(values)):
            for j in range(i):
                differ = int(values[i] ^ values[j])
                if differ.bit_count() <= 3 and not differ >> 48 and label[i] != label[j]:
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if x == old else x for x in label]
        assert simhash.joined_trie(values, 16, 3).tolist() == label


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(300, 500)]
    edges = spark.createDataFrame(chain + star + [(9, 9), (-5, 7)], "u long, v long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: -5 for k in [-5, 7, *range(300, 500)]}


def test_contained_items_match_brute_force(spark, docs, corpus, nothing, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, n) for n in (6, 14, 30, 60)]
    near = texts[3].split()
    near[20] = "changed"
    long = prose(rng, 3000)
    extra = [(900, long + " " + texts[2] + " " + long), (901, "Intro. " + " ".join(near)), (902, " ".join(texts[1].split()[:9])), (903, "only three words"), (906, f"{long} ONLY three\nwords more"), (907, "only three wordsmiths"), (908, "b only three")]
    items = [*enumerate(texts), (10, texts[2]), (11, None), (12, ""), (13, "Only three  words"), (14, "only"), (None, texts[0])]
    extra.append((904, texts[0]))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    want = set()
    for d, t in [*corpus[:100], *extra]:
        for i, item in items:
            size = len(asked := decontamination.shingles(item))
            if 0 < len((item or "").split()) < 5:
                has = {" ".join(item.split()).lower().encode()} if f" {' '.join(item.split())} ".lower() in f" {' '.join((t or '').split())} ".lower() else set()
            else:
                has = decontamination.shingles(t)
            if size and len(asked & has) >= 0.8 * size:
                want.add((d, i, len(asked & has), size))
    found = decontamination.contaminated(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r)[:4] for r in found.collect()} == want
    assert {(900, 2), (900, 10), (901, 3), (903, 13), (904, None), (906, 13), (906, 14), (908, 14)} <= {w[:2] for w in want} and not any(w[0] == 902 for w in want)
    assert decontamination.contaminated(docs, nothing.selectExpr("doc_id item_id", "text")).count() == 0
    items = spark.createDataFrame(items, "item_id long, text string")
    clean = {r.doc_id for r in decontamination.without_leaks(rows, items).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_OF_ITEMS", 200)
    assert {tuple(r)[:4] for r in decontamination.contaminated(rows, items).collect()} == want
    assert {r.doc_id for r in decontamination.without_leaks(rows, items).collect()} == clean
    assert clean & {900, 901, 903, 904, 906, 907} == {903, 906, 907}


def runs_of(numbers: set[int]) -> list[list[int]]:
    """Neighbouring numbers together."""
    out: list[list[int]] = []
    for n in sorted(numbers):
        out = [*out[:-1], [*out[-1], n]] if out and out[-1][-1] == n - 1 else [*out, [n]]
    return out


def sentences(text: str | None) -> list[tuple[int, str]]:
    """Where each sentence of each line begins, and its text."""
    out, start = [], 0
    for line in (text or "").split("\n"):
        for part in re.split(r"(?<=[^ ][.!?])(?= )", line):
            if part.split():
                out.append((start + len(part) - len(part.lstrip()), part.lstrip()))
            start += len(part)
        start += 1
    return out


def test_repeated_passages_match_a_dictionary(docs, corpus):
    """Made-up documents share whole texts, single lines and passages."""
    texts = {(-1 if d is None else d, t): sentences(t) for d, t in corpus}
    marked = {key: set(range(len(rows))) for key, rows in texts.items()}
    words = lambda text: max(len(text.split()), len(text) // line_dedup.WORD_CHARACTERS)
    size = lambda key, k: words(texts[key][k][1]) * (words(texts[key][k][1]) >= line_dedup.LINE_WORDS)
    for _ in range(2):
        seen = defaultdict(list)
        for key, found in marked.items():
            for k in found:
                seen[" ".join(plain(texts[key][k][1]).split())].append((key[0], texts[key][k][0], key[1], key, k))
        several = {key: {p[4] for places in seen.values() if len(places) > 1 for p in places if p[3] == key} for key in texts}
        marked = {key: {k for run in runs_of(found) if sum(size(key, k) for k in run) >= line_dedup.LEAST_WORDS for k in run} for key, found in several.items()}
    first = {min(places)[3:] for places in seen.values()}
    want = set()
    for key, found in marked.items():
        for run in runs_of(found):
            for kept in (True, False):
                for part in runs_of({k for k in run if ((key, k) in first) == kept}):
                    (start, _), (last, text) = texts[key][part[0]], texts[key][part[-1]]
                    want.add((key[0], start, last + len(text) - start, sum(size(key, k) for k in part), kept))
    rows = line_dedup.repeated_passages(docs).collect()
    got = {(-1 if r.doc_id is None else r.doc_id, r.start, r.length, r.words, r.kept) for r in rows}
    assert got == want and len(rows) == len(got) and {r.kept for r in rows} == {True, False}


def test_later_passages_are_cut_from_texts(spark, docs, corpus, nothing):
    cleaned = line_dedup.without_repeated_passages(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(corpus)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[7] == "" and texts[259] == "" and texts[500] is None and texts[501] == ""
    assert line_dedup.repeated_passages(nothing).count() == line_dedup.without_repeated_passages(nothing).count() == 0
    passage = "\n\n".join(f"made up line {k} of a passage" for k in range(5))
    rows = [(1, f"Alone. {passage}\nEnd of one."), (2, f"Here. {passage.upper()}\nmade up line 0 of a passage"), (3, "made up line 1 of a passage\nonly"), (4, "\u6f22" * 300), (5, "x\n" + "\u6f22" * 300)]
    cut = line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(cut.collect()) == {1: f"Alone. {passage}\nEnd of one.", 2: "Here. ", 3: rows[2][1], 4: rows[3][1], 5: "x"}


def test_probabilities_of_texts(docs, corpus, nothing):
    apart = held_out(docs["doc_id"], 10)
    model = language_model.train(docs.where(~apart))
    count = Counter()
    for d, t in corpus:
        if zlib.crc32(str("" if d is None else d).encode()) % 10:
            count.update([*plain(t).split(), None])
    total, types = sum(count.values()), len(count)
    assert (model.tokens, model.types) == (total, types)
    want, base = Counter(), 0.0
    for d, t in corpus:
        tokens = [*plain(t).split(), None]
        score = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens)
        want[d, len(tokens), sum(count[w] > 0 for w in tokens), round(score, 4)] += 1
    got = language_model.text_scores(docs, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    unseen = [r for r in got if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 10 == 0]
    for rows in (got, unseen):
        assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.score < 0 for r in got)
    assert language_model.text_scores(nothing, model).count() == 0
    assert language_model.text_scores(docs, language_model.train(nothing)).count() == len(corpus)


def test_unseen_words_share_one_probability(spark):
    rng = random.Random(3)
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(table(["".join(rng.choices(SYLLABLES, k=3)) for _ in range(300)]))
    strings = {"".join(rng.choices("bcdfghjkqwxyz", k=6)) for _ in range(3000)}  # made up for the test
    likely, odd, long, *others = [r.score for r in language_model.text_scores(table(["kalokalo", "xqxqzjzj", "x" * 5000, *strings]), model).sort("doc_id").collect()]
    assert sum(10**s for s in others) < 1
    assert likely > odd + 3 and -math.inf < long < odd


def test_rare_words_are_scored_like_frequent_ones(docs, monkeypatch):
    model = language_model.train(docs)
    rounded = lambda: sorted((r.doc_id or -1, r.n_known, round(r.score, 2), round(r.base_score, 4)) for r in language_model.text_scores(docs, model).collect())
    usual = rounded()
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.01)
    assert rounded() == usual


def test_toxic_words_are_learnt(spark, nothing):
    rng = random.Random(4)
    rows = []
    for k in range(1500):
        words = prose(rng, rng.randint(20, 80)).split()
        toxic = k % 5 == 0
        if toxic:  # invented insults
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grobbel", "snarfig", "plonkert"])
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(r[0], r[2]) for r in rows], (None, 1), (3, None), (7000, 1)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("apart"), toxicity.toxicity(docs["text"], docs, weights).alias("score"))
    apart = [(r.score >= 0.5, rows[r.doc_id][2]) for r in scored.collect() if r.apart and r.doc_id is not None and r.doc_id < 1500]
    assert len(apart) > 200 and sum(p == bool(t) for p, t in apart) / len(apart) > 0.97
    none = toxicity.train(nothing, labels)
    assert docs.where(toxicity.toxicity(docs["text"], docs, none) > 0.01).count() == 0


def test_poor_documents_are_told_apart(spark, nothing):
    rng = random.Random(6)
    rows = []
    for k in range(800):
        text, poor = prose(rng, rng.randint(20, 200)), k % 4 == 0
        if poor:  # deliberately bad text
            text = text.upper() if k % 8 else " ".join(w + "$%#" for w in text.split())
        rows.append((k, text, int(not poor)))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(r[0], r[2]) for r in rows], (3, None)], "doc_id long, quality int")
    got = quality.quality_scores(docs, labels).selectExpr("*", "crc32(coalesce(string(doc_id), '')) % 5 = 0 apart").collect()
    apart = [(r.score >= 0.3, rows[r.doc_id][2]) for r in got if r.apart and r.doc_id is not None and r.doc_id < 800]
    assert len(got) == 802 and all(0 <= r.score <= 1 for r in got)
    assert sum(p == bool(q) for p, q in apart) / len(apart) > 0.97
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(nothing, labels).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, docs, corpus, scratch):
    rng = random.Random(9)
    item = prose(rng, 25)
    leak = (800, prose(rng, 50) + "\n" + item + "\n" + prose(rng, 50))
    table = docs.drop("row", "digest", "label").union(spark.createDataFrame([leak], "doc_id long, text string"))
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(k, 0) for k in range(100)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in rows}
    assert 800 not in ids and all(len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert len({plain(r.text) for r in rows}) == len(rows)
    alone = [d for d, t in corpus[:120] if d not in (7, 20) and len(t.split()) >= 40]
    assert set(alone) <= ids
