"""Collocations, token alignment and fingerprints against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from relfeat.llm import alignment, collocations, simhash

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


# Fingerprints

def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_components_equal_brute_force(spark):
    draw = random.Random(1)
    words = ["Ab", "ça", "de", "Éf", "gh", "ij", "kl", "mn", "o\x1cp", "q r"]
    base = [" ".join(draw.choices(words, k=draw.choice((1, 2, 3, 5, 300)))) for _ in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "one\x0btwo", *base]
    for text in base:
        if len(text) > 400:
            texts += [text + " " + w for w in words] + [text.replace(" ", "\n"), text.upper()]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, print string")
    got = simhash.near_duplicate_components(frame).collect()
    prints = {k: brute_fingerprint(t) for k, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints)


@pytest.mark.parametrize("crowded", [32, 2, 0])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(2)
    values = {0, 2**64 - 1, 1 << 63}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in draw.sample(range(64), draw.choice((1, 2, 3))):
                value ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    signed = {int(np.uint64(v).astype(np.int64)): k for k, v in prints.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    root = dict.fromkeys(prints)
    root = {k: k for k in prints}
    for a, b in links:
        assert (prints[signed[a]] ^ prints[signed[b]]).bit_count() <= 2
    for _ in prints:
        for a, b in links:
            low = min(root[signed[a]], root[signed[b]])
            root[signed[a]] = root[signed[b]] = low
    assert root == brute_components(prints)


def test_no_fingerprints_of_an_empty_table(spark):
    assert simhash.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Token alignment

def brute_alignment(texts: dict[int, str | None], a_path: str, b_path: str) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    vocabulary = alignment.Tokenizers(open(a_path, "rb").read(), open(b_path, "rb").read())
    links, groups, sizes = {}, {}, {}
    for k, text in texts.items():
        ids = [(n, vocabulary.a_bytes[n]) for n in a.encode(" " + (text or ""), add_special_tokens=False).ids], \
              [(n, vocabulary.b_bytes[n]) for n in b.encode(text or "")]
        sizes[k], links[k], groups[k] = (0, 0), [], None
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in ids):
            continue
        ends = [{len(b"".join(x for _, x in side[:i + 1])): i for i in range(len(side))} for side in ids]
        cuts, last = [], (-1, -1)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            at = ends[0][end], ends[1][end]
            links[k].append((ids[0][at[0]][0], ids[1][at[1]][0]))
            cuts.append("|".join(",".join(str(n) for n, _ in side[i + 1:j + 1]) for side, i, j in zip(ids, last, at, strict=True)))
            last = at
        sizes[k], groups[k] = tuple(map(len, ids)), ";".join(cuts)
    total = Counter(pair for x in links.values() for pair in x)
    best = {}
    for (_, second), n in total.items():
        best[second] = max(best.get(second, 0), n)
    return {k: (*sizes[k], len(links[k]), len(links[k]), sum(total[p] == best[p[1]] for p in links[k]), sum(total[p] for p in links[k]),
                hashlib.sha256(groups[k].encode()).hexdigest() if groups[k] is not None else "") for k in texts}


def test_alignment_equals_whole_texts_under_both_tokenizers(spark, sf_dir):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]
    odd = ["", None, " ", "  ", "a ", "a  ", " a", "a\n b", "a \n b\t", "\n", "don't  stop<|endoftext|> </s> <s>x", "▁a b", "über 日本語 🙂🙂 x", "a  b",
           "a　b  c", "x\x1c y", "﻿a b", "é ​ z", "A" * 300, "1234567 89", "....  !!", "a\r\n\r\n b", "\x00 a"]
    real = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").where("length(text) < 4000").orderBy("doc_id").limit(150).collect()]
    texts = dict(enumerate([*odd, *real, *real[:5]]))
    frame = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, n_a long")
    got = alignment.align_tokens(frame, *paths).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_alignment(texts, *paths)
    assert alignment.align_tokens(frame.limit(0), *paths).count() == 0


def test_pair_hash_is_minimal_and_checks_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 50_000, dtype=np.uint64))
    index = alignment.PairHash(keys[1:])
    assert sorted(index.places(keys[1:])) == list(range(len(keys) - 1))
    with pytest.raises(KeyError):
        index.places(keys[:1])


# Collocations

def brute_collocations(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in kept.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in kept.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for k, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, k, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("top", [3, 25, 2000])
def test_collocations_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 500)
    monkeypatch.setattr(collocations, "WIDER", (1, 2))
    draw = random.Random(4)
    words = ["The", "of", "ça", "a\x1cb", "x y", "10", "new", "york", "city", "de", "la", "Été", "zz"]
    rows = [(lang, "".join(w + draw.choice((" ", " ", " ", "\t", "  ", ". ", ",", "\n")) for w in draw.choices(words, range(1, 14), k=90)))
            for lang in ("en", "en", "fr", None, "de") for _ in range(12)]
    rows += [("en", "New York City council. " * 40), ("es", "uno dos"), ("it", None), ("it", ""), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    got = [tuple(r) for r in collocations.strongest_collocations(frame, top=top, least=4).collect()]
    assert sorted(got) == sorted(brute_collocations(rows, top, 4))
    assert collocations.strongest_collocations(frame.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_937, 10**12 + 39, 10**12 + 61
    frame = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert frame.select(collocations.score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)
