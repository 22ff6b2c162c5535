"""Manifests, ranked search and token counts on small made-up rows, compared with plain single-machine versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewrank.llm import bpe, lexical_search, merkle, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, tree string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents of an uneven set of sources, with null, empty, repeated and long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeFG é1-") for _ in range(rng.randint(1, 5)))
    texts = ["\n".join(" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts += [None, "", " \n", texts[0], texts[0], "b a " * 9000, "日本 ÉÉ <|endoftext|>x"]
    return [
        (i, t, rng.choice(["en", None]), None if i % 50 == 7 else f"s{min(i % 17, 3)}" if i else "é", None if t is None else len(t), "x", "y")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings, left and right, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for at, run in enumerate(runs):
            for slot in range(len(run)):
                for leaf in below[3 * at + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        below = [sum(below[i : i + 3], []) for i in range(0, len(digests), 3)]
        digests = [sha(*run) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(docs, rows, levels):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(field, (r[0], r[3], r[2], r[4], text)))
    groups = defaultdict(list)
    for r in rows:
        groups[r[3]].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r, r[1]) for r in groups[s]]) for s in order}
    root, upper = climb([trees[s][0] for s in order])
    expected = {}
    for source, above in zip(order, upper):
        for r, path in zip(groups[source], trees[source][1]):
            folded = leaf(r, r[1] and r[1].replace("\n", ""))
            for left, right in path + above:
                folded = sha(left, folded, right)
            siblings = sha(*(left + right for left, right in path + above))
            expected[r[0]] = (leaf(r, r[1]), trees[source][0], root, siblings, folded, folded == root)
    found = merkle.manifest_digests(docs, F.translate("text", "\n", ""), levels).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert {True, False} == {r.verified for r in found}


def test_manifest_of_odd_tables(spark, docs):
    assert merkle.manifest_digests(docs.limit(0), F.col("text")).count() == 0
    one = merkle.manifest_digests(docs.where("doc_id = 1"), F.col("text")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha()
    nameless = docs.where("doc_id < 3").withColumn("doc_id", F.lit(None).cast("bigint"))
    again = merkle.manifest_digests(nameless.unionByName(nameless), F.col("text")).collect()
    assert len(again) == 6 and all(r.verified for r in again)


def ranked(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    """The k best documents of each item by comparing all of them."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // length
            part = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-sum(part(t) for t in set(terms(text)) if c[t]), doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s}
    return out


@pytest.mark.parametrize("terms", [50_000, 200])
def test_search_matches_a_full_comparison(spark, docs, rows, terms):
    texts = {r[0]: r[1] for r in rows}
    items = {i: texts[i] for i in range(0, 60, 2)} | {900: None, 901: "", 902: "no such termzz", 903: texts[305], 904: "ÉÉ 1"}
    table = spark.createDataFrame([(i, t, "x") for i, t in [*items.items(), (2, items[2])]], "item_id int, text string, term string")
    found = lexical_search.rank_documents(docs, table, 7, terms).collect()
    assert {tuple(r) for r in found} == ranked(texts, items, 7) and len(found) == len(set(found))


def test_search_of_empty_tables(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_token_counts_match_the_library(docs, rows):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    size = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(docs, bpe.vocabulary_path(), 10).collect()
    expected = {r[0]: (len((r[1] or "").encode()), size(r[1]), size(r[1]) > 10) for r in rows}
    assert len(found) == len(rows) and {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert token_counts.count_tokens(docs.limit(0), bpe.vocabulary_path()).count() == 0
    assert token_counts.count_tokens(docs.where("text is null"), bpe.vocabulary_path()).first().n_tokens == 0
