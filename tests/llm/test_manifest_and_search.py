"""The hash-tree manifest, text fingerprints and ranked search against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrasift.llm import fingerprints, merkle_manifest, ranked_search

SCHEMA = "doc_id long, text string, source string, root string, path int, score int, rank int, fingerprint int"


def table(spark, rows):
    """Rows of (doc_id, text, source), with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3, 4) for i, t, s in rows], SCHEMA)


WORDS = ["pear", "Plum", "fig-3", "ape", "Côte", "bee"] * 3 + ["cat", "dog", "eel"]


def prose(pick: random.Random, words: int) -> str:
    return " ".join(pick.choice(WORDS) for _ in range(words))


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests left and right of its path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark):
    # One group is larger than a block; null and the empty name are groups of their own.
    sizes = {"hot": merkle_manifest.BLOCK * 3 + 1, "b": 1, None: 5, "": 2, "é": 9, **{f"s{i}": 1 for i in range(9)}}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows = [(i, None if i % 7 == 0 else "" if i % 7 == 1 else f"text {i}", s) for i, s in rows]
    docs = table(spark, rows).withColumn("leaf", merkle_manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    proven = merkle_manifest.with_proofs(docs, "source", "doc_id")
    got = {r["doc_id"]: r for r in proven.withColumns({"proof": merkle_manifest.digest_of_path(F.col("path")), "folded": merkle_manifest.fold(F.col("leaf"), F.col("path"))}).collect()}
    assert len(got) == len(rows)
    leaf = {i: sha(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t.encode())}:{t}") for i, t, _ in rows}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {name: [i for i, _, s in rows if s == name] for name in names}
    groups = {name: tree([leaf[i] for i in members[name]]) for name in names}
    root, above = tree([groups[name][0] for name in names])
    for name, tops in zip(names, above, strict=True):
        for i, path in zip(members[name], groups[name][1], strict=True):
            want = (leaf[i], groups[name][0], root, sha(*(a + b for a, b in path + tops)), root)
            assert tuple(got[i][c] for c in ("leaf", "subroot", "root", "proof", "folded")) == want


def test_changed_documents_do_not_fold_to_the_root(spark):
    docs = table(spark, [(i, f"line {i}\nend", "a") for i in range(8)]).withColumn("leaf", merkle_manifest.leaf_digest(F.col("text")))
    changed = merkle_manifest.leaf_digest(F.replace("text", F.lit("\n"), F.lit("")))
    rows = merkle_manifest.with_proofs(docs, "source", "doc_id").withColumn("other", merkle_manifest.fold(changed, F.col("path"))).collect()
    assert all(r["other"] != r["root"] for r in rows)


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    def proven(rows):
        docs = table(spark, rows).withColumn("leaf", merkle_manifest.leaf_digest(F.col("text")))
        return merkle_manifest.with_proofs(docs, "source", "doc_id").collect()

    assert proven([]) == []
    twice = proven([(1, "a", None), (1, "a", None)])
    assert [r["subroot"] for r in twice] == [sha(sha("1:a"), sha("1:a"))] * 2


def compared(docs):
    """The digests of ``text`` and ``source``, and their likeness."""
    found = docs.withColumns({"own": fingerprints.fingerprints(F.col("text")), "other": fingerprints.fingerprints(F.col("source"))})
    return found.withColumn("near", fingerprints.likeness(F.col("own"), F.col("other")))


def test_fingerprints_tell_edits_from_other_texts(spark):
    pick = random.Random(4)
    letters = [[a + b + c for a in pick.sample("bcdfghklmnprst", 6) for b in "aeiou" for c in pick.sample("lmnrst", 3)] for _ in range(20)]
    texts = [" ".join(pick.choice(words) for _ in range(300)) for words in letters]
    edited = [t[: len(t) * 3 // 4] + u[: len(t) // 4] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)]
    rows = table(spark, [(i, t, e) for i, (t, e) in enumerate(zip(texts, edited, strict=True))])
    near = [r["near"] for r in compared(rows).collect()]
    digests = [fingerprints.fingerprint(t) for t in texts]
    other = fingerprints.likeness_of(digests, digests[1:] + digests[:1])
    assert min(near) > max(other)


def test_fingerprints_of_odd_texts(spark):
    long = "ab cd " * 400_000
    rows = table(spark, [(1, None, ""), (2, "", "a"), (3, "a", "a"), (4, "ab", "xyz"), (5, long, long), (6, "日本", None)])
    got = {r["doc_id"]: r for r in compared(rows).collect()}
    assert got[1]["own"] == got[2]["own"] == fingerprints.fingerprint("")
    assert [got[i]["near"] for i in (1, 2, 3, 4, 5)] == [1.0, 0.0, 1.0, 0.0, 1.0]
    assert fingerprints.bucket_counts(long.encode()).sum() == len(long) + 2 * fingerprints.SPACING
    assert compared(rows.limit(0)).count() == 0


def plain_ranking(texts: dict[int, str], item: str) -> list[tuple[int, int]]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))

    docs = {i: Counter(terms(t)) for i, t in texts.items() if t and terms(t)}
    n, total = len(docs), sum(d.total() for d in docs.values())
    scores = {}
    for i, d in docs.items():
        size = 10 + 90 * d.total() * n // total
        for t in set(terms(item)) & set(d):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in docs.values()) + 1)))
            scores[i] = scores.get(i, 0) + weight * (10**9 * d[t] // (1000 * d[t] + 8 * size))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:10]


@pytest.mark.parametrize("entries", [40, ranked_search.SHARD_ENTRIES])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", entries)
    pick = random.Random(8)
    texts = {i: prose(pick, pick.randint(1, 12)) for i in range(300)} | {300: None, 301: "", 302: "?!", 303: "pear " * 5000, 304: "Unique", 305: "unique"}
    items = {1: "pear, PLUM?", 2: "unique fig", 3: "nothing", 4: None, 5: "Côte 3 bee ape pear plum fig", 6: ""}
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {}
    for r in ranked_search.rank_documents(table(spark, [(i, t, "s") for i, t in texts.items()]), asked).collect():
        got.setdefault(r["item_id"], {})[r["rank"]] = (r["doc_id"], r["score"])
    want = {k: dict(enumerate(plain_ranking(texts, t or ""), 1)) for k, t in items.items()}
    assert got == {k: v for k, v in want.items() if v}


def test_ranking_in_blocks_of_items_and_of_empty_tables(spark, monkeypatch):
    docs, none = table(spark, [(1, "pear plum", "s"), (2, "fig", "s")]), table(spark, [])
    asked = spark.createDataFrame([(str(i), w) for i, w in enumerate(["pear", "plum", "fig", "ape"])], "item_id string, text string")
    monkeypatch.setattr(ranked_search, "ITEMS", 1)
    found = sorted((r["item_id"], r["doc_id"]) for r in ranked_search.rank_documents(docs, asked).collect())
    assert found == [("0", 1), ("1", 1), ("2", 2)]
    assert ranked_search.rank_documents(none, asked).count() == ranked_search.rank_documents(docs, asked.limit(0)).count() == 0
