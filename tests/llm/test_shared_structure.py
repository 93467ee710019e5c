"""Manifests, phrase fingerprints and prefix tries against plain versions, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termtally.llm import merkle_manifest, phrase_fingerprints, prefix_trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root of a list of digests and, for each of them, the siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // fanout * fanout
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + fanout])))
        at = [i // fanout for i in at]
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,block", [(2, 1024), (2, 4), (3, 9), (5, 1)])
def test_manifest_equals_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEAVES", block)
    sizes = {None: 1, "": 2, "a": 50, "b": 17, "ä": 9, "c": 3}
    rows = [(None if i == 0 and g == "a" else i, g, f"text {i % 7}", "root of the input") for g, n in sizes.items() for i in range(n)]
    rows += [(3, "a", "text 3", None), (3, "a", "another text", None), (3, "a", None, None)]  # repeated ids
    docs = spark.createDataFrame(rows, "id long, g string, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest("id", "g", "text"))
    got = merkle_manifest.with_proofs(leaves, "g", ["id"], fanout=fanout).withColumn("again", merkle_manifest.folded("leaf", "proof")).collect()

    cell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, g, text, _ in rows:
        groups[g].append((i is not None, i or 0, sha(cell(i), cell(g), cell(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf in sorted(groups[g])], fanout) for g in names]
    root, last = plain_tree([t[0] for t in trees], fanout)
    want = [
        (g, leaf, subroot, root, path + top)
        for g, (subroot, paths), top in zip(names, trees, last)
        for (_, _, leaf), path in zip(sorted(groups[g]), paths)
    ]
    key = lambda r: str(r)
    assert sorted(((r.g, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=key) == sorted(want, key=key)
    assert all(r.again == root for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en")], "id long, g string").withColumn("leaf", merkle_manifest.row_digest("id"))
    row = merkle_manifest.with_proofs(docs, "g", ["id"]).first()
    assert row.leaf == row.subroot == row.root == sha("1:1") and row.proof == []
    assert merkle_manifest.with_proofs(docs.where("id > 1"), "g", ["id"]).count() == 0


def plain_phrases(data):
    known, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in known:
            known.add(data[start:end])
            start = end
    return known


def test_phrase_likeness_estimates_shared_phrases(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 9))) for _ in range(900)]
    base = [" ".join(rng.choices(words, k=600)) for _ in range(12)]
    pairs = [(t, t[: len(t) * k // 8] + base[i - 1]) for i, t in enumerate(base) for k in (0, 4, 6, 8)]
    pairs += [("", ""), (None, ""), ("", "words"), ("x" * 50_000, "x" * 50_001), ("漢字 😀", "漢字 😀"), (base[0], base[0])]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string").repartition(3)
    found = df.withColumn("f", phrase_fingerprints.fingerprints("a", "b"))
    rows = found.select("i", "a", "b", "f", phrase_fingerprints.likeness(F.col("f")[0], F.col("f")[1]).alias("near")).collect()
    assert len(rows) == len(pairs)
    errors = []
    for r in rows:
        a, b = plain_phrases((r.a or "").encode()), plain_phrases((r.b or "").encode())
        assert len(a) == len(phrase_fingerprints.phrase_keys((r.a or "").encode()))
        errors.append(r.near - (len(a & b) / len(a | b) if a | b else 1))
        assert (r.f[0] == r.f[1]) == (r.near == 1)
        assert r.near == 1 or (r.a or "") != (r.b or "")
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03
    assert found.where("i < 0").count() == 0


def plain_trie(conversations):
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    below, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        if node:
            below[node[:-1]] += 1
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(nodes[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (min(ids), len(node), min(nodes[node[:-1]]) if node else None, len(ids), below[node], leaves[node], saved[node],
         sha(",".join(map(str, sorted(ends[node])))))
        for node, ids in nodes.items()
    }


def test_trie_equals_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 3)
    rng = random.Random(9)
    says = [("user", "hé"), ("assistant", "hé"), ("user", ""), ("", "x" * 40), ("use", "rhé")]  # made-up turns
    made = {i: rng.choices(says, weights=[6, 3, 1, 1, 1], k=rng.randint(1, 6)) for i in range(-20, 150)}
    made |= {i: [says[0], says[1]] for i in range(200, 330)}  # a group of copies that fills several ranges
    made |= {400: [says[0]] * 300, 401: [says[0]] * 299}
    rows = [(i, k, role or None, text or None, "other") for i, turns in made.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", None))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*made, 500, 501, None]], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie.prefix_trie(turns, ids).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_trie(made | {500: [], 501: []})


def test_trie_of_nothing_and_of_equal_numbers(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    turns = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, "user", "a"), (2, 7, "user", "b")]  # made up
    rows = prefix_trie.prefix_trie(spark.createDataFrame(turns, schema)).collect()
    assert sorted((r.depth, r.n_convs, r.conv_id) for r in rows) == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 1)]
