"""Conversation tries, repeated passages and centroids against brute force; all texts and turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from vulnlake.llm import centroids, conversations, passages, queries


def trie_by_hand(convs, splices):
    """Nodes and ends of the trie, from the full sequences of turns."""
    rebuilt = {c: convs.get(base, [])[:head] + own[head:] for c, own in convs.items() for base, head in [splices[c]]}
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node]))
    return rows, {(c, len(own), members[tuple(own)][0]) for c, own in rebuilt.items()}


def trie_of(spark, convs, splices):
    turns = [(c, k if k else None, *turn) for c, own in convs.items() for k, turn in enumerate(own)]
    trie, ends = conversations.prefix_trie(
        spark.createDataFrame(turns + [(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(c, *splice) for c, splice in splices.items()], "conv_id long, base_id long, head long"))
    return {tuple(row) for row in trie.collect()}, {tuple(row) for row in ends.collect()}


@pytest.fixture(scope="module")
def talks():
    rng = np.random.default_rng(3)
    turns = [("user", "a b c"), ("user", "d"), ("assistant", "a b c"), ("assistant", ""), ("", "e f")]
    convs = {c: [turns[k] for k in rng.integers(0, len(turns), rng.integers(1, 7))] for c in range(90)}
    convs[200] = [turns[k % 3] for k in range(400)]  # spread over several tasks
    convs[201] = convs[200][:399]
    return convs, {c: ((c - c % 7) if c % 3 else 500 + c, c % 5) for c in convs}


def test_trie_matches_full_sequences(spark, talks):
    assert trie_of(spark, *talks) == trie_by_hand(*talks)


def test_trie_is_hashed_anew_after_a_collision(spark, talks, monkeypatch):
    seeds, products = [], conversations._products

    def colliding(turns, seed):
        seeds.append(seed)
        found = products(turns, seed)
        return found.withColumn("a", found["a"] * 0 + 1).withColumn("b", found["b"] * 0) if seed == 0 else found

    monkeypatch.setattr(conversations, "_products", colliding)
    assert trie_of(spark, *talks) == trie_by_hand(*talks)
    assert seeds == [0, 1]


def test_trie_of_nothing_and_of_nulls(spark):
    assert trie_of(spark, {}, {}) == (set(), set())
    convs = {1: [(None, None), ("", "")], 2: [("", None)]}
    trie, _ = trie_of(spark, convs, {1: (1, 0), 2: (2, 0)})
    assert trie == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)}


def test_id_digests_follow_numbers(spark):
    ids = [(1, k) for k in (70000, 9, 10, 9, 3_000_000)] + [(2, 5)]
    got = {row["group"]: row["digest"] for row in conversations.digest_ids(spark.createDataFrame(ids, "group long, id long"), ["group"], "id").collect()}
    assert got == {1: hashlib.sha256(b"9,10,70000,3000000").hexdigest(), 2: hashlib.sha256(b"5").hexdigest()}


def cut_by_hand(rows, size):
    first = {}
    for doc_id, text in rows:
        words = (text or "").split(" ") if text else []
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        words = text.split(" ") if text else []
        gone = {k + j for k in range(len(words) - size + 1) for j in range(size)
                if doc_id is not None and first[tuple(words[k:k + size])] < doc_id}
        result.append((doc_id, None if text is None else " ".join(word for k, word in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(result, key=str)


@pytest.mark.parametrize("batch_bytes", [300, 8 << 20])
def test_repeated_passages_match_brute_force(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    rng = np.random.default_rng(4)

    def words(n):
        return [f"w{k}" for k in rng.integers(0, 60, n)]

    shared = [words(20) for _ in range(6)]
    rows = [(k, " ".join(words(rng.integers(0, 30)) + shared[k % 6][k % 4:] + words(5))) for k in range(80)]
    rows += [(k, "same " * 40 + "end") for k in (100, 101, 102)] + [(110, None), (111, ""), (112, "short"), (None, rows[3][1]), (3, rows[3][1]), (3, rows[3][1])]
    docs = spark.createDataFrame([(doc_id, text, "kept", 7) for doc_id, text in rows], "doc_id long, text string, places string, n_words int").repartition(3)
    got = passages.drop_repeated_passages(docs, 5)
    assert got.columns == ["doc_id", "text", "places", "n_words", "n_removed"] and {row["places"] for row in got.collect()} == {"kept"}
    assert sorted((tuple(row) for row in got.select("doc_id", "text", "n_words", "n_removed").collect()), key=str) == cut_by_hand(rows, 5)
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(passages, "_counters", lambda keys, blocks: keys % np.uint64(2))
    rows = [(k, " ".join(f"{j % 11}-{k % 3}" for j in range(k, k + 20))) for k in range(12)]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 4)
    assert sorted((tuple(row) for row in got.collect()), key=str) == cut_by_hand(rows, 4)


def lloyd_by_hand(data, centres, rounds):
    for turn in range(rounds + 1):
        distances = [[sum((x - y) ** 2 for x, y in zip(row, centre)) for centre in centres] for row in data]
        best = [own.index(min(own)) for own in distances]
        if turn == rounds:
            return best, [min(own) for own in distances], centres
        for k in range(len(centres)):
            own = [row for row, cluster in zip(data, best) if cluster == k]
            if own:
                centres = centres[:k] + [[sum(column) // len(own) for column in zip(*own)]] + centres[k + 1:]


@pytest.mark.parametrize("size", [3, 1 << 40])
def test_clusters_match_brute_force(spark, size):
    rng = np.random.default_rng(5)
    data = [[int(x) * size for x in row] for row in rng.integers(-4, 5, (300, 3))]
    start = data[:7] + [data[0]] + [[10 ** 6 * size] * 3]  # a repeated centroid and one that stays empty
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [float("inf"), 0.0, 0.0])]
    frame = spark.createDataFrame([(k, [x / 4 for x in row]) for k, row in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    got, final = centroids.cluster(centroids.integer_vectors(frame, 3, 4), start, 4)
    best, distances, centres = lloyd_by_hand(data, start, 4)
    assert final == centres
    assert sorted(tuple(row) for row in got.collect()) == [(k, own, d if d < 2 ** 63 else None) for k, (own, d) in enumerate(zip(best, distances))]


def test_no_vectors_no_clusters(spark):
    empty = centroids.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 64, 1024)
    found, final = centroids.cluster(empty, [], 3)
    assert found.count() == 0 and final == []


@pytest.mark.parametrize("job,columns", [
    (queries.build_prefix_trie, ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]),
    (queries.drop_repeated_passages, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
    (queries.cluster_vectors, ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])])
def test_jobs_on_odd_and_empty_tables(spark, odd, tmp_path, job, columns):
    for name in ("conversations", "documents", "embeddings"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    found = job(spark, odd)
    assert found.columns == columns and found.count() > 0
    assert job(spark, str(tmp_path)).count() == 0
