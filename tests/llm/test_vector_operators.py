import numpy as np

from vulnlake.llm import topk, vectors
from vulnlake.llm.components import connected_components


def test_components_of_chains_and_rings(spark):
    edges = [(k, k + 1) for k in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40), (None, 3), (50, 51), (51, 50)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 30 for k in (30, 31, 32)} | {50: 50, 51: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)  # so that cells are cut into blocks
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    data = np.concatenate([centres, centres[:30] + 0.03 * rng.standard_normal((30, 32)),
                           centres[0] + 0.1 * rng.standard_normal((150, 32)), centres[:5], 7 * centres[5:8]])
    rows = [(k, row.tolist()) for k, row in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0, 2.0]), (905, []), (None, data[0].tolist())]
    got = {row["vec_id"]: row for row in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(data))
    for _ in data:
        component = np.array([component[row].min() for row in linked])
    for k in range(len(data)):
        assert (got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (linked[k].sum() - 1, component[k], component[k] == k)
    assert all(got[key]["n_links"] == 0 and got[key]["component_id"] == key for key, _ in odd)


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    data = rng.integers(-40, 40, (300, 12))
    data[200:260] = data[7]  # ties
    frame = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(data)] + [(999, None), (998, [1, None]), (None, [1])],
                                  "vec_id long, components array<long>")
    rows = topk.top_k(frame, frame.where("vec_id % 50 = 7 or vec_id is null"), 10).collect()
    for query in range(7, 300, 50):
        scores = data @ data[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:10]
        found = sorted((row["rank"], row["vec_id"], row["score"]) for row in rows if row["query_id"] == query)
        assert found == [(rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    # Large values are scored exactly too, and what no long can hold counts as the largest.
    large = [(1, [2 ** 31 + 1, 1]), (2, [2 ** 31, 3]), (3, [-2 ** 31, 0]), (4, [2 ** 62, 2 ** 62]), (5, [2 ** 62, 5]), (6, [0, 0])]
    sizes = {query: spark.createDataFrame(large[:query], "vec_id long, components array<long>") for query in (3, 6)}
    assert [(row["vec_id"], row["score"]) for row in topk.top_k(sizes[3], sizes[3].where("vec_id = 1")).orderBy("rank").collect()] == [
        (2, 2 ** 62 + 2 ** 31 + 3), (3, -2 ** 62 - 2 ** 31)]
    assert [(row["vec_id"], row["score"]) for row in topk.top_k(sizes[6], sizes[6].where("vec_id = 4")).orderBy("rank").collect()] == [
        (1, 2 ** 63 - 1), (2, 2 ** 63 - 1), (5, 2 ** 63 - 1), (6, 0), (3, -2 ** 63 + 1)]
    few = topk.top_k(frame.where("vec_id < 3"), frame.where("vec_id < 1"), 10)
    assert few.count() == 2 and topk.top_k(frame.where("false"), frame, 10).count() == 0
