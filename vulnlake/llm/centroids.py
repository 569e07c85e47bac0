"""Clustering of vectors around centroids in exact integer arithmetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import stored

# Below this size, squared distances of vectors of up to 64 components fit into 64 bits.
SMALL = 1 << 27


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of each usable row: its components times ``scale``, rounded down, as packed doubles.

    Vectors of another width and those that are null or hold null or non-finite
    components are left out.
    """

    @F.pandas_udf("binary")
    def packed(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda own: np.floor(np.asarray(own, "<f8") * scale).tobytes())

    finite = f"size(embedding) = {width} and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return vectors.where(finite).select("vec_id", packed("embedding").alias("vector"))


def unpacked(vectors: pd.Series) -> np.ndarray:
    """Packed vectors as rows of 64-bit integers, or of Python's own where those are too short."""
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    if len(rows) and np.abs(rows).max() >= SMALL:
        return np.array([[int(x) for x in row] for row in rows], dtype=object)
    return rows.astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector, the smaller number in a tie.

    Every centroid has a list of the others in the order of their distance from it.  A
    vector goes through the list of its best centroid so far and changes to the list of a
    better one as soon as it meets one.  It stops at a centroid that is over twice as far
    from the list's owner as the vector is: that one and all behind it are farther away.
    """
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    going = np.arange(len(vectors))
    while len(going):
        other = lists[best[going], place[going]]
        near = (between[best[going], other] <= 4 * distance[going]).astype(bool)
        going, other = going[near], other[near]
        new = ~visited[going, other]
        rows, found = going[new], other[new]
        visited[rows, found] = True
        found_distance = ((vectors[rows] - centroids[found]) ** 2).sum(axis=1)
        better = ((found_distance < distance[rows]) | ((found_distance == distance[rows]) & (found < best[rows]))).astype(bool)
        place[going] += 1
        rows = rows[better]
        best[rows], distance[rows], place[rows] = found[better], found_distance[better], 0
        going = going[place[going] < len(centroids)]
    return best, distance


def cluster(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of every row of ``integer_vectors``, and the final centroids.

    In each round every vector goes to the nearest centroid by squared Euclidean distance,
    the smaller number in a tie; then each centroid becomes the mean of its vectors, rounded
    down, or stays if it has none.  The vectors are assigned once more at the end.  All is
    exact for components of any size; a distance of 2^63 or more is given as null.  Without
    centroids there are no clusters and no rows.

    Tasks add up their own vectors first, so that a round moves one row for each task and
    cluster.  Only the centroids reach the driver.
    """
    vectors = stored(vectors if centroids else vectors.limit(0), "integer-vectors")
    for _ in range(rounds if centroids else 0):
        sums = vectors.select("vector").mapInPandas(partial(_sums, centroids=centroids), "cluster int, n long, sums string")
        means = {row["cluster"]: json.loads(row["mean"]) for row in sums.groupBy("cluster").applyInPandas(_mean, "cluster int, mean string").collect()}
        before, centroids = centroids, [means.get(k, own) for k, own in enumerate(centroids)]
        if centroids == before:
            break  # The rounds that are left would repeat this one.

    @F.pandas_udf("struct<cluster: int, distance: long>")
    def assigned(packed: pd.Series) -> pd.DataFrame:
        best, distance = nearest(*_same_type(unpacked(packed), centroids))
        return pd.DataFrame({"cluster": best, "distance": pd.array([d if d < 1 << 63 else None for d in distance.tolist()], "Int64")})

    return vectors.withColumn("own", assigned("vector")).select("vec_id", "own.cluster", "own.distance"), centroids


def _same_type(vectors: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit integers if all are small, else as Python's own."""
    own = np.array(centroids, dtype=object)
    small = vectors.dtype != object and vectors.shape[1] <= 64 and all(abs(x) < SMALL for row in centroids for x in row)
    return (vectors, own.astype(np.int64)) if small else (vectors.astype(object), own)


def _sums(parts: Iterator[pd.DataFrame], centroids: list[list[int]]) -> Iterator[pd.DataFrame]:
    """Number and sum of a task's vectors in each cluster."""
    counts, sums = [0] * len(centroids), [0] * len(centroids)
    for part in parts:
        if len(part):
            vectors, own = _same_type(unpacked(part["vector"]), centroids)
            best, _ = nearest(vectors, own)
            for k in np.unique(best).tolist():
                counts[k] += int((best == k).sum())
                sums[k] = sums[k] + vectors[best == k].sum(axis=0).astype(object)
    rows = [(k, n, json.dumps([int(x) for x in sums[k]])) for k, n in enumerate(counts) if n]
    yield pd.DataFrame(rows, columns=["cluster", "n", "sums"])


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    total = [sum(column) for column in zip(*map(json.loads, rows["sums"]))]
    n = int(rows["n"].sum())
    return pd.DataFrame({"cluster": rows["cluster"].iloc[:1], "mean": [json.dumps([x // n for x in total])]})
