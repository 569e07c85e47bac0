"""Exact top-k search by inner product over an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of an index block, and queries that are searched in it together.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
# Impacts are quantised to so many levels between zero and the largest of a block.
LEVELS = 12
# Score rows of one step: queries times vectors whose bounds are held in memory.
STEP_QUERIES = 128
# Postings are left unread once so few vectors a query can still be among the best.
RESCORED_SHARE = 0.02
# Whole numbers up to here are exact in double precision.
EXACT = 2 ** 53
LONGEST = 2 ** 63 - 1


class ImpactIndex:
    """Posting segments of a block of integer vectors, largest quantised impact first.

    A posting is a component of a vector; its impact is the component's size, its
    segment the dimension and the quantised impact.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        self.step = max(1.0, float(np.ceil((size.max(initial=0) + 1) / LEVELS)))
        level = (size // self.step).astype(np.int64)
        #: Postings by falling level: all the segments of a level, as a matrix with zeros elsewhere.
        self.levels = [(float(k) * self.step, np.where(level == k, vectors, 0.0).T) for k in range(int(level.max(initial=0)), -1, -1)]

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows that hold all of its ``k`` best (more on ties), with exact scores.

        Levels are scored one at a time.  What the levels below can still add to or take
        from a score is bounded by their largest impact, so a vector whose upper bound is
        under the k-th best lower bound is proven out.  The rest are scored exactly.
        """
        for begin in range(0, len(queries), STEP_QUERIES):
            some = queries[begin:begin + STEP_QUERIES]
            possible = np.ones((len(some), len(self.vectors)), dtype=bool)
            if len(self.vectors) > k:
                total = np.abs(some).sum(axis=1)
                scores = np.zeros(possible.shape)
                for floor, postings in self.levels:
                    scores += some @ postings
                    # Every impact still unread is below the floor of the level just read.
                    kth = np.partition(scores, len(self.vectors) - k, axis=1)[:, len(self.vectors) - k]
                    possible = scores >= (kth - 2 * floor * total)[:, None]
                    if possible.sum() <= RESCORED_SHARE * possible.size + k * len(some):
                        break
            for query, row in zip(some, possible):
                members = np.flatnonzero(row)
                yield members, self.vectors[members] @ query


def _large_scores(vectors: np.ndarray, queries: np.ndarray, bound: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Exact scores of all rows for each query, for components too large for double precision."""
    if bound > LONGEST:
        vectors, queries = vectors.astype(object), queries.astype(object)
    for query in queries:
        yield np.arange(len(vectors)), np.clip(vectors @ query, -LONGEST, LONGEST).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors of each query by inner product.

    Both tables hold ``vec_id`` and integer ``components`` (an array).  A row with the
    query's own id is no candidate; ties go to the smaller id.  Rows with a null id, a
    null array or a null component take no part; shorter arrays count as ended by zeros.
    Rows that repeat an id are candidates like others; of such queries one is asked.
    Scores are exact; one that is too large for a long counts as the largest long.

    Vectors are dealt to blocks and queries to batches by a hash, and every batch meets
    every block in a task of its own.  A task returns its best ``k`` per query only, so
    what is merged does not depend on the size of a block.
    """
    complete = F.expr("vec_id is not null and components is not null and not exists(components, x -> x is null)")
    vectors, queries = vectors.where(complete), queries.where(complete).dropDuplicates(["vec_id"])
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    batches = -(-queries.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int, is_query: bool) -> DataFrame:
        return rows.select(
            "vec_id", "components", F.lit(is_query).alias("is_query"), F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        width = max(map(len, part["components"]))
        values = np.zeros((len(part), width), dtype=np.int64)
        for row, components in zip(values, part["components"]):
            row[:len(components)] = components
        bound = width * max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2
        asked, ids = part["is_query"].to_numpy(), part["vec_id"].to_numpy()
        found = []
        own_ids = ids[~asked]
        # One more than asked for, and one for each repetition, since a query may find itself.
        spare = int(np.unique(own_ids, return_counts=True)[1].max(initial=1))
        if bound < EXACT:
            values = values.astype(float)
            results = ImpactIndex(values[~asked]).search(values[asked], k + spare)
        else:
            results = _large_scores(values[~asked], values[asked], bound)
        for query_id, (members, scores) in zip(ids[asked], results):
            others = own_ids[members] != query_id
            members, scores = own_ids[members][others], scores[others]
            best = np.lexsort((members, -scores))[:k]
            found.append((np.full(len(best), query_id), members[best], scores[best].astype(np.int64)))
        columns = ["query_id", "vec_id", "score"]
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))) if found else [], columns=columns)

    tasks = dealt(vectors, "block", blocks, "batch", batches, False).unionByName(
        dealt(queries, "batch", batches, "block", blocks, True))
    best = tasks.groupBy("block", "batch").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
