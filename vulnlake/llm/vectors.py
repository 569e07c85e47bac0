"""Near-duplicate vectors by counting collisions of one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components
from vulnlake.llm.storage import stored

PROJECTIONS = 24
# Half a window, in standard deviations of the projected distance of a pair at the threshold.
WINDOW = 2.0
# The same for the projection that deals vectors to tasks, which every pair must share.
LEADING_WINDOW = 4.0
# Share of pairs at the threshold that pass the collision count.
RECALL = 0.9999
SEED = 17
BLOCK_ROWS = 4096
STEP_ROWS = 256
VERIFIED_PAIRS = 100_000


def directions(width: int) -> np.ndarray:
    """The projections for vectors of that width, as unit columns; the first is the leading one."""
    drawn = np.random.default_rng(SEED).standard_normal((width, PROJECTIONS + 1))
    return drawn / np.linalg.norm(drawn, axis=0)


def needed_collisions(recall: float = RECALL) -> int:
    """Largest count that a pair at the threshold reaches with that probability."""
    hit = 2 * NormalDist().cdf(WINDOW) - 1
    reached = 0.0
    for count in range(PROJECTIONS, 0, -1):
        reached += comb(PROJECTIONS, count) * hit ** count * (1 - hit) ** (PROJECTIONS - count)
        if reached >= recall:
            return count
    return 0


class Block:
    """Unit vectors sorted by the leading projection, with all projections on a scale of bytes."""

    def __init__(self, part: pd.DataFrame, spread: float):
        vectors = np.frombuffer(b"".join(part["vector"]), dtype="<f8").reshape(len(part), -1)
        projected = vectors @ directions(vectors.shape[1])
        order = np.argsort(projected[:, 0], kind="stable")
        self.vectors, self.leading = vectors[order], projected[order, 0]
        self.nodes, self.copies = part["node"].to_numpy()[order], part["copies"].to_numpy()[order]
        # A window is 20 steps wide to either side; far ends share the last step.
        steps = np.clip(np.rint(projected[order, 1:] * (20 / (WINDOW * spread))) + 128, 0, 255)
        self.steps = np.ascontiguousarray(steps.T.astype(np.uint8))


def linked_pairs(left: Block, right: Block, spread: float, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs with at least that cosine; within one block, each pair once."""
    needed, margin = needed_collisions(), np.uint8(21)
    for begin in range(0, len(left.nodes), STEP_ROWS):
        end = min(begin + STEP_ROWS, len(left.nodes))
        low, high = np.searchsorted(right.leading, (left.leading[begin] - LEADING_WINDOW * spread,
                                                    left.leading[end - 1] + LEADING_WINDOW * spread))
        low = max(low, begin) if left is right else low
        if low >= high:
            continue
        collisions = np.zeros((end - begin, high - low), dtype=np.uint8)
        for own, others in zip(left.steps[:, begin:end], right.steps[:, low:high]):
            # Unsigned differences wrap, so one comparison tests both sides of the window.
            collisions += (others[None, :] - (own - margin)[:, None]) <= 2 * margin
        a, b = np.nonzero(collisions >= needed)
        a, b = a + begin, b + low
        if left is right:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), VERIFIED_PAIRS):
            i, j = a[k:k + VERIFIED_PAIRS], b[k:k + VERIFIED_PAIRS]
            near = np.einsum("ij,ij->i", left.vectors[i], right.vectors[j]) >= threshold
            yield i[near], j[near]


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Bring the groups of each pair together; ``root`` leads from a row towards the first of its group."""
    while len(a):
        while (root[root] != root).any():
            root[:] = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their cosine is at least ``threshold``; a pair is tested if
    enough of its random projections fall into windows around each other, which misses
    about one in ten thousand pairs right at the threshold and fewer above it.  Null and
    zero vectors, those with null or non-finite components and rows without an id have
    no links; vectors of different length are never linked.  Equal vectors are one node
    with a number of copies.

    Vectors are dealt to cells of the leading projection and compared within a cell and
    with the next.  A full cell is cut into blocks, each pair of them a task.  A task
    returns link counts and a forest that keeps its groups together, at most two rows a
    vector, however many pairs a dense group has.
    """
    usable = ("vec_id is not null and exists(embedding, x -> x <> 0) and not exists(embedding, x -> "
              "x is null or isnan(x) or abs(x) = double('infinity'))")
    nodes = stored(_unit(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), threshold), "vectors")
    counts = {(row["width"], row["cell"]): ceil(row["count"] / BLOCK_ROWS)
              for row in nodes.groupBy("width", "cell").count().collect()}
    if not counts:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    found = stored(_tasks(nodes.drop("embedding"), counts).groupBy("width", "cell", "part", "next_cell", "next_part")
                   .applyInPandas(_compare(threshold), "a long, b long, links long"), "vector-links")

    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    own = (nodes.select("embedding", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
           .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                   F.coalesce("component", "node").alias("component")))
    return (vectors.select("vec_id", F.when(F.expr(usable), F.col("embedding")).alias("embedding")).join(own, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _spread(width: int, threshold: float) -> float:
    """Standard deviation of the projected distance of two unit vectors at the threshold."""
    return sqrt((2 - 2 * threshold) / width)


def _unit(nodes: DataFrame, threshold: float) -> DataFrame:
    """Add the unit vector as bytes, its width and its cell of the leading projection."""

    @F.pandas_udf("struct<vector: binary, width: int, cell: long>")
    def unit(embeddings: pd.Series) -> pd.DataFrame:
        rows = []
        for embedding in embeddings:
            vector = np.asarray(embedding, dtype=np.float64)
            vector = vector / np.abs(vector).max()
            vector /= np.linalg.norm(vector)
            width = len(vector)
            leading = vector @ directions(width)[:, 0]
            rows.append((vector.tobytes(), width, int(leading // (LEADING_WINDOW * _spread(width, threshold)))))
        return pd.DataFrame(rows, columns=["vector", "width", "cell"])

    return nodes.withColumn("unit", unit("embedding")).select("*", "unit.*").drop("unit")


def _tasks(nodes: DataFrame, counts: dict[tuple[int, int], int]) -> DataFrame:
    """Each node once for every pair of blocks that its own block is part of."""
    blocks = F.create_map(*(F.lit(value) for (width, cell), parts in counts.items() for value in (f"{width}:{cell}", parts)))

    def parts(cell: Column) -> Column:
        number = F.coalesce(F.try_element_at(blocks, F.concat_ws(":", "width", cell)), F.lit(0))
        return F.slice(F.sequence(F.lit(0), number), F.lit(1), number)

    cell, part = F.col("cell"), F.col("part")

    def pair(first: Column, first_part: Column, second: Column, second_part: Column) -> Column:
        return F.struct(first.alias("cell"), first_part.alias("part"), second.alias("next_cell"), second_part.alias("next_part"))

    pairs = F.concat(
        F.transform(parts(cell), lambda other: pair(cell, F.least(part, other), cell, F.greatest(part, other))),
        F.transform(parts(cell + 1), lambda other: pair(cell, part, cell + 1, other)),
        F.transform(parts(cell - 1), lambda other: pair(cell - 1, other, cell, part)))
    own = nodes.withColumn("part", F.pmod(F.xxhash64("node"), F.element_at(blocks, F.concat_ws(":", "width", cell))).cast("int"))
    return own.select("node", "copies", "vector", "width", F.struct("cell", "part").alias("own"), F.explode(pairs).alias("pair")).select(
        "node", "copies", "vector", "width", F.col("own.cell").alias("own_cell"), F.col("own.part").alias("own_part"), "pair.*")


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        spread = _spread(int(rows["width"].iloc[0]), threshold)
        first = (rows["own_cell"] == rows["cell"]) & (rows["own_part"] == rows["part"])
        left = Block(rows[first], spread) if first.any() else None
        right = left if first.all() else Block(rows[~first], spread)
        single = (rows["cell"] == rows["next_cell"]).all() and (rows["part"] == rows["next_part"]).all()
        if left is None or right is left and not single:
            return pd.DataFrame({"a": [], "b": [], "links": []})
        nodes = left.nodes if single else np.concatenate([left.nodes, right.nodes])
        copies = left.copies if single else np.concatenate([left.copies, right.copies])
        shift = 0 if single else len(left.nodes)
        links, root = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for a, b in linked_pairs(left, right, spread, threshold):
            b = b + shift
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _join_groups(root, a, b)
        while (root[root] != root).any():
            root = root[root]
        linked, hung = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(nodes)))
        return pd.concat([
            pd.DataFrame({"a": nodes[linked], "b": pd.array([None] * len(linked), dtype="Int64"), "links": links[linked]}),
            pd.DataFrame({"a": nodes[hung], "b": pd.array(nodes[root[hung]], dtype="Int64"), "links": 0})])

    return compare
