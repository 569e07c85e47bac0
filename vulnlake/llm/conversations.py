"""Trie of the turns that conversations start with in common."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnlake.llm.storage import stored

# Fingerprints are maps x -> a * x + b modulo this prime.
PRIME = (1 << 61) - 1
MAP = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
KEY = ["depth", "a", "b"]
STATE = "part int, conv_id long, pos long, a long, b long, reference long, other_reference long, words long, total long"


def prefix_trie(turns: DataFrame, splices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix trie of rebuilt conversations, and the node where each one ends.

    ``turns`` holds ``conv_id, turn, role, text``.  A conversation's turns are in the order
    of ``turn``, null first; ties are in the order of role and text, and repeated rows are
    repeated turns.  A null role or text counts as empty, and rows without a ``conv_id``
    are left out.  ``splices`` has one row for each conversation, ``conv_id, base_id,
    head``: the first ``head`` turns of ``base_id`` replace as many of its own.

    A node stands for a distinct sequence of first turns; the root, at depth 0, for the
    empty one.  It is known by its depth and ``conv_id``, the smallest conversation that
    starts with it.  ``parent_conv_id`` names its parent in the same way; ``n_convs``,
    ``n_children`` and ``n_leaves`` count its conversations, its children and the childless
    nodes below it, itself included.  ``saved_tokens`` are the words that its subtree holds
    once instead of once a conversation.  The second table has ``conv_id, depth,
    node_conv_id`` for each conversation.  Both are empty if there are no turns.

    Each turn is a map ``x -> a * x + b`` modulo a prime, and a sequence of turns is the
    product of its maps.  Products can be combined and inverted, so the fingerprints of a
    rebuilt conversation follow from those of the base's head and of its own turns, and no
    rebuilt text is ever made.  The same rule joins the parts of a conversation that is
    spread over several tasks.  Since a map can be inverted, sequences with equal products
    and equal last turns also have equal products before it; so it is enough to compare
    the references to the last stored turn within each node.  Should they ever differ, all
    is hashed anew with another seed.
    """
    for seed in count():
        rows = _rebuilt(_products(turns, seed), splices)
        nodes = stored(rows.groupBy(KEY).agg(
            F.min("conv_id").alias("node_conv_id"), F.count("*").alias("n_convs"), F.count(F.when(F.col("depth") == F.col("length"), 1)).alias("n_ends"),
            F.min(F.col("total") - F.col("words")).alias("before"),
            *(f(name).alias(f"{end}_{name}") for name in ("reference", "other_reference") for end, f in (("min", F.min), ("max", F.max)))), "prefixes")
        if nodes.where("min_reference <> max_reference or min_other_reference <> max_other_reference").isEmpty():
            return _counted(rows, nodes)


def _products(turns: DataFrame, seed: int) -> DataFrame:
    """``STATE`` of every turn: the product of its conversation's maps up to it, and a reference to the turn.

    Turns are dealt to tasks by ranges of their order, so a long conversation is shared by
    several.  What its earlier tasks found is known from one row for each task.
    """
    order = ["conv_id", "turn", "role"]
    ordered = (turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
               .repartitionByRange(*order).sortWithinPartitions(*order, "text").select("conv_id", "role", "text"))
    local = stored(ordered.mapInArrow(partial(_running_products, seed=seed), STATE), "turn-products")
    tasks = local.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
        F.max_by(F.struct(F.col("pos") + 1, "a", "b", "total"), F.struct("conv_id", "pos")).alias("state")).orderBy("part").collect()
    carried, state = [], (0, 1, 0, 0)
    for before, task in zip(tasks, tasks[1:]):
        pos, a, b, total = before["state"]
        if before["first"] == before["last"]:  # The task saw nothing else, so what it was given goes on.
            pos, total, (a, b) = pos + state[0], total + state[3], _after(state[1], state[2], a, b)
        state = (pos, a, b, total) if before["last"] == task["first"] else (0, 1, 0, 0)
        if state[0]:
            carried.append((task["part"], task["first"], *state))
    carried = turns.sparkSession.createDataFrame(carried, "part int, conv_id long, c_pos long, c_a long, c_b long, c_total long")
    joined = local.join(F.broadcast(carried), ["part", "conv_id"], "left").fillna(0, ["c_pos", "c_b", "c_total"]).fillna(1, ["c_a"])
    return stored(joined.withColumn("map", _composed("c_a", "c_b", "a", "b")).select(
        "conv_id", (F.col("pos") + F.col("c_pos")).alias("pos"), "map.a", "map.b", "reference", "other_reference", "words",
        (F.col("total") + F.col("c_total")).alias("total")), "turn-products")


def _running_products(parts: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    task, last = TaskContext.get().partitionId(), None
    for part in parts:
        rows = []
        for conv_id, role, text in zip(*(part[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if conv_id != last:
                last, pos, a, b, total = conv_id, 0, 1, 0, 0
            role, text = role.encode(), text.encode()
            digest = hashlib.sha256(b"%d %d " % (seed, len(role)) + role + text).digest()
            own_a, own_b, *references = (int.from_bytes(digest[k:k + 8], "little", signed=k > 8) for k in range(0, 32, 8))
            a, b = _after(a, b, own_a % (PRIME - 1) + 1, own_b % PRIME)
            words = len(text.split())
            total += words
            rows.append((task, conv_id, pos, a, b, *references, words, total))
            pos += 1
        names = [field.split()[0] for field in STATE.split(", ")]
        yield pa.record_batch([pa.array(column, pa.int32() if name == "part" else pa.int64())
                               for name, column in zip(names, zip(*rows) if rows else [[]] * len(names))], names=names)


def _after(a: int, b: int, next_a: int, next_b: int) -> tuple[int, int]:
    """The product of two maps, the first one applied first."""
    return a * next_a % PRIME, (next_a * b + next_b) % PRIME


@F.pandas_udf(MAP)
def _composed(a: pd.Series, b: pd.Series, next_a: pd.Series, next_b: pd.Series) -> pd.DataFrame:
    """The product of two maps for each row."""
    return pd.DataFrame([_after(*maps) for maps in zip(a.tolist(), b.tolist(), next_a.tolist(), next_b.tolist())], columns=["a", "b"], dtype="int64")


@F.pandas_udf(MAP)
def _replacement(old_a: pd.Series, old_b: pd.Series, new_a: pd.Series, new_b: pd.Series) -> pd.DataFrame:
    """The map that, put before a product, replaces the old head in it by the new one."""
    maps = []
    for a, b, *new in zip(old_a.tolist(), old_b.tolist(), new_a.tolist(), new_b.tolist()):
        inverse = pow(a, -1, PRIME)
        maps.append(_after(*new, inverse, -b * inverse % PRIME))
    return pd.DataFrame(maps, columns=["a", "b"], dtype="int64")


def _rebuilt(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """A row for each first part of each rebuilt conversation, the empty one included."""
    splices = splices.select("conv_id", "base_id", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long").alias("head"))
    splices = turns.select("conv_id").distinct().join(splices, "conv_id")
    end = F.struct((F.col("pos") + 1).alias("pos"), "a", "b", "total")
    heads = splices.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("pos < head")
    new = heads.groupBy("conv_id").agg(F.max_by(end, "pos").alias("new"))
    old = splices.join(turns, "conv_id").where("pos = head - 1").select("conv_id", end.alias("old"))
    empty = F.struct(*(F.lit(value).cast("long").alias(name) for name, value in (("pos", 0), ("a", 1), ("b", 0), ("total", 0))))
    spliced = (splices.join(new, "conv_id", "left").join(old, "conv_id", "left")
               .select("conv_id", "head", F.coalesce("new", empty).alias("new"), F.coalesce("old", empty).alias("old"))
               .withColumn("map", _replacement("old.a", "old.b", "new.a", "new.b")))
    tails = (spliced.join(turns, "conv_id").where("pos >= head").withColumn("product", _composed("map.a", "map.b", "a", "b")).select(
        "conv_id", (F.col("pos") + 1 - F.col("old.pos") + F.col("new.pos")).alias("depth"), "product.a", "product.b", "reference", "other_reference", "words",
        (F.col("total") - F.col("old.total") + F.col("new.total")).alias("total")))
    roots = splices.select("conv_id", *(F.lit(value).cast("long").alias(name) for name, value in (
        ("depth", 0), ("a", 1), ("b", 0), ("reference", 0), ("other_reference", 0), ("words", 0), ("total", 0))))
    rows = roots.unionByName(heads.select("conv_id", (F.col("pos") + 1).alias("depth"), *roots.columns[2:])).unionByName(tails)
    rows = stored(rows, "rebuilt-turns")
    return rows.join(rows.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max("total").alias("all_words")), "conv_id")


def _counted(rows: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie from the rows of all conversations and its nodes.

    The nodes named after a conversation are the last ones on its way, from some depth
    ``top`` on, since it stays the smallest once it is.  All others on its way it shares with
    smaller conversations, and the words before ``top`` are those it saves.  So everything
    about a subtree is a sum over the conversations in it, and no level waits for another.
    """
    own = nodes.groupBy(F.col("node_conv_id").alias("conv_id")).agg(
        F.min("depth").alias("top"), F.min("before").alias("shared"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    rows = rows.join(own, "conv_id", "left").withColumn("shared", F.coalesce("shared", "all_words"))
    below = F.col("depth") + 1
    sums = rows.groupBy(KEY).agg(
        F.count(F.when((F.col("top") <= below) & (below <= F.col("length")), 1)).alias("n_children"),
        F.count(F.when(F.col("leaf"), 1)).alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("total") + F.col("words"), F.lit(0))).alias("saved_tokens"))
    places = stored(rows.where("depth = length or depth = top - 1").join(nodes.select(*KEY, "node_conv_id"), KEY).select(
        "conv_id", "depth", "length", "top", "node_conv_id"), "prefix-places")
    parents = places.where("depth = top - 1").select(F.col("conv_id").alias("node_conv_id"), F.col("top").alias("depth"), F.col("node_conv_id").alias("above"))
    trie = nodes.join(sums, KEY).join(parents, ["node_conv_id", "depth"], "left").select(
        F.col("node_conv_id").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("above", "node_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie, places.where("depth = length").select("conv_id", "depth", "node_conv_id")


def digest_ids(ids: DataFrame, group: list[str], column: str) -> DataFrame:
    """SHA-256 of each group's distinct ids, in ascending order and joined by commas, as ``digest``.

    Ids are first joined in blocks of neighbouring ones, in any task; the blocks of a group
    then pass through one hash in their order and are never held together.
    """
    block = F.shiftright(column, 16).alias("_block")
    blocks = ids.groupBy(*group, block).agg(F.array_join(F.sort_array(F.collect_set(column)), ",").alias("_ids"))
    kept = ids.select(*group).schema

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for part in parts:
            done = []
            for *key, text in zip(*(part[name].to_pylist() for name in (*group, "_ids"))):
                if key == last:
                    state.update(b"," + text.encode())
                else:
                    if last is not None:
                        done.append((*last, state.hexdigest()))
                    last, state = key, hashlib.sha256(text.encode())
            yield rows(done)
        if last is not None:
            yield rows([(*last, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [[]] * (len(group) + 1)
        return pa.record_batch([*(pa.array(column, pa.int64()) for column in columns[:-1]), pa.array(columns[-1], pa.string())], names=[*group, "digest"])

    return blocks.repartition(*group).sortWithinPartitions(*group, "_block").mapInArrow(digests, kept.add("digest", "string"))
