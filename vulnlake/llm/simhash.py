"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components
from vulnlake.llm.storage import stored

HASH_SEED = 42
# A 64-bit fingerprint is indexed by its two halves.
SEGMENT_BITS = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero without words.

    Words are separated by ASCII white space and only A-Z is lower-cased.  A text
    with fewer words than a shingle has its whole word sequence as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(ends)) - 1:]
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, column: str = "simhash") -> DataFrame:
    """Add each document's fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.withColumn(column, fingerprints("text"))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct values of ``simhash`` that differ in at most ``max_bits`` bits.

    Of two fingerprints that close, one half differs in at most ``max_bits // 2``
    bits.  So each half looks up the table of halves under every value of that
    small Hamming ball, and the matches are verified on all 64 bits.  For a ball
    of radius one only values with one more bit set are tried: the other end of
    the pair finds the rest.  The 32-bit keys keep chance matches rare.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    prints = prints.select("simhash").distinct()
    halves = prints.select("simhash", F.posexplode(F.array(
        F.col("simhash").bitwiseAND(0xFFFFFFFF),
        F.shiftrightunsigned("simhash", SEGMENT_BITS))).alias("segment", "value"))
    ball = F.array("value")
    if max_bits >= 2:
        bits = F.array(*(F.lit(1 << bit) for bit in range(SEGMENT_BITS)))
        ball = F.concat(ball, F.transform(
            F.filter(bits, lambda bit: F.col("value").bitwiseAND(bit) == 0), lambda bit: F.col("value").bitwiseOR(bit)))
    probes = halves.select(F.col("simhash").alias("a"), "segment", F.col("value").alias("own"), F.explode(ball).alias("value"))
    table = halves.select(F.col("simhash").alias("b"), "segment", "value")
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (
        (F.col("own") != table["value"]) | (F.col("a") < F.col("b")))
    return (probes.join(table, (probes["segment"] == table["segment"]) & (probes["value"] == table["value"]) & near)
            .select("a", "b"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, simhash, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among all documents that can be
    reached over links of at most ``max_bits`` differing bits, the document
    itself included.  Copies share a fingerprint and are handled as one node.
    Null and empty texts have fingerprint zero and link like any other.  Repeated
    rows stay repeated; null ids are passed over unless a group has no other.
    """
    rows = stored(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    groups = connected_components(close_pairs(rows, max_bits))
    owners = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    members = owners.join(groups, owners["simhash"] == groups["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = members.join(smallest, "component").select("simhash", "component_id")
    return rows.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``.

    Rows that repeat that id are reduced to one as well, and so are rows without
    an id that form a group of their own.
    """
    keep = simhash_groups(docs, shingle_words, max_bits).where("doc_id <=> component_id").select("doc_id").distinct()
    kept = docs.join(keep, docs["doc_id"].eqNullSafe(keep["doc_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id"])
