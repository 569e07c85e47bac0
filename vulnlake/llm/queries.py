"""The operators of this package over the corpus tables, one job each.

Every job takes a session and the folder that holds the tables, and derives the
stated result columns from what its operator returns.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import bpe, centroids, conversations, html, packing, passages, secrets, simhash, topk, toxicity, vectors, warc
from vulnlake.llm.storage import stored
from vulnlake.session import scratch_path

# Documents from this score on count as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and describe the records read back from them."""
    path = scratch_path(spark, "archive")
    warc.write_pages(_table(spark, sf_dir, "pages"), path)
    return warc.page_records(warc.read_records(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets per document: counts and digest of the open ones, places of all."""

    def listed(spans: str) -> Column:
        kinds = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    found = secrets.with_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(secrets.KINDS)),
        F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    docs = bpe.with_round_trip(_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "round_trip.*").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequence and offset of every document piece."""
    return packing.pack(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def group_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of each vector."""
    return vectors.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = html.with_main_text(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """Documents whose labels are kept back to measure the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the held-out labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.with_toxicity(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def search_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    finite = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = _table(spark, sf_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("components"))
    return topk.top_k(whole, whole.where("vec_id % 100 = 0"), 10)


def build_prefix_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prefixes that conversations share once each group of twenty starts like its first one, and what sharing them saves."""
    turns = _table(spark, sf_dir, "conversations")
    splices = turns.select("conv_id").distinct().select(
        "conv_id", F.expr("conv_id - conv_id % 20").alias("base_id"), (F.crc32(F.col("conv_id").cast("string")) % 4).alias("head"))
    trie, ends = conversations.prefix_trie(turns, splices)
    digests = conversations.digest_ids(ends, ["node_conv_id", "depth"], "conv_id").withColumnRenamed("node_conv_id", "conv_id")
    return trie.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def drop_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, how many of them lie in passages of earlier ones, and a digest of the others."""
    kept = passages.drop_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def cluster_vectors(spark: SparkSession, sf_dir: str, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """Cluster and squared distance of each vector; the first centroids are the vectors with the smallest hashed ids."""
    vectors = centroids.integer_vectors(_table(spark, sf_dir, "embeddings"), 64, 1024)
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).toPandas()
    found, final = centroids.cluster(vectors, centroids.unpacked(first["vector"]).tolist() if len(first) else [], rounds)
    found = stored(found, "clusters")
    # One row for each cluster; sums of distances too large for a long are null, like these distances.
    sums = {row["cluster"]: int(row["total"]) if row["whole"] else None for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38, 0)")).alias("total"), (F.count("distance") == F.count("*")).alias("whole")).collect()}
    inertia = None if None in sums.values() else sum(sums.values())
    known = [(k, *(x if x is not None and x < 1 << 63 else None for x in (own, inertia)),
              hashlib.sha256(",".join(map(str, final[k])).encode()).hexdigest()) for k, own in sums.items()]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
