"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vulnlake.llm.storage import stored

CAPACITY = 2048
SEPARATOR_ID = 0
# Pieces of one length are ranked in so many rows a task at most, about.
RANK_ROWS = 200_000
# White-space separated words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000

# Outside these characters, normalisation may change a word with its neighbours.
PLAIN_CHARS = "\t\n\r\x20-\x7e\xa0-ɏ"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words over white space.

    Such a text is the sequence of its words, whatever their case, and most words
    repeat, so each is encoded once.  Texts with characters for which that may not hold, or with a
    special token, go through the tokenizer whole.
    """

    def __init__(self, definition: str):
        # Spark already runs a task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = "|".join(regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = regex.compile(f"[^{PLAIN_CHARS}]" + (f"|{special}" if special else ""))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.whole.search(text):
            return self._ids([text])[0]
        words = text.lower().split()
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if new := list(set(words).difference(known)):
            known.update(zip(new, self._ids(new)))
        return b"".join(map(known.__getitem__, words))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(encoding.ids)}I", *encoding.ids) for encoding in encodings]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept for the later tasks of a worker."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document cut to the capacity.

    A document is its ids and one separator.  A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = word_tokenizer(definition.value)
        end = SEPARATOR_ID.to_bytes(4, "little")
        for batch in texts:
            rows = []
            for text in batch:
                ids = tokenizer.encode(text or "") + end
                rows.append([{"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                             for k in range(-(-len(ids) // (4 * capacity)))
                             for part in [ids[4 * capacity * k:4 * capacity * (k + 1)]]])
            yield pd.Series(rows)

    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, list[tuple[int, int, int, int]]]:
    """Slots for ``counts[length]`` pieces, as few sequences as best fit finds.

    Every new sequence starts with the longest piece left and then takes, again and
    again, the longest that still fits.  The same filling is repeated while the
    counts last, so the work depends on the number of lengths, not of pieces.

    Returns per length the slots ``(first_rank, first_sequence, per_sequence,
    offset)``, by rank: pieces from that rank on fill consecutive sequences,
    ``per_sequence`` side by side in each.
    """
    left = {length: count for length, count in counts.items() if count}
    lengths = sorted(left)
    taken = dict.fromkeys(left, 0)
    slots: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in left}
    sequence = 0
    while lengths:
        filling, used = [], 0
        at = len(lengths)
        while at := bisect_right(lengths, capacity - used, 0, at):
            at -= 1
            length = lengths[at]
            per_sequence = min(left[length], (capacity - used) // length)
            filling.append((length, per_sequence, used))
            used += per_sequence * length
        repeats = min(left[length] // per_sequence for length, per_sequence, _ in filling)
        for length, per_sequence, offset in filling:
            slots[length].append((taken[length], sequence, per_sequence, offset))
            taken[length] += repeats * per_sequence
            left[length] -= repeats * per_sequence
            if not left[length]:
                lengths.remove(length)
        sequence += repeats
    return slots


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document: adds ``sequence_id`` and ``offset`` to its piece.

    Only the count of each length (at most ``capacity`` of them) reaches the driver,
    and only the plan made from it is sent to the tasks.  A piece finds its slot by
    its rank among the pieces of its length.  Ranks are counted in hashed groups,
    each starting where the one before it ends, so a length that most pieces share
    is ranked by many tasks.  Rows without text or id are packed like others.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    groups = max(counts.values(), default=0) // RANK_ROWS + 1
    plan = {length: np.array(slots, dtype=np.int64).T for length, slots in plan_sequences(counts, capacity).items()}

    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "part"])

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        places = np.empty((len(lengths), 2), dtype=np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            first, sequence, per_sequence, offset = plan[length]
            rank = ranks.to_numpy()[rows]
            k = np.searchsorted(first, rank, side="right") - 1
            places[rows, 0] = sequence[k] + (rank - first[k]) // per_sequence[k]
            places[rows, 1] = offset[k] + (rank - first[k]) % per_sequence[k] * length
        return pd.DataFrame(places, columns=["sequence_id", "offset"])

    return (ranked.withColumn("slot", slot("length", F.col("first") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset"))
