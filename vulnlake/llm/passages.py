"""Removal of word passages that an earlier document has too."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnlake.llm.storage import stored

# Text that is read, hashed and compared together; a longer document is a batch of its own.
BATCH_BYTES = 8 << 20
# The sketch has two rows of counters, cut into blocks of this many.  There is about one
# counter in each row for every byte of text, some six for every window.
BLOCK_COUNTERS = 1 << 24
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def drop_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word in a window of words that also starts in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space.  ``text`` becomes the remaining words,
    joined by single spaces; ``n_words`` and ``n_removed`` are added, or replaced where
    the input has them.  All rows and other columns stay.  A null text stays null and has
    no words, a text shorter than a window loses nothing.  Rows with equal ids do not
    shorten each other; rows without an id neither lose words nor take any.

    Batches of documents first report which counters of a count-min sketch their windows
    raise.  The merged counters are never too low, so a window whose counters show less than
    two is in one batch only, where it is compared at once.  All others are grouped by
    96-bit keys of their words.  The sketch is merged block by block, and each batch is told
    only of its own counters, so no task holds more than a block however large the corpus is.
    Of equal windows in a batch only those of the first document are grouped further, since
    the others have an earlier one beside them; a passage thus costs one document's windows a
    batch, however often it is copied.
    """
    batches = stored(docs.mapInArrow(_pack_documents, "batch long, size long, documents binary"), "document-batches", "none")
    blocks = (batches.agg(F.sum("size")).first()[0] or 0) // BLOCK_COUNTERS + 1
    batches = batches.select("batch", "documents")

    sketches = batches.mapInArrow(partial(_sketch, size=window_words, blocks=blocks), "row int, block long, batch long, counters binary")
    shared = sketches.groupBy("row", "block").applyInPandas(_merge, "row int, block long, batch long, counters binary")
    shared = shared.groupBy("batch").agg(F.collect_list(F.struct("row", "block", "counters")).alias("shared"))

    # Both joins with the texts are of one kind, so the texts move once for both.
    windows = batches.join(shared, "batch", "left").mapInArrow(
        partial(_repeated_windows, size=window_words, blocks=blocks), "block long, batch long, windows binary")
    places = (windows.groupBy("block").applyInPandas(_later_places, "batch long, places binary")
              .groupBy("batch").agg(F.collect_list("places").alias("places")))

    added = ("n_words", "n_removed")
    schema = T.StructType([field for field in docs.schema if field.name not in added]
                          + [T.StructField(name, T.LongType()) for name in added])
    return batches.join(places, "batch", "left").mapInArrow(partial(_cut, size=window_words), schema)


def _pack_documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a task in batches of about ``BATCH_BYTES``, each one compressed value."""
    batch = TaskContext.get().partitionId() << 32
    for part in parts:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), part.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                size = int(sizes[end - 1] - (sizes[start - 1] if start else 0))
                yield pa.record_batch({"batch": pa.array([batch], pa.int64()), "size": pa.array([size], pa.int64()),
                                       "documents": pa.array([_packed_rows(part.slice(start, end - start))], pa.binary())})
                batch += 1


def _packed_rows(rows: pa.RecordBatch) -> bytes:
    """All columns of some rows as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpack(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _words(rows: pa.RecordBatch) -> list[list[bytes]]:
    return [(text or b"").split() for text in rows["text"].cast(pa.binary()).to_pylist()]


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the differences between keys over all their bits."""
    for factor in BASES:
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(32))


def window_keys(words: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Place, document and two 64-bit keys of each window that lies in one document.

    Places count the words of all documents.  A key is the sum of the words' hashes, each
    times a power of the base, which running sums give for all windows at once.
    """
    counts = np.fromiter(map(len, words), np.int64, len(words))
    total = int(counts.sum())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    owners = np.repeat(np.arange(len(words)), counts)
    places = np.flatnonzero(owners[:total - size + 1] == owners[size - 1:]) if total >= size else np.empty(0, np.int64)
    keys = []
    for base in BASES:
        powers = np.cumprod(np.full(total, base, np.uint64))
        inverse = np.cumprod(np.full(total, pow(base, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        keys.append(_mixed((sums[places + size] - sums[places]) * inverse[places]))
        hashes = _mixed(hashes)
    return places, owners[places], keys


def _counters(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The counter of each key: the upper bits choose the block, the lower ones the place in it."""
    block = (keys >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)
    return block * np.uint64(BLOCK_COUNTERS) + keys % np.uint64(BLOCK_COUNTERS)


def _pack(counters: np.ndarray) -> bytes:
    """Ascending places in a block, as compressed distances with equal bytes of all side by side."""
    steps = np.diff(counters, prepend=counters.dtype.type(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(counters).to_bytes(4, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def _unpack_counters(packed: bytes) -> np.ndarray:
    steps = pa.decompress(packed[4:], 4 * int.from_bytes(packed[:4], "little"), "zstd", asbytes=True)
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _sketch(parts: Iterator[pa.RecordBatch], size: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """The counters that each batch raises, however often it does."""
    for part in parts:
        for batch, documents in zip(part["batch"], part["documents"]):
            for row, keys in enumerate(window_keys(_words(_unpack(documents)), size)[2]):
                counters = np.unique(_counters(keys, blocks))
                block = counters // np.uint64(BLOCK_COUNTERS)
                cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)] if len(block) else [0]
                within = counters % np.uint64(BLOCK_COUNTERS)
                yield pa.record_batch({
                    "row": pa.array([row] * (len(cuts) - 1), pa.int32()), "block": pa.array(block[cuts[:-1]].astype(np.int64)),
                    "batch": pa.array([batch.as_py()] * (len(cuts) - 1), pa.int64()),
                    "counters": pa.array([_pack(within[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _merge(sketches: pd.DataFrame) -> pd.DataFrame:
    """Add up one block of all sketches and tell each batch which of its counters reach two."""
    counts = np.zeros(BLOCK_COUNTERS, np.uint8)
    for packed in sketches["counters"]:
        counters = _unpack_counters(packed)
        counts[counters] = np.minimum(counts[counters] + 1, 2)

    def reached(packed: bytes) -> bytes:
        counters = _unpack_counters(packed)
        return _pack(counters[counts[counters] == 2])

    return sketches.assign(counters=sketches["counters"].map(reached))[["row", "block", "batch", "counters"]]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _equal_neighbours(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first equals the one before it."""
    return np.logical_and.reduce([column[1:] == column[:-1] for column in columns])


def _equal_neighbours(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first equals the one before it."""
    return np.logical_and.reduce([column[1:] == column[:-1] for column in columns])


def _repeated_windows(parts: Iterator[pa.RecordBatch], size: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """The windows of each batch that the sketch shows in several, as far as they are in their first document there.

    They are dealt to blocks by their keys.  One more row, in a block of its own, has the
    places of all windows that surely repeat one of an earlier document of the batch.
    """
    for part in parts:
        for batch, documents, shared in zip(part["batch"].to_pylist(), part["documents"], part["shared"].to_pylist()):
            rows = _unpack(documents)
            places, owners, keys = window_keys(_words(rows), size)
            named = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)[owners]
            ids = pc.fill_null(rows["doc_id"].cast(pa.int64()), 0).to_numpy()[owners]
            common = named.copy()
            for row, row_keys in enumerate(keys):
                known = [_unpack_counters(own["counters"]).astype(np.uint64) + np.uint64(own["block"] * BLOCK_COUNTERS)
                         for own in sorted((own for own in shared or [] if own["row"] == row), key=lambda own: own["block"])]
                common &= _among(_counters(row_keys, blocks), np.concatenate([np.empty(0, np.uint64), *known]))
            # Windows that are neither common nor twice in the batch are unique.
            order = np.argsort(keys[0])
            twice = np.concatenate([[False], _equal_neighbours(keys[0][order]), [False]])
            wanted = common.copy()
            wanted[order[twice[1:] | twice[:-1]]] = True
            wanted &= named
            if not wanted.any():
                continue
            places, ids, common, keys = places[wanted].astype("<i4"), ids[wanted], common[wanted], [own[wanted] for own in keys]
            order = np.lexsort((ids, keys[1], keys[0]))
            places, ids, common, keys = places[order], ids[order], common[order], [own[order] for own in keys]
            new = np.concatenate([[True], ~_equal_neighbours(*keys)])
            first = ids == ids[new][np.cumsum(new) - 1]
            sent = pa.record_batch([column[first & common] for column in (keys[0], keys[1].astype(np.uint32), ids, places)], names=["key", "other_key", "doc_id", "place"])
            block = (keys[0][first & common] >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)] if len(block) else [0]
            own_block = -1 - batch
            yield pa.record_batch({
                "block": pa.array([*block[cuts[:-1]].tolist(), own_block], pa.int64()), "batch": pa.array([batch] * len(cuts), pa.int64()),
                "windows": pa.array([*(_packed_rows(sent.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])), places[~first].tobytes()], pa.binary())})


def _later_places(windows: pd.DataFrame) -> pd.DataFrame:
    """The places in each batch of windows that a document with a smaller id has too."""
    if windows["block"].iloc[0] < 0:
        return windows[["batch", "windows"]].rename(columns={"windows": "places"})
    parts = [pa.ipc.open_stream(packed).read_next_batch() for packed in windows["windows"]]
    key, other_key, ids, places = (np.concatenate([part[name].to_numpy() for part in parts]) for name in parts[0].schema.names)
    batches = np.repeat(np.arange(len(parts)), [part.num_rows for part in parts])
    order = np.lexsort((ids, other_key, key))
    new = np.concatenate([[True], ~_equal_neighbours(key[order], other_key[order])])
    later = order[ids[order] > ids[order][new][np.cumsum(new) - 1]]
    later = later[np.lexsort((places[later], batches[later]))]
    cuts = np.searchsorted(batches[later], np.arange(len(parts) + 1))
    return pd.DataFrame({"batch": windows["batch"], "places": [places[later[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _cut(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The documents of each batch without the words of the windows at the given places."""
    for part in parts:
        for documents, places in zip(part["documents"], part["places"].to_pylist()):
            rows = _unpack(documents)
            words = _words(rows)
            starts = np.frombuffer(b"".join(places or []), "<i4")
            total = sum(map(len, words))
            # Each window opens at its first word and closes behind its last one.
            depth = np.bincount(starts, minlength=total + 1) - np.bincount(starts + size, minlength=total + 1)
            kept = np.cumsum(depth)[:total] == 0
            texts, removed, at = [], [], 0
            for own in words:
                keep = kept[at:at + len(own)]
                texts.append(b" ".join(own if keep.all() else [word for word, stays in zip(own, keep.tolist()) if stays]))
                removed.append(len(own) - int(keep.sum()))
                at += len(own)
            text = pc.if_else(rows["text"].is_valid(), pa.array(texts, pa.binary()).cast(pa.string()), pa.scalar(None, pa.string()))
            columns = dict(zip(rows.schema.names, rows.columns)) | {"text": text}
            for name, values in (("n_words", list(map(len, words))), ("n_removed", removed)):
                columns.pop(name, None)
                columns[name] = pa.array(values, pa.int64())
            yield pa.record_batch(columns)
