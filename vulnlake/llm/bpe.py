"""Byte-level BPE encoding and decoding over a trie of the distinct words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it, which Python's own \s goes beyond.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split of byte-level BPE vocabularies of this family.
WORDS = regex.compile(
    rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+""")
# The same text cut only at white space; every such chunk is a run of whole words.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Chunks and pairs of tokens that a worker remembers, and characters that it encodes together.
REMEMBERED_CHUNKS = 400_000
REMEMBERED_PAIRS = 500_000
SLICE_CHARACTERS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class BytePairEncoder:
    """Encodes words through a trie, so that a prefix shared by many is encoded once.

    The encoding of a word's prefix is fixed by its last token: what stands before
    that token is the encoding of a shorter prefix.  A token may follow another if
    merging the bytes of both yields just these two, and exactly one token that
    ends a prefix may follow what stands before it.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        alphabet = byte_alphabet()
        ids = {token: k for token, k in model["model"]["vocab"].items()}
        self.tokens = {k: bytes(map(alphabet.__getitem__, token)) for token, k in ids.items()}
        self.ids = {token: k for k, token in self.tokens.items()}
        self.longest = max(map(len, self.ids))
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.tokens |= {k: content.encode() for content, k in special.items()}
        self.special = special
        # The longest one first, where one special token starts another.
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """Ids of a short byte string by merging pairs in the order of their ranks."""
        ids = [self.ids[data[k:k + 1]] for k in range(len(data))]
        while len(ids) > 1:
            rank, at = min((self.merges.get(pair, (len(self.merges),))[0], k) for k, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self.merges):
                break
            ids[at:at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` stays whole after ``before``, or at a word's start if that is -1."""
        pair = [token] if before < 0 else [before, token]
        allowed = self.follows[before, token] = self.merged(b"".join(self.tokens[k] for k in pair)) == pair
        return allowed

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Ids of each distinct word, by a depth-first walk of their trie.

        Sorted words visit the trie in that order, so the states of the last word up
        to the common prefix are those of the next.  ``last[n]`` is the last token of
        the first ``n`` bytes.
        """
        encoded, last, path = {}, [-1], b""
        token_of, follows, longest = self.ids.get, self.follows.get, self.longest
        for word in sorted(set(words)):
            shared = next((k for k, (a, b) in enumerate(zip(path, word)) if a != b), min(len(path), len(word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = token_of(word[start:end])
                    if token is not None:
                        before = last[start]
                        allowed = follows((before, token))
                        if allowed or allowed is None and self.may_follow(before, token):
                            last.append(token)
                            break
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(last[end])
                end -= len(self.tokens[last[end]])
            encoded[word] = tokens[::-1]
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.split.split(text) if self.split else [text] for text in texts]
        chunks = [[CHUNKS.findall(part) if k % 2 == 0 else part for k, part in enumerate(text)] for text in parts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        if len(self.follows) > REMEMBERED_PAIRS:
            self.follows.clear()
        new = set().union(*(part for text in chunks for part in text[::2])).difference(self.known)
        words = {chunk: [word.encode() for word in WORDS.findall(chunk)] for chunk in new}
        ids = self.encode_words(word for chunk in words.values() for word in chunk)
        for chunk, own in words.items():
            self.known[chunk] = np.array([k for word in own for k in ids[word]], dtype="<u4").tobytes()
        known = self.known.__getitem__
        return [b"".join(b"".join(map(known, part)) if k % 2 == 0 else self.special[part].to_bytes(4, "little")
                         for k, part in enumerate(text)) for text in chunks]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pair_encoder(definition: str) -> BytePairEncoder:
    """The encoder of a vocabulary, kept for the later tasks of a worker."""
    return BytePairEncoder(definition)


def _encoded(encoder: BytePairEncoder, texts: pd.Series) -> list[bytes]:
    """Ids of each text; only the words of some texts are held at once."""
    part = texts.fillna("").str.len().cumsum() // SLICE_CHARACTERS
    return [ids for _, some in texts.groupby(part) for ids in encoder.encode([text or "" for text in some])]


def with_token_ids(docs: DataFrame, tokenizer_path: str, column: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Every row is kept.
    """
    definition = _definition(docs, tokenizer_path)

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pair_encoder(definition.value)
        for batch in texts:
            yield pd.Series(_encoded(encoder, batch), dtype=object)

    return docs.withColumn(column, encoded("text"))


def with_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``round_trip``, a struct of the packed ids of each text and the text decoded from them.

    The same as ``with_token_ids`` and then ``with_decoded_text``, with one encoder a task.
    """
    definition = _definition(docs, tokenizer_path)

    @F.pandas_udf("struct<token_ids: binary, decoded: string>")
    def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = byte_pair_encoder(definition.value)
        for batch in texts:
            ids = _encoded(encoder, batch)
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

    return docs.withColumn("round_trip", round_trip("text"))


def with_decoded_text(tokens: DataFrame, tokenizer_path: str, column: str = "decoded") -> DataFrame:
    """Add the text of the packed ids in ``token_ids``; null ids give null."""
    definition = _definition(tokens, tokenizer_path)

    @F.pandas_udf("string")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pair_encoder(definition.value)
        for batch in ids:
            yield batch.map(encoder.decode, na_action="ignore")

    return tokens.withColumn(column, decoded("token_ids"))


def _definition(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
