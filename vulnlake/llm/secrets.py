"""Secret scanning through nested encodings."""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

PERCENT_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_RUN = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
URL_SAFE = str.maketrans("-_", "+/")
# Four characters stand for three bytes, so an encoded text may begin at any of four places.
ALIGNMENTS = range(4)
# Decoded bytes that are UTF-8 text, in pieces that can hold a secret.
TEXT_RUN = re.compile(
    rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}")
# The first bytes of compressed data, as they are and in base64.
COMPRESSED_BASE64 = re.compile(r"H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")

# Decompressed text is scanned in windows, so that a small text which expands
# without end needs no more memory than this.  Neighbours share an overlap, so that one
# of them holds enough of each secret to match; its place is that of the whole data.
WINDOW_CHARS = 4_000_000
OVERLAP_CHARS = 100_000
# Base64 characters of compressed data that are decoded at a time, a multiple of four.
BLOCK_CHARS = 1_000_000

REDACTED = "[REDACTED]"

Span = tuple[int, int, int]  # start, kind, end: sorts as spans are listed
SPANS = "array<struct<start: int, kind: int, end: int>>"


def plain_spans(text: str) -> list[Span]:
    """Secrets written openly in ``text``, per kind leftmost and without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def all_spans(text: str, plain: list[Span] | None = None) -> list[Span]:
    """Secrets of ``text`` and of every layer encoded in it, as places in ``text``.

    A worklist holds the layers still to scan, each with a function that leads its
    positions back to the text.  Scanning a layer may add the layers under it, until
    none is left; a layer that was seen at the same place is not scanned again.
    ``plain`` may give the spans of the text itself, if they are known.
    """
    found = set(plain_spans(text) if plain is None else plain)
    work = [(text, lambda start, end: (start, end))]
    seen = {(0, len(text), text)}
    while work:
        layer, back = work.pop()
        for inner, inner_back in _layers(layer):
            def to_text(start: int, end: int, back=back, inner_back=inner_back) -> tuple[int, int]:
                return back(*inner_back(start, end))

            key = (*to_text(0, len(inner)), inner)
            if inner and key not in seen:
                seen.add(key)
                found.update((place[0], kind, place[1]) for start, kind, end in plain_spans(inner)
                             for place in [to_text(start, end)])
                work.append((inner, to_text))
    return sorted(found)


def _layers(text: str) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """Texts encoded directly in ``text``, with the way back to its positions."""
    if "%" in text:
        yield from _unescaped(text, PERCENT_RUN, _percent_chars)
    if "\\u" in text:
        yield from _unescaped(text, UNICODE_RUN, _unicode_chars)
    for match in BASE64_TOKEN.finditer(text):
        for inner, place in _base64_texts(match[0]):
            yield inner, lambda start, end, place=(match.start() + place[0], match.start() + place[1]): place


def _unescaped(text: str, runs: re.Pattern, decode: Callable[[str], list[tuple[str, int]]]) -> Iterator:
    """The whole text with its escapes replaced, so that a secret may mix both."""
    parts, inner_at, outer_at, inner, outer = [], [0], [0], 0, 0
    for run in runs.finditer(text):
        chars = decode(run[0])
        parts.append(text[outer:run.start()])
        inner, outer = inner + run.start() - outer, run.start()
        for char, width in chars:
            parts.append(char)
            inner_at.append(inner)
            outer_at.append(outer)
            inner, outer = inner + 1, outer + width
        inner_at.append(inner)
        outer_at.append(outer)
    if not parts:
        return
    parts.append(text[outer:])

    def place(position: int) -> int:
        k = bisect_right(inner_at, position) - 1
        return outer_at[k] + position - inner_at[k]

    def back(start: int, end: int) -> tuple[int, int]:
        # The end is where the next character begins, which covers a whole escape.
        return place(start), place(end)

    yield "".join(parts), back


def _percent_chars(run: str) -> list[tuple[str, int]]:
    """Decoded characters with the width of their escapes; a byte that is no text counts as one."""
    text = bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape")
    return [(_valid(char), 3 * len(char.encode("utf-8", "surrogateescape"))) for char in text]


def _unicode_chars(run: str) -> list[tuple[str, int]]:
    text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass")
    return [(_valid(char), 6 * (1 + (char > "\uffff"))) for char in text]


def _valid(char: str) -> str:
    return "\ufffd" if "\ud800" <= char <= "\udfff" else char


def _base64_bytes(body: str) -> bytes:
    """Bytes of a run without padding; a last character that is too few for a byte is left out."""
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _base64_texts(token: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Texts encoded in a run of base64 characters, with their places in it.

    The run may begin before the encoded text, as in a link or after a name, and other
    bytes may surround the text.
    """
    body = token.rstrip("=").translate(URL_SAFE)

    def place(start: int, end: int) -> tuple[int, int]:
        return start, len(token) if end >= len(body) else end

    for first in ALIGNMENTS:
        data = _base64_bytes(body[first:])
        for run in TEXT_RUN.finditer(data):
            yield run[0].decode("utf-8", "replace"), place(first + run.start() * 4 // 3, first - (-run.end() * 4 // 3))
    for match in COMPRESSED_BASE64.finditer(body):
        for inner in _inflated(_base64_blocks(body[match.start():])):
            yield inner, place(match.start(), len(body))


def _base64_blocks(body: str) -> Iterator[bytes]:
    for begin in range(0, len(body), BLOCK_CHARS):
        yield _base64_bytes(body[begin:begin + BLOCK_CHARS])


def _decompressed(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """What the blocks of a compressed stream hold; a cut-off one yields what came before."""
    stream = zlib.decompressobj(wbits=47)
    try:
        for data in blocks:
            while data and not stream.eof:
                if block := stream.decompress(data, WINDOW_CHARS):
                    yield block
                data = stream.unconsumed_tail
            if stream.eof:
                return
        if block := stream.flush():
            yield block
    except zlib.error:
        return


def _inflated(blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of a compressed stream in windows, through further compressed streams within."""
    inner = _decompressed(blocks)
    first = next(inner, b"")
    inner = chain([first], inner)
    if first.startswith(COMPRESSED) and any(_decompressed([first])):
        yield from _inflated(inner)
        return
    reader, window = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for block in inner:
        window += reader.decode(block)
        if len(window) >= WINDOW_CHARS:
            yield window
            window = window[-OVERLAP_CHARS:]
    if window:
        yield window


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``plain`` and ``spans``: places of open secrets, and of all with the nested ones.

    Places count code points, ends exclusive; kinds are positions in ``KINDS``.  A
    null text counts as empty.  Every row is kept, repeated ones too; columns that had these
    names are replaced.
    """

    @F.pandas_udf(f"struct<plain: {SPANS}, spans: {SPANS}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"start": start, "kind": kind, "end": end} for start, kind, end in spans]

        found = ((text or "", plain_spans(text or "")) for text in texts)
        return pd.DataFrame([(rows(plain), rows(all_spans(text, plain))) for text, plain in found],
                            columns=["plain", "spans"])

    return (docs.withColumn("_secrets", scan("text"))
            .withColumns({"plain": F.col("_secrets.plain"), "spans": F.col("_secrets.spans")}).drop("_secrets"))


def redact_text(text: str) -> str:
    """``text`` with every secret, open or encoded, replaced by a marker."""
    parts, done = [], 0
    for start, _, end in all_spans(text):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], REDACTED]
        done = end
    return "".join([*parts, text[done:]]) if done else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace the secrets in ``text``; all rows and columns stay, null texts too."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text, na_action="ignore")

    return docs.withColumn("text", redacted("text"))
