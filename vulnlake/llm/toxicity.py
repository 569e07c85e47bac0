"""Toxicity scores from a learned lexicon, matched with misspellings and context."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
# A word, or several parts that digits or symbols join, as where these stand for letters.
SPELLED = re.compile(r"[\d@$]?[^\W\d_]+(?:[\d@$!|*+€]+[^\W\d_]+)*[\d$]?")
# Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 10_000
# Terms of the lexicon, at most, the most telling first.
LEXICON_TERMS = 5_000
# Beginnings of words that can be terms of their own, for stems with many endings.
STEM_LETTERS = (4, 5, 6)
SHORTEST_TERM = 4
# A word or longer beginning with this share of a beginning's uses takes its place.
STEM_SHARE = 0.9
# Shorter words are too close to too many others to be matched misspelled.
SHORTEST_MISSPELLED = 5
MISSPELLED_WEIGHT = 0.8
# Characters around a term that are searched for signs of quotation.
CONTEXT_CHARS = 80
QUOTED_WEIGHT = 0.3
QUOTES = re.compile("[\"“”„«»‹›]")
REPORTING = re.compile(r"\b(?:called|quote[ds]?|said|says|word|wrote|nannte|sagte|wort|zitat|dit|mot|citation|dijo|palabra|cita)\b", re.I)
REMEMBERED_WORDS = 1_000_000


class LexiconTrie:
    """Whole-word terms in a trie, walked together with a Levenshtein automaton."""

    def __init__(self, words: dict[str, float]):
        self.root: dict = {}
        self.edges: dict[tuple[str, bool], set[int]] = {}
        for word, weight in words.items():
            node = self.root
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = weight
            # One edit leaves the first or the last half of a word as it is.
            half = len(word) // 2
            self.edges.setdefault((word[:half], True), set()).add(len(word))
            self.edges.setdefault((word[half:], False), set()).add(len(word))
        self.halves = sorted({len(part) for part, _ in self.edges})

    def misspelled(self, word: str) -> float:
        """Largest weight of a term one edit away, else zero."""
        if len(word) < SHORTEST_MISSPELLED or not any(
                abs(length - len(word)) <= 1
                for n in self.halves for edge in ((word[:n], True), (word[-n:], False)) for length in self.edges.get(edge, ())):
            return 0.0
        best, work = 0.0, [(self.root, tuple(range(len(word) + 1)), 0)]
        while work:
            # The state of the automaton is the edit distance to each beginning of the word.
            node, state, depth = work.pop()
            if "" in node and state[-1] <= 1 and depth >= SHORTEST_MISSPELLED:
                best = max(best, node[""])
            for letter, below in node.items():
                if letter:
                    reached = [state[0] + 1]
                    for k, other in enumerate(word):
                        reached.append(min(reached[k] + 1, state[k + 1] + 1, state[k] + (letter != other)))
                    if min(reached) <= 1:
                        work.append((below, tuple(reached), depth + 1))
        return best


class ToxicityModel:
    """A lexicon of whole words and stems with weights, and the curve that turns strength into a score."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], harmless: frozenset[str] = frozenset(),
                 intercept: float = -3.0, slope: float = 2.0):
        self.words, self.stems, self.harmless = words, stems, harmless
        self.intercept, self.slope = intercept, slope
        self._trie: LexiconTrie | None = None
        self._known: dict[str, tuple[tuple[int, str, float], ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_trie": None, "_known": {}}

    def weight(self, word: str) -> float:
        """Weight of a lower-case word, zero for most."""
        own = max(self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LETTERS))
        if own or word in self.harmless:
            return own
        self._trie = self._trie or LexiconTrie(self.words)
        return MISSPELLED_WEIGHT * self._trie.misspelled(word)

    def _weighed(self, spelled: str) -> tuple[tuple[int, str, float], ...]:
        """Terms in a match of ``SPELLED`` with place and weight: its words, or else the whole."""
        parts = tuple((part.start(), part[0], weight) for part in WORD.finditer(spelled) if (weight := self.weight(part[0])))
        if parts or spelled.isalpha() or not (weight := self.weight(spelled)):
            return parts
        return ((0, spelled, weight),)

    def terms(self, text: str) -> list[tuple[str, float]]:
        """Terms in ``text`` with their weights, lowered where they seem to be quoted."""
        lower = text.lower()
        own = set(SPELLED.findall(lower))
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        for word in own.difference(self._known):
            self._known[word] = self._weighed(word)
        if not any(map(self._known.__getitem__, own)):
            return []
        return [(word, weight * (QUOTED_WEIGHT if _quoted(lower, match.start() + at, match.start() + at + len(word)) else 1))
                for match in SPELLED.finditer(lower) for at, word, weight in self._known[match[0]]]

    def strength(self, text: str) -> float:
        return math.log1p(sum(weight for _, weight in self.terms(text)))

    def score(self, text: str | None) -> float:
        """From 0 to 1; more and stronger terms give a higher one, and a null text counts as empty."""
        return 1 / (1 + math.exp(-self.intercept - self.slope * self.strength(text or "")))


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a term stands between quotation marks that a reporting word or a closing mark goes with."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    marks = len(QUOTES.findall(before.rpartition("\n")[2]))
    return marks % 2 == 1 and bool(QUOTES.search(after.partition("\n")[0])) or bool(
        marks and REPORTING.search(before) and QUOTES.search(after))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and curve from labelled documents (``doc_id, toxic``).

    At most ``TRAINING_ROWS`` labels are used, chosen by a hash of the id, so that the
    model costs the same for any corpus.  Null labels and ids are left out, and so are
    labels that contradict each other.  Without any toxic example no term is learned
    and every text gets the same low score.

    A term must come up in toxic documents more often than chance allows, given how
    many terms are tried.  There it counts once a document, and once for each pair
    of words around it, so that copies do not make all of their words look toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = stored(docs.select("doc_id", "text").where("text is not null")
                    .join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")
    sizes = {bool(row["toxic"]): row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, {})

    counted = (sample.mapInArrow(_term_places, "term string, place long, clean long").groupBy("term", "place")
               .agg(F.sum("clean").alias("clean")).groupBy("term")
               .agg(F.count("place").alias("toxic"), F.sum("clean").alias("clean")))
    base = sizes[True] / (sizes[True] + sizes[False])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = 2 * (F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0))
    counted = stored(counted, "terms")
    least = 2 * math.log(max(2, counted.count())) + 8
    telling = (counted.where((share > max(0.5, base)) & (surprise > least))
               .orderBy(surprise.desc(), "term").limit(LEXICON_TERMS).collect())
    weights = {row["term"]: math.log((row["toxic"] + 1) / (row["clean"] + 1)) for row in telling}
    stems = _stems({row["term"]: row["toxic"] for row in telling})
    model = ToxicityModel({term: weight for term, weight in weights.items() if not term.endswith("*")},
                          {stem: weights[f"{stem}*"] for stem in stems})

    found = sample.mapInPandas(_matcher(model), "toxic boolean, strength double, terms array<string>").collect()
    # Words that only look like a term are no misspellings if clean documents use them.
    model.harmless = frozenset(term for row in found if not row["toxic"] for term in row["terms"]
                               if term not in model.words and not any(term[:n] in model.stems for n in STEM_LETTERS))
    strengths = np.array([0.0 if set(row["terms"]) <= model.harmless else row["strength"] for row in found])
    model.intercept, model.slope = _logistic(strengths, np.array([row["toxic"] for row in found], dtype=float))
    return model


def _term_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For toxic documents, terms with a hash of the words around them where they first
    come up; for clean ones, document counts."""
    clean: Counter[str] = Counter()
    for batch in batches:
        places = []
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            words = WORD.findall(text.lower())
            if toxic:
                first: dict[str, int] = {}
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    for term in _terms_of(word):
                        if term not in first:
                            first[term] = zlib.crc32(f"{before} {after}".encode())
                places += first.items()
            else:
                clean.update({term for word in set(words) for term in _terms_of(word)})
        yield _counts([term for term, _ in places], [place for _, place in places], [0] * len(places))
    yield _counts(list(clean), [None] * len(clean), list(clean.values()))


def _counts(terms: list[str], places: list[int | None], clean: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array(places, pa.int64()), pa.array(clean, pa.int64())], ["term", "place", "clean"])


def _stems(counts: dict[str, int]) -> list[str]:
    """Beginnings that several endings follow, and no longer beginning or word accounts for."""
    stems = []
    for term in (term[:-1] for term in counts if term.endswith("*")):
        longer = max((count for other, count in counts.items() if other.startswith(term) and other != f"{term}*"), default=0)
        if longer < STEM_SHARE * counts[f"{term}*"]:
            stems.append(term)
    return stems


def _terms_of(word: str) -> list[str]:
    if len(word) < SHORTEST_TERM:
        return []
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if n < len(word))]


def _matcher(model: ToxicityModel):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [model.terms(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"] > 0, "terms": [sorted({word for word, _ in own}) for own in terms],
                                "strength": [math.log1p(sum(weight for _, weight in own)) for own in terms]})

    return match


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression, by Newton's method."""
    features, weights = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + 0.1 * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(max(0.0, weights[1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole text; every row is kept."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score).astype("float64")

    return docs.withColumn(column, scores("text"))
