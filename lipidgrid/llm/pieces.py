"""SentencePiece encoding, decoding and token counts.

A text is cut into pre-tokens: runs of spaces with the letters that follow,
and line feeds. Every substring of a pre-token that is a piece of the
vocabulary is an edge of its lattice. A left-to-right fold keeps, for every
prefix, the last piece of that prefix's own encoding. For vocabularies
trained by merging, a path is the encoder's own exactly when merging leaves
each two neighbouring pieces apart, so the fold needs one value per
position, and pre-tokens that begin alike share their first values.

Encoding needs no shuffle: pre-tokens are made distinct within a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from lipidgrid.llm.shared import bound_batches, numbered, slices

SPACE = "▁"
PRE_TOKENS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
NEVER = float("-inf")
#: Words and pairs of pieces that a task remembers between batches. Words are
#: kept in two halves of this size, so those that recur outlive the rare ones.
CACHED_WORDS, CACHED_PAIRS = 200_000, 300_000


class Vocabulary:
    """Pieces, ids and scores of a SentencePiece model file trained by merging."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids))
        self.stops = "".join(c for c in ".,;:!?" if not any(
            a.isalpha() and b == c for p in self.ids for a, b in zip(p, p[1:])))
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in self.ids):
            raise ValueError("pieces that reach over a word's end are not supported")

    def ids_of(self, piece: str) -> list[int]:
        """A piece's id; the ids of its UTF-8 bytes for a letter outside the vocabulary."""
        if piece in self.ids:
            return [self.ids[piece]]
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def raw(self) -> list[bytes]:
        """What each id stands for in a text."""
        values = {i: bytes([b]) for b, i in self.byte_ids.items()}
        return [values.get(i, piece.replace(SPACE, " ").encode()) for i, piece in enumerate(self.pieces)]


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class Lattice:
    """Folds pre-tokens over the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.apart: dict[tuple[str, str], bool] = {}
        self.ids = {piece: [i] for piece, i in vocabulary.ids.items()}
        self.known: dict[str, dict[str, object]] = {"encode": {}, "count": {}}
        self.older: dict[str, dict[str, object]] = {"encode": {}, "count": {}}

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, best-scored and then leftmost pair first."""
        score, parts = self.vocabulary.scores.get, list(text)
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NEVER:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are; remembered in ``apart``."""
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        known = self.apart[left, right] = self._merged(left + right) == [x for x in (left, right) if x]
        return known

    def fold(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with the last piece of every prefix.

        Words are taken in sorted order, which walks their trie: the values
        of a shared prefix are computed once. The list is reused, so read it
        before taking the next word.
        """
        known, longest, apart = self.vocabulary.scores, self.vocabulary.longest, self.apart
        last, before = [""], ""
        for word in sorted(words):
            shared = _common(before, word)
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one piece fits. Often it is the one before with one more letter.
                start = end - 1 - len(last[-1])
                piece = word[start:end]
                if piece in known and apart.get((last[start], piece)):
                    last.append(piece)
                    continue
                for start in range(end - 1, max(-1, end - 1 - longest), -1):
                    piece = word[start:end]
                    if piece in known or end - start == 1:
                        fits = apart.get((last[start], piece))
                        if fits is None:
                            fits = self._stays_apart(last[start], piece)
                        if fits:
                            last.append(piece)
                            break
            before = word
            yield word, last

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each word: the pieces met going back from its end."""
        out, ids = {}, self.ids
        for word, last in self.fold(words):
            end, path = len(word), []
            while end:
                piece = last[end]
                if piece not in ids:
                    ids[piece] = self.vocabulary.ids_of(piece)
                path.append(ids[piece])
                end -= len(piece)
            path.reverse()
            out[word] = list(chain.from_iterable(path))
        return out

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Number of ids of each word, added up along the shared prefixes."""
        out, totals, ids, before = {}, [0], self.vocabulary.ids, ""
        for word, last in self.fold(words):
            shared = _common(before, word)
            del totals[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece = last[end]
                cost = 1 if piece in ids else len(self.vocabulary.ids_of(piece))
                totals.append(totals[end - len(piece)] + cost)
            out[word], before = totals[-1], word
        return out


    def values(self, words: Iterable[str], what: str) -> list:
        """``encode`` or ``count`` of each word, remembered between batches.

        No piece joins a letter with the stops after it, so a word and its
        stops are looked up apart.
        """
        if len(self.known[what]) > CACHED_WORDS:
            self.older[what], self.known[what] = self.known[what], {}
        known, older, stops = self.known[what], self.older[what], self.vocabulary.stops
        cut = [
            (w[:n], w[n:]) if w[-1] in stops and (n := len(w.rstrip(stops))) and w[n - 1].isalpha() else (w, "")
            for w in words
        ]
        new = {part for pair in cut for part in pair if part not in known}
        known.update((part, older[part]) for part in new & older.keys())
        known.update(getattr(self, what)(new - older.keys()))
        return [known[a] + known[b] if b else known[a] for a, b in cut]


def pre_tokens(text: str | None) -> list[str]:
    """Pre-tokens of a text; none for a null or empty one."""
    return PRE_TOKENS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def _distinct(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of every pre-token, the distinct pre-tokens, and the count of each text."""
    found = [pre_tokens(t) for t in texts]
    codes, words = numbered(list(chain.from_iterable(found)))
    return codes, words, np.array([len(f) for f in found], np.int64)


def _encoded(lattice: Lattice, texts: pd.Series) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for part in slices([texts.to_frame("text")]):
        codes, words, counts = _distinct(part["text"])
        ids = lattice.values(words, "encode")
        sizes = np.array([len(i) for i in ids], np.int64)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        lengths, first = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.cumsum(lengths)
        flat = flat[np.arange(lengths.sum()) + np.repeat(first - ends + lengths, lengths)]
        per_text = np.concatenate([[0], ends])[np.cumsum(counts)]
        yield from np.split(flat, per_text[:-1]) if len(part) > 1 else [flat]


def _counted(vocabulary, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lattice = Lattice(vocabulary.value)
    for part in slices(frames):
        codes, words, counts = _distinct(part["text"])
        sizes = np.array(lattice.values(words, "count"), np.int64)
        totals = np.bincount(np.repeat(np.arange(len(part)), counts), sizes[codes], len(part))
        yield part.drop(columns="text").assign(n_tokens=totals.astype(np.int64))


def encode(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text.

    Null and empty texts have no ids. All rows and columns are kept; a
    column named ``ids`` is replaced.
    """
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = Lattice(vocabulary.value)
        for texts in parts:
            yield pd.Series(list(_encoded(lattice, texts)), dtype=object)

    return docs.drop("ids").withColumn("ids", ids("text"))


def token_counts(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens) of every row: the number of ids that ``encode`` gives its text."""
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))
    return docs.select("doc_id", "text").mapInPandas(partial(_counted, vocabulary), "doc_id long, n_tokens long")


def _joined(raw: list[bytes], ids: np.ndarray | None) -> str | None:
    if ids is None:
        return None
    return b"".join(map(raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def decode(spark: SparkSession, encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` rebuilt from ``ids``; null ids give a null text.

    Inverts ``encode`` exactly, but for U+2581, which the vocabulary reads as a space.
    """
    sent = spark.sparkContext.broadcast(Vocabulary(model_file).raw())

    @F.pandas_udf(StringType())
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([_joined(sent.value, i) for i in ids], dtype=object)

    return encoded.withColumn("text", text("ids"))
