"""Quality scores from how well good and bad text compress a document.

Two Zstandard dictionaries are built, one from good and one from bad
labelled text. A document is compressed with each; the difference of the
two sizes over their sum, and the size itself against the text's, go
through a logistic curve fitted on labelled documents that neither
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from lipidgrid.llm.linear import LogisticModel
from lipidgrid.llm.shared import bound_batches, labelled_sample

#: Bytes of text in a dictionary; texts are compressed in pieces so that it serves all of them.
DICTIONARY_BYTES, DICTIONARY_PIECE, PIECE_BYTES = 110_000, 256, 2_048
#: Bound of the labelled texts that are gathered to fit the model.
SAMPLE_PER_LABEL, SAMPLE_BYTES = 2_500, 16_384


@dataclass
class CompressionModel:
    """Both dictionaries and the curve that turns sizes into a score; ``share`` is the score without a curve."""

    good: bytes
    bad: bytes
    curve: LogisticModel | None = None
    share: float = 0.5

    def measures(self, texts: Iterable[str | None]) -> np.ndarray:
        """Size difference and compressed share of each text."""
        coders = [
            ZstdCompressor(level=3, dict_data=ZstdCompressionDict(d, dict_type=DICT_TYPE_RAWCONTENT))
            for d in (self.good, self.bad)
        ]
        out = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            parts = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)] or [b""]
            good, bad = (sum(len(c.compress(p)) for p in parts) for c in coders)
            out.append(((bad - good) / (bad + good), (good + bad) / (2 * len(raw) + 64)))
        return np.array(out).reshape(-1, 2)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        if self.curve is None:
            return np.full(len(list(texts)), self.share)
        return self.curve.probabilities(_curve_input(self.measures(texts)))


def _curve_input(measures: np.ndarray) -> np.ndarray:
    difference, share = measures.T
    return np.column_stack([10 * difference, 2 * share, 10 * difference * share, (2 * share) ** 2])


def _dictionary(texts: Iterable[str]) -> bytes:
    """Pieces of ``DICTIONARY_PIECE`` bytes from anywhere in the texts, evenly spaced over all of them."""
    joined = b"\n".join(t.encode("utf-8", "replace") for t in texts)
    n = DICTIONARY_BYTES // DICTIONARY_PIECE
    if len(joined) <= DICTIONARY_BYTES:
        return joined or b"\n" * 8
    return b"\n".join(joined[i * len(joined) // n:][:DICTIONARY_PIECE] for i in range(n))


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on documents (doc_id, text) and their labels (doc_id, quality: 1 good, 0 bad).

    Uses a bounded sample (see ``labelled_sample``). Half of it fills the
    dictionaries and half fits the curve. Without documents of both labels
    every text scores the share of good ones, or a half if there are none.
    """
    sample, real = labelled_sample(docs, labels, "quality", SAMPLE_PER_LABEL, SAMPLE_BYTES)
    if set(sample["quality"]) != {0, 1}:
        return CompressionModel(b"", b"", share=float(sample["quality"].mean()) if len(sample) else 0.5)
    rank = sample.groupby("quality").cumcount()
    seen, fresh = sample[rank % 2 == 0], sample[rank % 2 == 1]
    model = CompressionModel(*(_dictionary(seen["text"][seen["quality"] == q]) for q in (1, 0)))
    fresh = fresh if set(fresh["quality"]) == {0, 1} else seen
    # The sample takes as many of each label as it can; weights give back their real shares.
    weights = fresh["quality"].map(real) / fresh["quality"].map(fresh["quality"].value_counts())
    model.curve = LogisticModel.fit(_curve_input(model.measures(fresh["text"])), fresh["quality"], weights)
    return model


def with_quality(spark: SparkSession, docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``score``, the chance that each whole text is good.

    Null texts score as empty ones. All rows and columns are kept; a column
    named ``score`` is replaced.
    """
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(texts) if len(texts) else [], dtype=float)

    return docs.withColumn("score", score("text"))
