"""A quality model from preference pairs (Bradley-Terry).

A document's worth is a weighted sum of its text features.  The chance that one document is
preferred to another is the logistic function of the difference of their worths, so
the weights come from logistic loss on feature differences of labelled pairs.  The
threshold is a quantile of the training worths: as large a share lies below it as the labels
call bad.  Scores are scaled so that the threshold always is :data:`THRESHOLD`.

Features of all documents are computed in Spark and written once.  Every labelled document takes part in
the pairs and in the threshold; only sums over the pairs come to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ledgerloom.llm.frames import packed, text_or_empty, unpacked, written
from ledgerloom.operators.sequence import number_rows
from ledgerloom.sources.tables import read_table

#: Documents that score this or more are predicted to be good.
THRESHOLD = 0.3

#: With few labelled documents, each is compared with several others, until there are so many pairs.
PAIRS = 100_000

FEATURES = ("capitals", "digits", "sentence_signs", "other_signs", "bars", "exclamations", "non_ascii", "spaces", "line_breaks",
            "word_length", "distinct_words", "repeated_neighbours", "top_word", "log_words", "short", "sentences")


def text_features(text: str) -> list[float]:
    """The features of a whole text: shares of its bytes and words, none of them NaN."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(FEATURES)
    n, words = len(data), data.split()
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda signs: float(bytes_[list(signs)].sum()) / n
    n_words = max(len(words), 1)
    counts = Counter(words)
    top = max(counts.values(), default=0)
    # Accented Latin capitals end in bytes 128 to 158, small letters in higher ones.
    return [share([*range(65, 91), *range(128, 159)]), share(b"0123456789"), share(b".,;:'\""), share(b"#*$%&<>@=+/\\[]{}~^_`"), share(b"|"), share(b"!?"),
            float(bytes_[128:].sum()) / n, share(b" \t"), float(bytes_[10]) / n_words, min(n / n_words, 30.0) / 10,
            len(counts) / n_words, sum(map(eq, words, words[1:])) / n_words, top / n_words,
            float(np.log1p(len(words))) / 10, 1.0 / (1.0 + n_words / 20), float(bytes_[46]) / n_words]


def with_features(df: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``features``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [x for x in batch.schema.names if x != "text"]
            features = pa.array([text_features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), features], [*names, "features"])

    rest = df.drop("text")
    return df.mapInArrow(compute, StructType([*rest.schema.fields]).add("features", ArrayType(DoubleType())))


def expanded(x: np.ndarray) -> np.ndarray:
    """Features with their square roots, so that small shares of odd signs weigh enough."""
    return np.hstack([x, np.sqrt(np.abs(x))])


def summed(rows: DataFrame, totals: Callable[..., np.ndarray]) -> np.ndarray:
    """The sum of ``totals`` over all rows; it gets each column of features as a matrix."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(totals(*(np.array(c.to_pylist(), float).reshape(-1, len(FEATURES)) for c in batch.columns)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    return np.array([r[1] for r in sorted(rows.mapInArrow(compute, "at int, value double").groupBy("at").agg(F.sum("value")).collect())])


def preference_pairs(train: DataFrame, n_good: int, n_bad: int, pairs: int = PAIRS) -> DataFrame:
    """Features of a ``good`` and a ``bad`` document in each row.  Every row of ``train`` (``id``, ``features``, ``label``) is in a pair."""
    rows = number_rows(train.select("id", "features", "label"), ["label", F.xxhash64("id"), "id"], "place", 0)
    good = rows.where("label = 1").select((F.col("place") - n_bad).alias("place"), F.col("features").alias("good"))
    bad = rows.where("label = 0").select("place", F.col("features").alias("bad"))
    many, few, n_many, n_few = (good, bad, n_good, n_bad) if n_good > n_bad else (bad, good, n_bad, n_good)
    turns = min(-(-pairs // n_many), n_few)
    many = many.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).withColumn("place", (F.col("place") + F.col("turn")) % n_few)
    return many.join(few, "place").select("good", "bad")


def fit_preferences(train: DataFrame, penalty: float = 1e-3) -> dict:
    """Weights that make good documents worth more than bad ones, and the scale of the scores.

    Without documents of both kinds there is nothing to prefer: all documents then score 0.5."""
    width = 2 * len(FEATURES)
    counts = dict(train.groupBy(F.col("label").cast("int")).count().collect())
    n_good, n_bad = counts.get(1, 0), counts.get(0, 0)
    if not n_good or not n_bad:
        return {"mean": np.zeros(width), "weights": np.zeros(width), "cut": 0.0, "slope": 0.0, "at_cut": 0.0}
    n = n_good + n_bad
    mean = summed(train.select("features"), lambda x: expanded(x).sum(0)) / n
    spread = np.sqrt(summed(train.select("features"), lambda x: ((expanded(x) - mean) ** 2).sum(0)) / n) + 1e-6
    pairs = written(preference_pairs(train, n_good, n_bad), "preference-pairs")
    w = np.zeros(width)

    def slope_and_bend(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        d = (expanded(good) - expanded(bad)) / spread
        p = 1 / (1 + np.exp(np.clip(d @ w, -30, 30)))
        return np.concatenate([[len(d)], d.T @ p, ((d * (p * (1 - p))[:, None]).T @ d).ravel()])

    for _ in range(30):  # Newton steps on the mean logistic loss
        total = summed(pairs, slope_and_bend)
        slope = penalty * w - total[1 : width + 1] / total[0]
        bend = total[width + 1 :].reshape(width, width) / total[0] + penalty * np.eye(width)
        step = np.linalg.solve(bend, slope)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    # Sums can differ in their last digits from run to run.
    weights = np.round(w, 9) / spread

    @F.pandas_udf("double")
    def worth(features: pd.Series) -> pd.Series:
        return pd.Series(((expanded(np.array(features.tolist(), float).reshape(-1, len(FEATURES))) - mean) * weights).sum(1))

    worths = number_rows(train.select(worth("features").alias("worth")), ["worth"])
    # Quantile of the bad share, in the middle of the gap that lies there.
    cut = sum(r.worth for r in worths.where(F.col("seq").isin(n_bad, n_bad + 1)).collect()) / 2
    scale = worths.agg(F.stddev_pop("worth")).first()[0] or 1.0
    return {"mean": mean, "weights": weights, "cut": cut, "slope": 3.0 / scale, "at_cut": float(np.log(THRESHOLD / (1 - THRESHOLD)))}


def scored(features: np.ndarray, model: dict) -> np.ndarray:
    """Scores from 0 to 1; :data:`THRESHOLD` is the model's cut."""
    # Summed row by row: a matrix product can round equal rows differently.
    worth = ((expanded(features) - model["mean"]) * model["weights"]).sum(1) - model["cut"]
    return 1 / (1 + np.exp(-np.clip(model["slope"] * worth + model["at_cut"], -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``.

    ``labels`` gives 1 (good) or 0 by id.  A fifth of the ids, those whose checksum divides
    by 5, is held out: the model never learns from it.  ``keep`` names the input columns to
    return, by default all.

    - A NULL text counts as empty and is scored like any other.
    - NULL labels and labels of unknown ids are ignored.  An id with several labels
      counts once for each.  Rows without an id are not held out and never trained on.
    - Equal texts get equal scores.  An empty table gives an empty result.
    - Input columns keep their names and values; one that is called like an
      added column gives way to it."""
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    df = packed(docs, keep, id=id_col, held_out=held_out, text=text_or_empty(text_col))
    df = written(with_features(df), "quality-features")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    model = fit_preferences(df.where("not held_out").select("id", "features").join(known, "id"))

    @F.pandas_udf("double")
    def score(features):
        x = np.array(features.tolist(), float).reshape(-1, len(FEATURES))
        return pd.Series(scored(x, model))

    df = df.withColumn("score", score("features")).withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
    return unpacked(df, "held_out", "score", "predicted")


def run_quality_model(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every document."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), keep=["doc_id"])
