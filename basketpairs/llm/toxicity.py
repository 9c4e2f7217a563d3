"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which runs of
``GRAM`` bytes the words of a text hold, so that it knows an insult with another
ending too, and the probabilities of the categories before it.  For training these
come from models that have not seen the text (out of fold), so a later model
learns how far the earlier ones can be trusted on new texts.

Learns in one task from a bounded sample, at most about ``LABELLED`` labelled
documents; scores every text whole, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from basketpairs.llm.tables import table
from basketpairs.llm.words import ALPHANUMERIC, SLICE_BYTES, mixed

#: Labelled documents to learn from, and folds for the probabilities that later models see.
LABELLED, FOLDS = 20_000, 3
#: Bytes in a run; runs count by the bucket that their hash falls in, which needs so many documents to have a weight.
GRAM, BUCKETS, LEAST_DOCS = 5, 1 << 20, 5
#: Passes over the sample, batches in a pass, length of a step, and the gradient that a weight must exceed to leave zero.
PASSES, BATCHES, STEP, SPARSE = 12, 45, 0.3, 0.001
#: Probability from which a text belongs to a category.
CUTOFF = 0.5


@dataclass
class Chain:
    """A fitted chain: for each category in order, weights of the buckets and of the earlier probabilities."""

    categories: list[str]
    weights: np.ndarray
    #: A row for each category: its constant, then one weight for each earlier category.
    carried: list[np.ndarray]

    def probabilities(self, buckets: np.ndarray) -> list[float]:
        """The categories' probabilities for a text with these distinct buckets."""
        known = [1.0]
        for own, carried in zip(self.weights[:, buckets].sum(axis=1), self.carried):
            known.append(float(_probability(own + carried @ known)))
        return known[1:]


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct buckets of its runs of bytes; one space stands between words."""
    for text in pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary()):
        raw = np.frombuffer(b" %b " % text.as_py(), np.uint8)
        gap = ~ALPHANUMERIC[raw]
        raw = np.where(gap, np.uint8(0x20), raw)[~gap | np.append(True, ~gap[:-1])]
        found = np.empty(0, np.int32)
        for start in range(0, len(raw) - GRAM + 1, SLICE_BYTES):
            part = raw[start:start + SLICE_BYTES + GRAM - 1]
            runs = np.zeros(len(part) - GRAM + 1, np.uint64)
            for i in range(GRAM):
                runs = runs << np.uint64(8) | part[i:i + len(runs)]
            found = np.union1d(found, (mixed(runs) & np.uint64(BUCKETS - 1)).astype(np.int32))
        yield found


def _with_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(list(_buckets(batch["text"])), pa.list_(pa.int32()))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "buckets", found)


@dataclass
class _Batch:
    """Some texts: the buckets of all of them, the text that each is from, what else is known, and the labels."""

    buckets: np.ndarray
    text: np.ndarray
    known: np.ndarray
    labels: np.ndarray

    def score(self, weights: np.ndarray, carried: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.buckets], len(self.known)) + self.known @ carried


def _linear(batches: list[_Batch], category: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression with sparse weights: steps shrink for each weight as its gradients add up."""
    weights, carried = np.zeros(size), np.zeros(category + 1)
    past, past_carried = np.full(size, 1e-8), np.full(category + 1, 1e-8)
    for batch in batches * PASSES:
        error = (_probability(batch.score(weights, carried)) - batch.labels[:, category]) / len(batch.known)
        slope = np.bincount(batch.buckets, error[batch.text], size)
        past += slope**2
        step = STEP / np.sqrt(past)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSE, 0)
        slope = error @ batch.known
        past_carried += slope**2
        carried -= STEP / np.sqrt(past_carried) * slope
    return weights, carried


def _learned(sample: pd.DataFrame, categories: int) -> pd.DataFrame:
    """One row for each category of the chain; none if a category has a single value."""
    sample = sample.sort_values("key")
    labels = np.stack(sample["labels"].to_list())
    columns = ["place", "buckets", "weights", "carried"]
    if (labels.min(axis=0) == labels.max(axis=0)).any():
        return pd.DataFrame(columns=columns)
    texts = sample["buckets"].to_list()
    docs = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    used = np.flatnonzero(docs >= LEAST_DOCS)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    batches = []
    for rows in np.array_split(np.arange(len(texts)), min(BATCHES, len(texts))):
        buckets = place[np.concatenate([texts[i] for i in rows])]
        text = np.repeat(np.arange(len(rows), dtype=np.int32), [len(texts[i]) for i in rows])
        batches.append(_Batch(buckets[buckets >= 0], text[buckets >= 0], np.ones((len(rows), 1)), labels[rows]))
    learned = []
    for category in range(categories):
        weights, carried = _linear(batches, category, len(used))
        kept = np.flatnonzero(weights)
        learned.append((category, used[kept], weights[kept], carried))
        if category + 1 < categories:
            unseen = [_linear([b for i, b in enumerate(batches) if i % FOLDS != fold], category, len(used))
                      for fold in range(min(FOLDS, len(batches)))]
            for i, batch in enumerate(batches):
                batch.known = np.column_stack([batch.known, _probability(batch.score(*unseen[i % FOLDS]))])
    return pd.DataFrame(learned, columns=columns)


def fit(labelled: DataFrame, categories: list[str]) -> Chain | None:
    """A chain over ``categories``, 0/1 columns of ``labelled`` (``doc_id, text`` and those).

    Rows with a null label are ignored.  None if a category lacks either value.
    """
    labels = F.array(*(F.col(c).cast("double") for c in categories))
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    labelled = labelled.select(key.alias("key"), labels.alias("labels"), "text").where("!exists(labels, x -> x is null)")
    share = min(1.0, LABELLED / max(1, labelled.count()))
    numbers = ArrayType(DoubleType())
    sample = labelled.where(F.col("key") / 2.0**32 <= share).mapInArrow(
        _with_buckets, StructType([*labelled.schema.fields[:2], StructField("buckets", ArrayType(IntegerType()))]))
    learned = sample.groupBy().applyInPandas(
        lambda rows: _learned(rows, len(categories)),
        StructType([StructField("place", IntegerType()), StructField("buckets", ArrayType(IntegerType())),
                    StructField("weights", numbers), StructField("carried", numbers)])).collect()
    if not learned:
        return None
    weights = np.zeros((len(categories), BUCKETS), np.float32)
    for row in learned:
        weights[row.place, row.buckets] = row.weights
    return Chain(categories, weights, [np.array(row.carried) for row in sorted(learned)])


def _scored(batches: Iterator[pa.RecordBatch], chain: Broadcast) -> Iterator[pa.RecordBatch]:
    chain = chain.value
    for batch in batches:
        found = np.array([chain.probabilities(buckets) for buckets in _buckets(batch["text"])])
        found = found.reshape(-1, len(chain.categories))
        kept = batch.drop_columns("text")
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(p) for p in found.T)],
                                         names=[*kept.schema.names, *chain.categories])


def classify(docs: DataFrame, chain: Chain | None, category: str) -> DataFrame:
    """``docs`` with its text replaced by probabilities, and ``flagged`` for one category.

    A null or empty text has the probability of a text without known runs.
    Without a chain nothing is flagged.  Columns of ``docs`` with the name of a
    result are replaced.
    """
    if chain is None:
        return docs.drop("text").withColumns({category: F.lit(0.0), "flagged": F.lit(False)})
    docs = docs.drop(*chain.categories)
    schema = StructType([*docs.drop("text").schema.fields, *(StructField(c, DoubleType()) for c in chain.categories)])
    scored = docs.mapInArrow(partial(_scored, chain=docs.sparkSession.sparkContext.broadcast(chain)), schema)
    return scored.withColumn("flagged", F.col(category) >= CUTOFF)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, after its low quality: ``doc_id, low_quality, toxic, flagged``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit(docs.join(labels.dropDuplicates(["doc_id"]), "doc_id"), ["low_quality", "toxic"])
    return classify(docs, chain, "toxic")
