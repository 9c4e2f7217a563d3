"""Language identification by cross-parsing.

A suffix automaton of labelled text knows every substring of it.  A new text
is cut into the longest phrases that each language's automaton knows; the
language that needs the fewest phrases fits best.  Automata are small tables,
so numpy follows thousands of texts at once.

The labelled text of a language is a bounded sample: the texts of the lowest
hashes, ``SAMPLE_CHARS`` characters in all.  Every text is parsed whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from basketpairs.llm.tables import frugal, table

#: Characters of labelled text for each language, and the most that one text gives.
SAMPLE_CHARS, TEXT_CHARS = 40_000, 2_000
#: Different letters that automata tell apart; the rest fit nowhere.
ALPHABET = 250
#: Texts are parsed in stretches of this many characters, side by side.
STRETCH = 512
#: Characters parsed at a time, at least one text.
PARSED_CHARS = 1_000_000
#: Prediction for texts without letters.
UNKNOWN = "und"


def _normalised(text: str) -> str:
    """Lower-case letters, with one space for whatever lies between them."""
    return f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "


class Automaton:
    """Transitions of an automaton from state 1; state 0 stands for nothing known.

    Most states have one way on, which takes two numbers.  Only the others have a
    row with all letters.
    """

    def __init__(self, moves: list[dict[int, int]], letters: int):
        self.letter, self.next = np.zeros(len(moves), np.uint8), np.zeros(len(moves), np.int32)
        self.row = np.zeros(len(moves), np.int32)
        rows = [np.zeros(letters, np.int32)]
        for state, known in enumerate(moves):
            if len(known) == 1 and state != 1:
                (self.letter[state], self.next[state]), = known.items()
            elif known:
                self.row[state] = letters * len(rows)
                rows.append(np.zeros(letters, np.int32))
                rows[-1][list(known)] = list(known.values())
        self.rows = np.concatenate(rows)
        self.first = rows[1] if len(moves) > 1 and moves[1] else rows[0]

    def after(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The next state for each state and letter; 0 where there is none, and for letter 0."""
        found = np.where(self.letter[states] == letters, self.next[states], self.rows[self.row[states] + letters])
        found[letters == 0] = 0
        return found


def suffix_automaton(codes: list[int], letters: int) -> Automaton:
    """The automaton of all substrings; letter 0 is never known."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        state, last = last, new
        while state and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state:
            known = moves[state][code]
            if length[known] == length[state] + 1:
                link[new] = known
            else:
                copy = len(moves)
                moves.append(dict(moves[known]))
                length.append(length[state] + 1)
                link.append(link[known])
                link[new] = link[known] = copy
                while state and moves[state].get(code) == known:
                    moves[state][code] = copy
                    state = link[state]
    return Automaton(moves, letters)


class LanguageModel:
    """One automaton for each language, over a common alphabet."""

    def __init__(self, samples: dict[str, str]):
        samples = {lang: _normalised(text) for lang, text in sorted(samples.items())}
        common = Counter("".join(samples.values())).most_common(ALPHABET)
        self.languages = list(samples)
        self.codes = {ord(c): i + 1 for i, (c, _) in enumerate(sorted(common))}
        letters = len(self.codes) + 1
        self.automata = [suffix_automaton([self.codes.get(ord(c), 0) for c in text], letters)
                         for text in samples.values()]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """``[text, language]``: phrases that each language needs for each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        table_of = np.zeros(int(points.max(initial=0)) + 1, np.uint8)
        for point, code in self.codes.items():
            if point < len(table_of):
                table_of[point] = code
        codes = table_of[points]
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = (np.cumsum(sizes) - sizes)[owner] + nth * STRETCH
        lengths = np.minimum(sizes[owner] - nth * STRETCH, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        owner, starts, lengths = owner[order], starts[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(1, STRETCH + 1), "right")
        found = np.zeros((len(texts), len(self.automata)))
        for i, automaton in enumerate(self.automata):
            state, count = np.ones(len(starts), np.int64), np.ones(len(starts), np.int64)
            for at in range(int(lengths.max(initial=0))):
                n = running[at]
                code = codes[starts[:n] + at]
                after = automaton.after(state[:n], code)
                lost = np.flatnonzero(after == 0)
                count[lost] += 1
                after[lost] = np.where(code[lost] > 0, np.maximum(automaton.first[code[lost]], 1), 1)
                state[:n] = after
            found[:, i] = np.bincount(owner, count, len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and how far it is ahead, from 0 to 1; ``und`` and 0 without letters."""
        clean = [_normalised(x or "") for x in texts]
        counts = self.phrases(clean)
        weight = np.exp(np.minimum(0, counts.min(1, keepdims=True) - counts))
        best = counts.argmin(1)
        known = np.array([bool(x.strip()) for x in clean], bool)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, 1 / weight.sum(1), 0.0))


def train(labelled: DataFrame) -> LanguageModel | None:
    """The model of ``labelled`` (``text``, ``lang``); None without usable rows."""
    texts = labelled.where("lang IS NOT NULL").select("lang", F.substring("text", 1, TEXT_CHARS).alias("text")).where(
        F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text")).withColumn("part", F.expr("shiftright(key, 52)"))
    # Lengths by range of hashes tell how far the sample reaches; copies count once.
    sizes = texts.groupBy("lang", "part", "key").agg(F.max(F.length("text")).alias("size")).groupBy("lang", "part").agg(
        F.sum("size").alias("size"))
    before = Window.partitionBy("lang").rowsBetween(Window.unboundedPreceding, -1)
    reach = sizes.withColumn("before", F.sum("size").over(before.orderBy("part"))).where(
        F.coalesce("before", F.lit(0)) < SAMPLE_CHARS).groupBy("lang").agg(F.max("part").alias("last"))
    # One row for each language, and the model holds them all.
    first = texts.join(F.broadcast(reach), "lang").where("part <= last").dropDuplicates(["lang", "key"]).withColumn(
        "before", F.sum(F.length("text")).over(before.orderBy("key")))
    rows = first.where(F.coalesce("before", F.lit(0)) < SAMPLE_CHARS).orderBy("lang", "key").select("lang", "text").toPandas()
    samples = {lang: " ".join(own["text"])[:SAMPLE_CHARS] for lang, own in rows.groupby("lang")}
    samples = {lang: text for lang, text in samples.items() if _normalised(text).strip()}
    return LanguageModel(samples) if samples else None


@frugal
def _predicted(batches: Iterator[pa.RecordBatch], model, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text)
        ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        langs, scores, start = [], [], 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PARSED_CHARS, "right")))
            some = texts.slice(start, end - start).to_pylist()
            lang, score = model.value.predict(some) if model.value else ([UNKNOWN] * len(some), np.zeros(len(some)))
            langs += lang
            scores.append(score)
            start = end
        extra = [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the column ``text`` alone.

    A null text and one without a letter are ``und`` with score 0, and so is
    every text if there is no model.  ``docs`` may have any other columns but
    those two.  Ties go to the language first by name.
    """
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return docs.mapInArrow(partial(_predicted, model=docs.sparkSession.sparkContext.broadcast(model), text=text), schema)


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents in no language: those whose text has no letter.

    Learns from the labelled documents among them.  A text in a language without
    labels stays, and so does every text if there are no labels at all.  Columns
    may have any names.
    """
    model = train(docs.where(~held_out()))
    if model is None:
        return docs
    names = [f"column_{i}" for i in range(len(docs.columns))]
    found = identify(docs.toDF(*names), model, names[docs.columns.index("text")])
    return found.where(F.col("lang_pred") != UNKNOWN).select(*names).toDF(*docs.columns)
