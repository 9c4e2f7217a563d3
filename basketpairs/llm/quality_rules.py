"""Quality rules whose thresholds keep the share of good texts they reject small.

A text is measured by a few figures, each with a cutoff for each length band.
Cutoffs are proposed on one half of the labelled documents and tested on the
other: a cutoff is used only if an exact binomial bound shows that it rejects
at most a given share of good texts, with the error level divided by the
number of tests.  Of those, the one that rejects most bad texts is taken; a
band with too few labels gets none and keeps its texts.

Built from DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.llm.tables import table
from basketpairs.session import stored

#: Rules: a figure above its cutoff rejects a text.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "copied_lines": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
}
#: Length bands, by the least number of words in each.
BANDS = (0, 200, 1000)
#: Most good texts that all rules of a band may reject, and the chance that a bound is wrong.
FALSE_REJECTION, ERROR = 0.02, 0.05
#: Shares of the proposing half that lie below the cutoffs tried.
LEVELS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.925, 0.95, 0.97, 0.98, 0.99, 0.995)

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")
SPACE = r"[\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by the figures that the rules use.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines`` (long).  Words lie between white space; a null or empty text has
    none.  A repeated word is one in a run of three words that the text holds
    more than once.  Repeated rows stay; a column of ``docs`` that is named like
    a figure gives way to it, and others may have any names.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *FIGURES)]
    text = docs.select(F.struct(*others, F.lit(0).alias("text")).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.select("row", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    runs = words.select(
        "row", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.expr("""if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
                  i -> xxhash64(words[i], words[i + 1], words[i + 2])))""").alias("runs"))
    figures = [c for c in runs.columns if c != "runs"]
    # Equal runs lie side by side once sorted.
    ordered = runs.select(*figures, F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    again = ordered.select(*figures, F.expr("""array_sort(transform(filter(ordered, (x, i) ->
        (i > 0 AND ordered[greatest(i - 1, 0)].h = x.h)
        OR (i < size(ordered) - 1 AND ordered[least(i + 1, size(ordered) - 1)].h = x.h)), x -> x.i))""").alias("again"))
    covered = F.expr("""coalesce(aggregate(again, named_struct('n', 0L, 'end', 0), (a, i) -> named_struct(
        'n', a.n + i + 3 - greatest(a.end, i), 'end', i + 3), a -> a.n), 0L)""")
    return again.select("row.*", *figures[1:], covered.alias("n_repeat_words")).drop("text")


def _with_band(figures: DataFrame) -> DataFrame:
    band = F.lit(0)
    for i, least in enumerate(BANDS):
        band = F.when(F.col("n_words") >= least, i).otherwise(band)
    return figures.withColumns({"band": band, **{f"rule_{k}": F.expr(v).cast("double") for k, v in RULES.items()}})


def _allowed(good: DataFrame, share: float, error: float) -> DataFrame:
    """``band, allowed``: the most rejected among ``n`` good texts that prove a share of at most ``share``.

    Sums the binomial distribution from 0 up to its mean, beyond which nothing
    is proven.
    """
    steps = good.select("band", "n", F.explode(F.expr(f"sequence(0L, cast(ceil(n * {share}) AS bigint))")).alias("k"))
    upward = Window.partitionBy("band").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    chance = F.when(F.col("k") == 0, F.col("n") * F.log(F.lit(1 - share))).otherwise(
        F.log((F.col("n") - F.col("k") + 1) / F.greatest("k", F.lit(1)) * share / (1 - share)))
    below = steps.withColumn("log", F.sum(chance).over(upward)).withColumn("below", F.sum(F.exp("log")).over(upward))
    return below.where(F.col("below") <= error).groupBy("band").agg(F.max("k").alias("allowed"))


def cutoffs(labelled: DataFrame, share: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``band, rule, cutoff`` from measured rows with ``doc_id`` and ``quality`` (1 good, 0 bad; null ignored)."""
    rows = _with_band(labelled.where("quality IS NOT NULL")).select(
        "band", "quality", (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("proposes"),
        F.explode(F.create_map(*(x for k in RULES for x in (F.lit(k), F.col(f"rule_{k}"))))).alias("rule", "figure"))
    rows = stored(rows, "calibration")
    tried = rows.where("proposes").groupBy("band", "rule").agg(
        F.percentile_approx("figure", list(LEVELS), 10_000).alias("at")).select(
            "band", "rule", F.explode(F.array_distinct("at")).alias("cutoff"))
    tests = rows.where("NOT proposes")
    good = tests.where(f"quality = 1 AND rule = '{next(iter(RULES))}'").groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    allowed = _allowed(good, share / len(RULES), error / (len(BANDS) * len(RULES) * len(LEVELS)))
    result = tests.join(F.broadcast(tried), ["band", "rule"]).groupBy("band", "rule", "cutoff").agg(
        F.count_if(F.expr("quality = 1 AND figure > cutoff")).alias("wrong"),
        F.count_if(F.expr("quality = 0 AND figure > cutoff")).alias("right"))
    return result.join(allowed, "band").where("wrong <= allowed AND right > 0").groupBy("band", "rule").agg(
        F.max_by("cutoff", F.struct("right", "cutoff")).alias("cutoff"))


def judged(figures: DataFrame, limits: DataFrame) -> DataFrame:
    """``figures`` with ``base_failed`` and ``kept``.

    A text fails outright with under 50 words, or if more than half of them
    are repeated; it is also rejected by any cutoff of its band.  ``limits``
    has at most one row for each band and rule.
    """
    by_band = limits.groupBy("band").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    over = [F.coalesce(F.col(f"rule_{k}") > F.try_element_at("limits", F.lit(k)), F.lit(False)) for k in RULES]
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    rejected = failed
    for rule in over:
        rejected = rejected | rule
    return _with_band(figures).join(F.broadcast(by_band), "band", "left").select(
        *figures.columns, failed.alias("base_failed"), (~rejected).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.
    """
    figures = stored(measured(table(spark, folder, "documents").select("doc_id", "text")), "figures")
    labels = table(spark, folder, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    return judged(figures, cutoffs(figures.join(labels, "doc_id"))).drop("n_lines")
