"""Personal data in documents, and the terms that give it away.

Addresses and numbers are found by pattern.  The second step follows
information theory: a term reveals a protected value as far as the two occur
together more often than chance, ``PMI(value, term) / IC(value)``, estimated
over the corpus.  At 1 the term is only ever seen with that value.  Terms over
a threshold are generalised in the documents that hold the value, terms over a
higher one are removed.

A term may stand anywhere in the document, however far from the value.  A copied
text or passage is no evidence, neither for a term nor against it: of a value's
holders that are edited copies of one another one counts, and a term counts only
if it occurs with the value in several wordings that are no edited copies of the
most common one.

Built from DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import table
from basketpairs.session import stored

#: Kinds of protected values, in order, with their patterns.  Possessive
#: repeats and look-behinds keep long runs of digits or letters linear.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_BYTE_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?(?:\.|$)){4}$"

#: Independent texts and different wordings that a term needs.
WORDINGS = 3
#: Copies are told by MinHash over pairs of words: two texts that agree in a band of minima are copies.
BANDS, BAND_ROWS = 6, 3
#: Disclosure from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a match, a struct with its ``value``, is a real address or number."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(_BYTE_PARTS),
        "card": lambda span: F.length(digits(span)).between(12, 19) & F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind]


def _located(text: Column, pattern: Column, found: Column, kind: int) -> Column:
    """``found``, the matches of ``pattern`` in ``text``, with their places in code points."""
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, text_key, spans`` of the rows of ``docs``: values found by pattern, by start, then kind."""
    found = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key"), *(
        F.when(F.col("text").contains({"email": "@", "phone": "+", "ip": "."}.get(kind, "")),
               F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(kind)
        for kind, pattern in PATTERNS.items()))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    spans = [F.when(F.size(kind) > 0, F.filter(_located(F.col("text"), F.lit(pattern), F.col(kind), i),
                                               _valid(kind))).otherwise(none)
             for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return found.select("doc_id", "row_key", "text_key", F.array_sort(F.concat(*spans)).alias("spans"))


def _holders(docs: DataFrame, values: DataFrame) -> DataFrame:
    """``text_key, words`` of the different texts that hold ``values``, without the values themselves."""
    text = F.col("text")
    for pattern in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    one_row = values.groupBy("text_key").agg(F.min("row_key").alias("row_key"))
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(one_row, "row_key").select(
        "text_key", F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0)).alias("words"))


def _independent(holders: DataFrame, values: DataFrame) -> DataFrame:
    """``value, text_key``: the holders of each value that are no copy of one with a lower key.

    A text is kept if it has the lowest key in all of its bands, so a group of
    copies is reduced while it is aggregated and never gathered.
    """
    bands = F.array(*(F.expr("xxhash64({}, {})".format(band, ", ".join(
        f"array_min(transform(pairs, p -> xxhash64(p, {band * BAND_ROWS + row})))" for row in range(BAND_ROWS))))
        for band in range(BANDS)))
    pairs = F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))")
    keys = holders.select("text_key", pairs.alias("pairs")).select("text_key", F.explode(bands).alias("band"))
    return keys.join(values.select("text_key", "value").distinct(), "text_key").groupBy("value", "band").agg(
        F.min("text_key").alias("text_key")).groupBy("value", "text_key").agg(
            F.count(F.lit(1)).alias("lowest")).where(f"lowest = {BANDS}").drop("lowest")


def _worded_terms(holders: DataFrame) -> DataFrame:
    """``text_key, term, wording``: every word with the hashes of the two words before and after it."""
    hashes = holders.select("text_key", "words", F.expr("transform(words, w -> xxhash64(w))").alias("h"))
    none = F.array(F.lit(None).cast("bigint"))
    beside = [F.concat(none, none, "h"), F.concat(none, "h"), F.expr("slice(h, 2, size(h))"), F.expr("slice(h, 3, size(h))")]
    placed = hashes.select("text_key", "words", *(x.alias(f"h{i}") for i, x in enumerate(beside)))
    names = ["words", *(f"h{i}" for i in range(len(beside)))]
    return placed.select("text_key", F.explode(F.arrays_zip(*names)).alias("w")).where("w.words IS NOT NULL").select(
        "text_key", F.col("w.words").alias("term"), F.array(*(f"w.{name}" for name in names[1:])).alias("wording")).distinct()


def revealing_terms(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``row_key, term, disclosure``: terms that reveal a protected value of the document.

    Words of three or more letters or digits are terms.  How often a value comes
    with a term is estimated from its independent holders, how frequent either is
    from all different texts; a value or term counts once for each.
    """
    total = F.lit(float(max(1, spans.select("text_key").distinct().count())))
    values = spans.where("size(spans) > 0").select("row_key", "text_key", F.explode("spans").alias("s")).select(
        "row_key", "text_key", F.xxhash64("s.kind", "s.value").alias("value")).distinct()
    # Only values of several documents can show a pattern.
    often = values.groupBy("value").agg(F.countDistinct("text_key").alias("holders")).where(f"holders >= {WORDINGS}")
    values = stored(values.join(often, "value"), "values")
    holders = stored(_holders(docs, values), "holders")
    alone = stored(_independent(holders, values), "independent")
    sizes = alone.groupBy("value").agg(F.count(F.lit(1)).alias("alone")).where(f"alone >= {WORDINGS}").join(often, "value")
    alone = alone.join(sizes, "value")
    near = stored(_worded_terms(holders.join(alone.select("text_key"), "text_key", "left_semi")).join(
        alone, "text_key"), "near")
    wordings = near.groupBy("value", "term", "wording").agg(F.count(F.lit(1)).alias("n"))
    usual = wordings.groupBy("value", "term").agg(F.max(F.struct("n", "wording")).alias("usual"))
    # An edited copy still shares most of the words beside the term.
    others = wordings.join(usual, ["value", "term"]).where(
        "4 * size(filter(zip_with(wording, usual.wording, (a, b) -> a = b), x -> x))"
        " <= size(filter(zip_with(wording, usual.wording, (a, b) -> coalesce(a, b)), x -> x IS NOT NULL))").groupBy("value", "term").agg(
            F.count(F.lit(1)).alias("others")).where(f"others >= {WORDINGS - 1}")
    together = near.groupBy("value", "holders", "alone", "term").agg(F.countDistinct("text_key").alias("both")).where(
        f"both >= {WORDINGS}").join(others, ["value", "term"])

    def disclosure(found: str) -> Column:
        return F.log(F.col("both") * total / (F.col("alone") * F.col(found))) / F.log((total + 1) / F.col("holders"))

    # The independent holders with a term bound its texts overall.
    seen = near.groupBy("term").agg(F.countDistinct("text_key").alias("seen"))
    candidates = stored(together.join(seen, "term").where(disclosure("seen") >= GENERALISE), "candidates")
    words = docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0)))).alias("term"))
    counts = words.join(candidates.select("term").distinct(), "term").groupBy("term").agg(
        F.countDistinct("text_key").alias("found"))
    revealing = candidates.join(counts, "term").withColumn("disclosure", disclosure("found")).where(
        F.col("disclosure") >= GENERALISE)
    return values.select("row_key", "value").join(revealing, "value").groupBy("row_key", "term").agg(
        F.max("disclosure").alias("disclosure"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, base, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``base`` holds the values found by pattern, ``spans`` also the terms that
    reveal them: structs of ``start, kind, end, value`` in code points, the
    end exclusive, ordered by start, then kind; ``kind`` is an index into
    ``KINDS``.  The value of a term is ``[...]`` where it is to be removed.

    A null or empty text has no spans.  Repeated rows and ids are kept, each
    with the spans of its own text; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    base = stored(base_spans(docs), "spans")
    terms = stored(revealing_terms(docs, base), "terms")
    # Names inside an address are masked with it.
    grouped = terms.groupBy("row_key").agg(
        F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?<!@[A-Za-z0-9.-]{0,99})(?:"),
                 F.array_join(F.array_sort(F.collect_set("term")), "|"),
                 F.lit(r")(?![\p{L}\p{N}])(?![A-Za-z0-9._%+-]*+@[A-Za-z0-9])")).alias("pattern"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("removed"))
    found = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(grouped, "row_key").select(
        "row_key", "text", "pattern", "removed",
        F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("found")).select("row_key", F.transform(
            _located(F.col("text"), F.col("pattern"), F.col("found"), KINDS.index("term")),
            lambda s: s.withField("value", F.when(F.array_contains("removed", F.lower(s["value"])), "[...]")
                                  .otherwise(s["value"]))).alias("terms")).dropDuplicates(["row_key"])
    return base.join(found, "row_key", "left").select(
        "doc_id", "row_key", F.col("spans").alias("base"),
        F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
            F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(
                "array<struct<start:int,kind:int,end:int,value:string>>"))))).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with its personal data masked: values by their kind, terms generalised or removed.

    Null and empty texts and repeated rows stay as they are.  Columns may have any names.
    """
    spans = personal_spans(docs).where("size(spans) > 0").select("row_key", "spans").dropDuplicates(["row_key"])
    done = "coalesce(array_max(transform(slice(spans, 1, i), x -> x.end)), 0)"
    marks = F.expr(f"""transform(spans, (s, i) -> named_struct(
        'gap', substring(row.text, {done} + 1, greatest(0, s.start - {done})), 'kind', s.kind, 'value', s.value))""")
    tail = F.expr("substring(row.text, array_max(transform(spans, x -> x.end)) + 1)")
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    text = F.concat(F.array_join(F.transform(marks, lambda m: F.concat(m["gap"], F.when(
        m["value"] == "[...]", "").otherwise(F.element_at(names, m["kind"] + 1)))), ""), tail)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    masked = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(text)
    return rows.join(spans, "row_key", "left").select(F.col("row").withField("text", masked).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.
    """
    found = personal_spans(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) AS bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
