"""Licences of files, from their own notices or the folder they lie in.

What a file says of its licence is compared with whole licence texts, the
standard headers of source files and the names of licences, by the cosine of
TF-IDF vectors.  SPDX tags are taken at their word.  The widest match decides:
a licence text quotes the names of others.

A file without any notice takes the licence file of its nearest folder upwards
that has one.  A notice that is not recognised may forbid what the folder
allows, so such a file has no known licence.

Built from DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from importlib.resources import files as resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import table
from basketpairs.session import stored

_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = [(short, kind, version) for short, kind, versions in (
    ("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
    ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))) for version in versions]
#: Names of licences, by SPDX id.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "New BSD License"),
    ("BSD-3-Clause", "Modified BSD License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal public domain"), ("CC0-1.0", "CC0 1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("ISC", "ISC License"), ("MIT", "MIT License"), ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("Unlicense", "Unlicense"), ("Zlib", "zlib License"),
    *((f"CC-{short}-{version}", name) for (short, long), version in product(_CC.items(), ("1.0", "2.0", "2.5", "3.0", "4.0"))
      for name in (f"CC {short} {version}", f"Creative Commons {long} {version} International License")),
    *((f"{short}-{version}-{end}", f"{name} {version}{also}") for short, kind, version in _GNU
      for name in (f"GNU {kind} Public License, version", short)
      for end, also in (("only", ""), ("or-later", " or any later version"))),
]
#: Words that notices put around a name, or may leave out of it.
_FILLERS = ("a an the this that these is are was all and under of to terms subject work file project code source program package "
            "license licensed licensing released distributed available published provided governed use "
            "gnu international universal software domain or any creative commons").split()
#: Standard headers of source files, by SPDX id.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f"{short}-{version}-{end}", f"""This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU {kind} Public License as published by the Free Software Foundation; {which}. {rest}""")
      for short, kind, version in _GNU
      for end, which in (("only", f"version {version} of the License"),
                         ("or-later", f"either version {version} of the License, or (at your option) any later version"))
      for rest in ("", f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License
        for more details. You should have received a copy of the GNU {kind} Public License along with this program. If not,
        see <https://www.gnu.org/licenses/>.""")),
]
#: Least cosine with a name, and with a header or a whole text.
LEAST_NAME, LEAST_TEXT = 0.6, 0.8
#: What may speak of a licence, and the name of a licence file.
MENTION = r"(?i)licen[cs]e|copyright|spdx|permission is (?:hereby )?granted"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)[^/]*$"
#: A text that sets terms, and one that leaves them to the licence file.
_TERMS_SET = (r"(?i)\blicen[cs]ed\b|\b(?:under|by|to|of) (?:[^ ]+ ){0,12}licen[cs]e\b|\blicen[cs]e ?:|spdx-license-identifier|"
              r"all rights reserved|permission is (?:hereby )?granted|licen[cs]e agreement|"
              r"\b(?:may|must) not (?:be )?(?:use|cop|distribut|reproduc)")
_LEFT_TO_FILE = r"\b(?i:in|see|read) (?:[^ ]+ ){0,4}(?:LICEN[CS]E|COPYING)\b"
_COMMENT = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|--++|;++|%++|<!--++|\"\"\"|''')[ \t]*+|[ \t]*+(?:\*/|-->)[ \t]*+$"
_HEADER = r"^(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"\"\"(?s:.*?)\"\"\"|(?:#|//|--|;|%)[^\n]*+))++"
_TAG = r"SPDX-License-Identifier:[ \t]*+(?!NONE|NOASSERTION)([(]*+[A-Za-z0-9][A-Za-z0-9.+:-]*+[)]*+(?: +(?:AND|OR|WITH) +[(]*+[A-Za-z0-9.+:-]++[)]*+)*+)"


def _terms(text: Column) -> Column:
    """Words and numbers of a text, with versions and abbreviations written one way."""
    text = F.lower(text)
    for pattern, plain in ((r"copyright (?:\(c\)|©|[0-9])[^\n]*", " "), (r"(?:[0-9]+ )?(?:january|june|february|november) [0-9]{4}", " "),
                           (r"licence", "license"), (r"\b([al]?gpl|mpl|cc|apache|epl)[- ]?v?(?=[0-9])", "$1 "),
                           (r"\bv(?:ersion|\.)? ?(?=[0-9])", " "), (r"\b([0-9]+)\.0\b", "$1")):
        text = F.regexp_replace(text, pattern, plain)
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def _nearest(passages: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """``path, width, licence, cosine`` of the templates near to a passage (``path, width, terms``).

    A template has ``licence, terms, needed``; a passage must hold all its needed
    terms.  Terms that no template holds weigh as much as the rarest that one does.
    """
    own = templates.select("licence", F.xxhash64("licence", "terms").alias("template"), "needed", F.explode("terms").alias("term"))
    total = templates.select("licence").distinct().count()
    weights = stored(own.groupBy("term").agg(F.log(F.lit(total + 1) / F.count_distinct("licence")).alias("idf")), "weights")
    vectors = own.groupBy("licence", "template", "needed", "term").agg(F.count(F.lit(1)).alias("times")).join(
        weights, "term").withColumn("own", F.col("times") * F.col("idf"))
    vectors = stored(vectors.join(vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("size")), "template").select(
        "licence", "template", "term", "own", "size", F.size("needed").alias("needed"),
        F.array_contains("needed", F.col("term")).cast("int").alias("is_needed")), "vectors")
    passages = passages.withColumn("passage_key", F.xxhash64("terms"))
    # Each wording is compared once, however many files hold it.
    terms = passages.select("passage_key", "terms").dropDuplicates(["passage_key"]).select(
        "passage_key", F.explode("terms").alias("term")).groupBy("passage_key", "term").agg(F.count(F.lit(1)).alias("times"))
    # The templates are a fixed, short list.
    weighed = stored(terms.join(F.broadcast(weights), "term", "left").select(
        "passage_key", F.when(F.col("idf").isNotNull(), F.col("term")).alias("term"),
        (F.col("times") * F.coalesce("idf", F.log(F.lit(total + 1.0)))).alias("weight")).groupBy("passage_key", "term").agg(
            F.sum(F.col("weight") ** 2).alias("square")), "weighed")
    # No template is nearer than the share of known terms in the passage allows.
    sizes = weighed.groupBy("passage_key").agg(
        F.sqrt(F.sum("square")).alias("passage_size"),
        F.sqrt(F.sum(F.when(F.col("term").isNotNull(), F.col("square")))).alias("known")).where(
            F.col("known") >= (least - 1e-9) * F.col("passage_size"))
    near = weighed.where("term IS NOT NULL").join(sizes, "passage_key").join(F.broadcast(vectors), "term").groupBy(
        "passage_key", "passage_size", "licence", "template", "size", "needed").agg(
            F.sum(F.sqrt("square") * F.col("own")).alias("dot"), F.sum("is_needed").alias("held")).where("held = needed")
    near = near.withColumn("cosine", F.col("dot") / (F.col("size") * F.col("passage_size"))).where(
        F.col("cosine") >= least).groupBy("passage_key").agg(
            F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence")).alias("best"))
    return passages.select("path", "width", "passage_key").join(near, "passage_key").select(
        "path", "width", "best.licence", (-F.col("best.far")).alias("cosine"))


def _name_terms(text: Column) -> Column:
    return F.filter(_terms(text), lambda term: ~term.isin(_FILLERS))


def _templates(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Names of licences; headers and whole texts."""
    named = spark.createDataFrame(NAMES, "licence string, name string").select("licence", _name_terms(F.col("name")).alias("terms"))
    texts = [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in sorted(
        resources("basketpairs.llm").joinpath("licence_texts").iterdir(), key=lambda x: x.name) if x.name.endswith(".txt")]
    # Headers of one family differ in little but their version.
    version = F.regexp_extract("licence", r"GPL-([0-9.]+)-", 1)
    whole = spark.createDataFrame([(*x, True) for x in HEADERS] + [(*x, False) for x in texts],
                                  "licence string, text string, header boolean")
    return (named.withColumn("needed", F.array_distinct("terms")),
            whole.select("licence", _terms(F.col("text")).alias("terms"), F.when(F.col("header"), _terms(version)).otherwise(
                F.array().cast("array<string>")).alias("needed")))


#: Marks the stand-in for a missing path.  No path holds this character.
_NO_PATH = "\0"


def own_licences(files: DataFrame) -> DataFrame:
    """``path, licence, cosine`` of the files that speak of their terms; ``licence`` is null if it is not recognised.

    Tags come first, then the opening lines, the whole text, the comment at the
    top, paragraphs and single lines.  Ties go to the licence first by name.
    Files that only point to a licence file are left out.
    """
    names, texts = _templates(files.sparkSession)
    speaking = stored(files.where(F.col("text").rlike(MENTION)).select(
        "path", F.regexp_replace("text", _COMMENT, "").alias("plain"),
        F.regexp_replace(F.regexp_extract("text", _HEADER, 0), _COMMENT, "").alias("header"),
        F.regexp_extract("text", _TAG, 1).alias("tag")), "speaking")
    paragraphs = F.filter(F.split("plain", r"\n\s*\n"), lambda x: x.rlike(MENTION))
    lines = F.filter(F.split("plain", r"\n|(?<=[.;!?])\s"), lambda x: x.rlike(MENTION))
    opening = F.array_join(F.slice(F.filter(F.split("plain", "\n"), lambda x: ~x.rlike(r"(?i)^\s*(copyright.*)?$")), 1, 2), "\n")

    def passages(terms: Callable[[Column], Column], *widths: tuple[int, Column]) -> DataFrame:
        parts = F.concat(*(F.transform(x, lambda p, w=w: F.struct(F.lit(w).alias("width"), p.alias("passage")))
                           for w, x in widths))
        return speaking.select("path", F.explode(parts).alias("p")).select(
            "path", "p.width", terms(F.col("p.passage")).alias("terms")).where("size(terms) > 0")

    found = [
        speaking.where("tag != ''").select("path", F.lit(0).alias("width"), F.col("tag").alias("licence"), F.lit(1.0).alias("cosine")),
        _nearest(passages(_name_terms, (1, F.array(opening)), (4, paragraphs), (5, lines)), names, LEAST_NAME),
        _nearest(passages(_terms, (2, F.array("plain")), (3, F.array("header")), (4, paragraphs)), texts, LEAST_TEXT)]
    flat = F.regexp_replace("plain", r"\s+", " ")
    unknown = speaking.where(flat.rlike(_TERMS_SET) & ~flat.rlike(_LEFT_TO_FILE)).select(
        "path", F.lit(9).alias("width"), F.lit(None).cast("string").alias("licence"), F.lit(None).cast("double").alias("cosine"))
    return reduce(DataFrame.unionByName, [*found, unknown]).groupBy("path").agg(
        F.min(F.struct("width", (-F.round("cosine", 9)).alias("far"), "licence")).alias("best")).select(
            "path", "best.licence", (-F.col("best.far")).alias("cosine"))


def scan(files: DataFrame) -> DataFrame:
    """``path, licence, cosine, inherited_from`` for every row of ``files`` (``path, text``).

    ``licence`` is null if neither the file nor a folder above it has one, or
    if the notice that holds for the file is not recognised; ``inherited_from``
    is the folder that it comes from, the top one being empty.  A null or empty
    text has no notice; a null path has no folder.  Rows that share a path
    share its licence.  Other columns are ignored.
    """
    # A text stands in for the path of a file without one.
    files = files.select(F.coalesce("path", F.concat(F.lit(_NO_PATH), F.xxhash64("text"))).alias("path"), "text")
    own = stored(own_licences(files.select("path", "text")).withColumn("speaks", F.lit(True)), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    by_folder = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.min_by("licence", "path").alias("folder_licence"))
    # Each folder looks upwards once, however many files it holds.
    folders = files.where(~F.col("path").startswith(_NO_PATH)).select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    steps = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = steps.join(by_folder, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "folder_licence"), F.length("above")).alias("near"))
    inherits = F.col("speaks").isNull() & F.col("near.folder_licence").isNotNull()
    return files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left").select(
        F.when(~F.col("path").startswith(_NO_PATH), F.col("path")).alias("path"), F.when(inherits, F.col("near.folder_licence")).otherwise(F.col("licence")).alias("licence"), "cosine",
        F.when(inherits, F.col("near.above")).alias("inherited_from"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document names: ``doc_id, path, licence, cosine, inherited_from``.

    Documents lie in the folder of their source.  None is a licence file, so
    nothing is inherited from another document.
    """
    path = F.concat_ws("/", F.coalesce("source", F.lit("none")), F.col("doc_id").cast("string"))
    found = scan(table(spark, folder, "documents").select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "([^/]*)$", 1).cast("bigint").alias("doc_id"), *found.columns)
