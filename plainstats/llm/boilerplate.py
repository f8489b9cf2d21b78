"""Remove lines that many sites share.

For every line the number of distinct sites is estimated with HyperLogLog
sketches, which merge across tasks. Lines whose estimate lies near the
threshold are counted exactly. A line on at least ``min_sites`` sites is
boilerplate: its earliest occurrence (by document and place) stays, so that
the corpus keeps every text once, and all others go.

Lines are compared without the ASCII whitespace at their ends; blank lines are
never boilerplate. A null ``source`` is no site. Null texts stay null, and a
text of which every line goes becomes empty.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.llm.landing import landed

MIN_SITES = 10

#: 2**12 registers: a standard error of 1.6%.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly: six standard errors.
NEAR = 0.1

#: The occurrences of one line are spread over so many tasks.
_SPLITS = 16

_BLANKS = " \t\n\u000b\f\r"


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, digest, site) of every line with a word."""
    pieces = docs.select("doc_id", F.col("source").alias("site"), F.posexplode_outer(F.split("text", "\n")).alias("place", "line"))
    bare = pieces.select("doc_id", "site", "place", F.btrim("line", F.lit(_BLANKS)).alias("line")).where("line != ''")
    return bare.select("doc_id", "place", F.unhex(F.md5("line")).alias("digest"), "site")


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(digest, first) of the lines on at least ``min_sites`` sites.

    ``first`` is the earliest occurrence. ``lines`` has the columns ``doc_id,
    place, digest, site``.
    """
    spread = lines.groupBy("digest").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.min(F.struct("doc_id", "place")).alias("first"),
    )
    clear = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("digest", "first")
    near = spread.where(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR)))
    exact = (
        lines.join(near.select("digest", "first"), "digest")
        .groupBy("digest", "first", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("digest", "first")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return clear.unionByName(exact.select("digest", "first"))


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the repeats of boilerplate lines taken out of ``text``.

    Returns every row and column of ``docs``; without ``keep_emptied``, the rows
    of which only blanks remain are left out. Texts that were blank before stay.
    """
    lines = landed(_lines(docs), "line-digests")
    split = F.pmod(F.xxhash64("doc_id"), F.lit(_SPLITS)).alias("split")
    shared = shared_lines(lines, min_sites).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(_SPLITS - 1))))
    repeats = (
        lines.select("*", split)
        .join(shared, ["digest", "split"])
        .where(~F.col("first").eqNullSafe(F.struct("doc_id", "place")))
        .groupBy(F.col("doc_id").alias("_cut_doc_id"))
        .agg(F.collect_set("place").alias("_cut_places"))
    )
    is_cut = F.col("_cut_places").isNotNull()
    kept = F.pandas_udf(_kept_texts, "string")(F.when(is_cut, F.col("text")), "_cut_places")
    cut = docs.join(repeats, F.col("doc_id") == F.col("_cut_doc_id"), "left").withColumn(
        "text", F.when(is_cut, kept).otherwise(F.col("text"))
    )
    if not keep_emptied:
        cut = cut.where(F.col("_cut_places").isNull() | (F.btrim("text", F.lit(_BLANKS)) != ""))
    return cut.drop("_cut_doc_id", "_cut_places")


def _kept_texts(texts: pd.Series, places: pd.Series) -> pd.Series:
    """Each text without the lines at its places; null where there are none."""
    kept = []
    for text, own in zip(texts, places):
        gone = None if own is None else set(own)
        kept.append(gone and "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone))
    return pd.Series(kept, dtype=object)
