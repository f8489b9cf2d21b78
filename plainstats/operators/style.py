"""Group sources by how often they use the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.operators import kmeans

N_WORDS = 50
N_CLUSTERS = 6
MAX_PASSES = 100


def word_shares(counts: DataFrame, n_words: int = N_WORDS) -> DataFrame:
    """Each source's shares of the corpus's ``n_words`` most frequent tokens: ``source, n_tokens, features``.

    Ties in frequency go to the token that comes first by code point.
    """
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n_words).collect()
    n = F.col("n")
    held = [F.sum(F.when(F.col("word") == row["word"], n).otherwise(0)) / F.sum(n) for row in frequent]
    return counts.groupBy("source").agg(F.sum(n).alias("n_tokens"), F.array(*held).alias("features"))


def style_clusters(shares: DataFrame, k: int = N_CLUSTERS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``(source, cluster, n_tokens)``: k-means over ``shares``, a written table.

    The ``k`` sources with most tokens are the starting centres, largest first;
    passes go on until one leaves every source in its cluster.
    """
    largest = shares.orderBy(F.desc("n_tokens"), "source").limit(k).collect()
    if not largest:
        return shares.select("source", F.lit(0).alias("cluster"), "n_tokens")
    sets = {"style": [row["features"] for row in largest]}
    centres = kmeans.lloyd(shares, sets, threshold=None, max_iter=max_passes)["style"].assigned_to
    labels = kmeans.assign(shares, {"style": centres}, id_col="source", id_type="string")
    return labels.join(shares, "source").select("source", "cluster", "n_tokens")
