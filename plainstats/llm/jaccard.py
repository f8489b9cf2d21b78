"""Link documents whose sets of word n-grams are alike, and group them.

Two documents are linked when their sets have a Jaccard similarity of at least
``percent`` / 100. The overlap of all pairs is the product of the document by
n-gram incidence matrix with its transpose; it is computed by column blocks.

The first block holds each document's rarest n-grams, as many as two linked
documents cannot both lack. Its product gives the pairs that can reach the
threshold at all. Bounds derived from the set sizes then discard most of them:
linked sets are of similar size, enough members must follow the first n-gram that
they share, and when their members are dealt into cells, few cells may differ in
parity. The other columns are accumulated only for the rest.

Equal sets form one class before any pair is made. In a group of many near
copies each first meets the member with the fewest rare n-grams, which most are
likely to be copies of, and only members of different components are paired
afterwards, so a group of linked copies costs a number of pairs in proportion to
its size. Columns whose members are all in one component, columns equal to
another one, and members that no other one of a column can reach add nothing and
are left out. All pairs of different texts that matter for the components are
compared in full.

Words are runs without ASCII whitespace, with A-Z in lower case. A text with
fewer words than an n-gram has its whole sequence as one; a null text or one
without words has no n-gram and is linked with nothing. Repeated rows of a
document are in one class. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plainstats.llm.components import components
from plainstats.llm.hashing import SubstringHashes, mixed, word_bounds
from plainstats.llm.landing import batches_of, landed
from plainstats.llm.sizes import broadcast_if_small

WORDS = 5
PERCENT = 80

#: An n-gram is frequent if more documents than this were seen to share it with others of their batch.
FREQUENT = 16

#: So many of the frequent n-grams, the most frequent ones, are put last in the order. They are 8 bytes each.
MAX_FREQUENT = 200_000

#: Documents that go to Python at once, so that their texts and sets take little memory.
_BATCH_ROWS = 1000

#: Class ids that are broadcast at most, 16 bytes each.
MAX_BROADCAST_CLASSES = 2_000_000

#: Parity cells of the first comparison and of a finer one for the pairs that pass it.
_CELLS = 2048
_FINE_CELLS = 16384

SETS = "doc_id bigint, class_id bigint, size int, members binary, parity array<bigint>"


def ngram_hashes(text: str, words: int, hashes: SubstringHashes) -> np.ndarray:
    """The set of a text's n-grams, as sorted 64-bit numbers."""
    data = np.frombuffer(text.encode().lower(), np.uint8)  # bytes: only A-Z change
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes.read(data)
    single = hashes.of(starts, ends)
    size = min(words, len(single))
    count = len(single) - size + 1
    joined = single[:count]
    for k in range(1, size):
        joined = mixed(joined * np.uint64(5) + single[k : k + count])
    return np.unique(joined)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Some hundred rows at a time, so that the sets made from them take little memory."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield batch.iloc[start : start + 500]


def _packed(members: np.ndarray) -> bytes:
    return members.astype("<u8").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u8")


def _parity(members: np.ndarray, cells: int) -> np.ndarray:
    """For each cell whether an odd number of members fall into it."""
    cells = np.bincount((members % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def ngram_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set, its size, its class (equal for equal sets) and its parity."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for part in _parts(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                members = ngram_hashes(text or "", words, hashes)
                packed = _packed(members)
                class_id = int.from_bytes(blake2b(packed, digest_size=8).digest(), "little", signed=True)
                rows.append((doc_id, class_id, len(members), packed, _parity(members, _CELLS)))
            yield pd.DataFrame(rows, columns=["doc_id", "class_id", "size", "members", "parity"])

    return docs.select("doc_id", "text").mapInPandas(make, SETS)


def _first_block_size(size: int, percent: int) -> int:
    """Two linked sets share an n-gram among so many of each, in any common order."""
    return size - -(-percent * size // 100) + 1


def _frequent(sets: DataFrame) -> np.ndarray:
    """N-grams that many documents hold, the rarest of them first.

    Only the order of the n-grams depends on them, not the result, so those
    that no batch of documents holds twice need no count. Whole sets are counted:
    where frequent n-grams are put last, any other member can move up into the
    first block.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = [np.zeros(0, np.uint64), *map(_unpacked, batch["members"])]
            ngrams, counts = np.unique(np.concatenate(members), return_counts=True)
            several = counts > 1
            yield pd.DataFrame({"ngram": ngrams[several].astype(np.int64), "n": counts[several]})

    counts = sets.select("members").mapInPandas(repeated, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    most = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "ngram").limit(MAX_FREQUENT)
    found = most.toArrow()
    ngrams, counts = (found[name].to_numpy() for name in ("ngram", "n"))
    return ngrams[np.lexsort((ngrams, counts))].view(np.uint64)


def _frequent_last(members: np.ndarray, ordered: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``members`` with those among the frequent n-grams at the end, by rank.

    ``ordered`` are the frequent n-grams as sorted numbers; the time hardly depends on how many these are.
    """
    if not len(ordered):
        return members
    places = np.minimum(np.searchsorted(ordered, members), len(ordered) - 1)
    common = ordered[places] == members
    return np.concatenate([members[~common], members[common][np.argsort(ranks[places[common]])]])


def _first_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams of the first blocks: frequent ones come last in the order.

    ``before`` counts a set's members ahead of this one. ``leads`` says that the rest
    is enough if this is the first n-gram shared with a set at least as large;
    of two linked sets the smaller one has such an n-gram.
    """
    frequent = _frequent(sets)
    ranks = np.argsort(frequent)
    ordered = frequent[ranks]

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            blocks = [np.zeros(0, np.uint64)]
            before = [np.zeros(0, np.int32)]
            for packed, size in zip(batch["members"], batch["size"]):
                members = _frequent_last(_unpacked(packed), ordered, ranks)
                blocks.append(members[: _first_block_size(size, percent)])
                before.append(np.arange(len(blocks[-1]), dtype=np.int32))
            lengths = [len(block) for block in blocks[1:]]
            before = np.concatenate(before)
            sizes = np.repeat(batch["size"].to_numpy(np.int64), lengths)
            yield pd.DataFrame(
                {
                    "ngram": np.concatenate(blocks).astype(np.int64),
                    "class_id": np.repeat(batch["class_id"].to_numpy(), lengths),
                    "before": before,
                    "leads": (100 + percent) * (sizes - before) >= 2 * percent * sizes,
                }
            )

    return sets.where("size > 0").select("members", "class_id", "size").mapInPandas(
        dealt, "ngram bigint, class_id bigint, before int, leads boolean"
    )


def _can_link(a: str, b: str, percent: int) -> Column:
    """Sizes allow the similarity."""
    small, large = F.least(f"{a}size", f"{b}size"), F.greatest(f"{a}size", f"{b}size")
    return 100 * small.cast("long") >= percent * large.cast("long")


def _may_start_overlap(percent: int) -> Column:
    """Enough members follow in both sets if this is the first n-gram that they share."""
    follow = F.least("a_left", "b_left").cast("long")
    return (100 + percent) * follow >= percent * (F.col("a_size").cast("long") + F.col("b_size"))


def _parities_allow(a: str, b: str, percent: int) -> Column:
    """Every cell that differs stands for a member that only one set has."""
    differ = sum(
        F.bit_count(F.col(f"{a}parity")[k].bitwiseXOR(F.col(f"{b}parity")[k])) for k in range(_CELLS // 64)
    )
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: Column) -> DataFrame:
    """``pairs(a, b)`` with the given columns of both classes, as ``a_...`` and ``b_...``."""
    classes = landed(pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct(), "classes")
    needed = sets.join(broadcast_if_small(classes, MAX_BROADCAST_CLASSES), "class_id", "left_semi")
    values = needed.select("class_id", F.struct(*columns).alias("v")).groupBy("class_id").agg(F.first("v").alias("v"))
    for side in ("a", "b"):
        own = values.select(F.col("class_id").alias(side), F.col("v").alias(f"{side}_v"))
        pairs = pairs.join(own, side)
    names = values.schema["v"].dataType.names
    return pairs.select("a", "b", *[F.col(f"{side}_v.{name}").alias(f"{side}_{name}") for side in "ab" for name in names])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""

    def fine_parity(members: pd.Series) -> pd.Series:
        return members.map(lambda packed: _parity(_unpacked(packed), _FINE_CELLS).tobytes())

    def allowed(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        differ = [
            int(np.bitwise_count(np.frombuffer(x, np.uint64) ^ np.frombuffer(y, np.uint64)).sum())
            for x, y in zip(left, right)
        ]
        return (100 + percent) * pd.Series(differ, dtype="int64") <= (100 - percent) * sizes

    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            x, y = _unpacked(x), _unpacked(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    parity = F.pandas_udf(fine_parity, "binary")("members").alias("parity")
    compared = _with_both(landed(pairs, "pairs"), sets, F.col("size"), parity)
    sizes = F.col("a_size").cast("long") + F.col("b_size")
    may_link = F.pandas_udf(allowed, "boolean")("a_parity", "b_parity", sizes)
    close = landed(compared.where(may_link).select("a", "b"), "pairs")
    full = _with_both(close, sets, F.col("members"))
    return landed(full.where(F.pandas_udf(similar, "boolean")("a_members", "b_members")).select("a", "b"), "similar")


def _open_columns(entries: DataFrame) -> DataFrame:
    """The rows of ``entries(ngram, class_id, before, root)`` that can still join components.

    An n-gram whose classes have one root cannot, and of n-grams with the same
    classes the first is enough: more members follow it in every set.
    """
    columns = entries.groupBy("ngram").agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("class_id")).alias("members"),
        F.min("before").alias("before"),
    )
    needed = columns.where("low != high").groupBy("n", "members").agg(F.min_by("ngram", "before").alias("ngram"))
    return entries.join(needed.select("ngram"), "ngram", "left_semi")


def _reachable(entries: DataFrame, percent: int) -> DataFrame:
    """The rows of ``entries`` that have enough members left for the smallest other set of their column."""
    least = entries.groupBy("ngram").agg(F.min("size").alias("least"))
    smallest = F.greatest(F.col("least").cast("long"), F.ceil(F.col("size") * percent / 100))
    is_enough = (100 + percent) * F.col("left").cast("long") >= percent * (F.col("size") + smallest)
    return entries.join(least, "ngram").where(is_enough).drop("least")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id)``.

    ``n_shingles`` is the size of its set, ``component_id`` the smallest
    ``doc_id`` that links lead to, its own included.
    """
    with batches_of(docs.sparkSession, _BATCH_ROWS):
        return _similar_groups(docs, words, percent)


def _similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sets = landed(ngram_sets(docs, words), "ngram-sets")
    classes = sets.groupBy("class_id").agg(F.first("size").alias("size"), F.first("parity").alias("parity"))

    entries = _first_blocks(sets, percent)
    shared = entries.groupBy("ngram").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.max("leads").alias("leads")
    )
    several = shared.where("low != high AND leads").select("ngram")
    columns = landed(entries.drop("leads").join(several, "ngram").distinct(), "shared-ngrams")
    pivots = columns.groupBy("ngram").agg(F.min_by("class_id", F.struct("before", "class_id")).alias("first_id"))
    first = classes.select(*[F.col(c).alias(f"first_{c}") for c in ("class_id", "size", "parity")])
    with_first = (
        columns.join(pivots, "ngram")
        .where("class_id != first_id")
        .select(F.greatest("class_id", "first_id").alias("class_id"), F.least("class_id", "first_id").alias("first_class_id"))
        .distinct()
        .join(classes, "class_id")
        .join(first, "first_class_id")
        .where(_can_link("", "first_", percent) & _parities_allow("", "first_", percent))
        .select(F.col("class_id").alias("a"), F.col("first_class_id").alias("b"))
    )
    links = _linked(with_first, sets, percent)

    roots = components(links).withColumnRenamed("node", "class_id")
    rooted = columns.join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    open_columns = landed(_open_columns(rooted), "open-columns").join(classes, "class_id")
    rest = _reachable(open_columns.withColumn("left", F.col("size") - F.col("before")), percent)
    left, right = (rest.select("ngram", *[F.col(c).alias(side + c) for c in ("class_id", "size", "parity", "root", "left")]) for side in ("a_", "b_"))
    across = left.join(right, "ngram").where(
        (F.col("a_class_id") < F.col("b_class_id"))
        & (F.col("a_root") != F.col("b_root"))
        & _can_link("a_", "b_", percent)
        & _may_start_overlap(percent)
        & _parities_allow("a_", "b_", percent)
    )
    pairs = across.select(F.col("a_class_id").alias("a"), F.col("b_class_id").alias("b")).distinct()
    links = links.unionByName(_linked(pairs, sets, percent))
    return _labelled(sets, components(links))


def _labelled(sets: DataFrame, roots: DataFrame) -> DataFrame:
    root = F.when(F.col("size") > 0, F.coalesce("root", "class_id"))
    rows = sets.select("doc_id", "class_id", "size").join(
        roots.withColumnRenamed("node", "class_id"), "class_id", "left"
    ).select("doc_id", F.col("size").cast("long").alias("n_shingles"), root.alias("root"))
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND root IS NOT NULL")
    return rows.join(groups.select("root", "first"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that are linked to an earlier document."""
    later = similar_groups(docs, words, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
