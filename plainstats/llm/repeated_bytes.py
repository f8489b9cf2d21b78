"""Remove every byte that lies in a long string found elsewhere too.

A string of ``LENGTH`` bytes counts as repeated when it starts at two places of
the input, in one document or two, overlaps included. All bytes that repeated
strings cover are removed.

Sorting all suffixes is avoided. Each window of ``LENGTH`` bytes has an anchor,
the run of ``GRAM`` bytes in it with the smallest hash; equal windows have
equal anchors at equal places. Neighbouring windows mostly share their anchor,
so a text becomes a short list of runs, about one for 70 bytes. A run whose
anchor occurs once holds nothing repeated. A run that occurs again as a whole is
repeated as a whole. Only runs whose anchor occurs again in other surroundings,
at the edges of copies, are compared window by window.

Texts are UTF-8 bytes; null is empty. A cut may fall inside a character. Rows
with one ``doc_id`` must have one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.llm.hashing import SubstringHashes, mixed, sliding_min
from plainstats.llm.landing import landed
from plainstats.llm.sizes import broadcast_if_small

LENGTH = 200
GRAM = 32

#: Windows handled at once, which bounds memory on very long texts; places fit into 24 bits.
CHUNK = 1 << 23
_PLACE_BITS = np.uint64(24)

#: Surroundings of one anchor that one task compares; with more, the windows are spread by their hashes.
MAX_TOGETHER = 20_000

#: Documents whose spans are broadcast at most.
MAX_BROADCAST_DOCS = 500_000

RUNS = "anchor bigint, extent bigint, doc_id bigint, start bigint, windows int, lead int"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def anchored_runs(data: np.ndarray, hashes: SubstringHashes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor and extent hashes, start, number of windows, distance to the anchor."""
    hashes.read(data)
    grams = hashes.of_length(GRAM)
    keys = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    places = (sliding_min(keys, LENGTH - GRAM + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    windows = np.diff(np.append(start, len(places)))
    lead = places[start] - start
    extent = mixed(hashes.of(start, start + windows - 1 + LENGTH) + lead.astype(np.uint64))
    return grams[places[start]].view(np.int64), extent.view(np.int64), start, windows, lead


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                for at in range(0, len(data) - LENGTH + 1, CHUNK):
                    anchor, extent, start, windows, lead = anchored_runs(data[at : at + CHUNK + LENGTH - 1], hashes)
                    found.append((anchor, extent, np.full(len(start), doc_id), start + at, windows, lead))
            if found:
                columns = [column.split()[0] for column in RUNS.split(", ")]
                yield pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(columns, zip(*found))})

    return docs.select("doc_id", "text").mapInPandas(find, RUNS)


def _surroundings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of each of ``runs``, by anchor."""
    columns = ("anchor", "start", "windows", "lead", "is_single")
    per_doc = landed(runs.groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in columns]), "edge-runs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, *lists in batch[["doc_id", "text", *columns]].itertuples(index=False):
                data = text.encode()
                for anchor, start, windows, lead, is_single in zip(*lists):
                    rows.append((anchor, doc_id, start, windows, lead, is_single, data[start : start + windows - 1 + LENGTH]))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "windows", "lead", "is_single", "data"])

    joined = docs.select("doc_id", "text").join(broadcast_if_small(per_doc, MAX_BROADCAST_DOCS), "doc_id")
    return joined.mapInPandas(
        cut, "anchor bigint, doc_id bigint, start bigint, windows int, lead int, is_single boolean, data binary"
    )


def _window_hashes(rows: pd.DataFrame, hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``rows``: its row, its place in the row's bytes, and its hash."""
    hashes.read(np.frombuffer(b"".join(rows["data"]), np.uint8))
    windows = rows["windows"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(rows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = np.cumsum(windows + LENGTH - 1) - (windows + LENGTH - 1)
    start = begin[row] + place
    return row, place, hashes.of(start, start + LENGTH)


def _compared(surroundings: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of the repeated windows of single runs; the rows of an anchor meet in one task."""

    def repeated(rows: pd.DataFrame, hashes: SubstringHashes) -> pd.DataFrame:
        row, place, values = _window_hashes(rows, hashes)
        _, group, count = np.unique(values, return_inverse=True, return_counts=True)
        hit = (count[group] > 1) & rows["is_single"].to_numpy()[row]
        row, place = row[hit], place[hit]
        # Neighbouring windows make one span.
        first = np.ones(len(row), bool)
        first[1:] = (np.diff(row) != 0) | (np.diff(place) != 1)
        last = np.append(first[1:], True)[: len(row)]
        start = rows["start"].to_numpy()
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy()[row[first]],
                "start": start[row[first]] + place[first],
                "stop": start[row[last]] + place[last] + LENGTH,
            }
        )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held = SubstringHashes(), []
        for batch in batches:
            last = batch["anchor"].iloc[-1]
            whole = batch["anchor"].to_numpy() != last
            if whole.any() or held and held[-1]["anchor"].iloc[-1] != last:
                yield repeated(pd.concat([*held, batch[whole]], ignore_index=True), hashes)
                held = []
            held.append(batch[~whole])
        if held:
            yield repeated(pd.concat(held, ignore_index=True), hashes)

    together = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInPandas(compare, "doc_id bigint, start bigint, stop bigint")


def _compared_apart(surroundings: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings: one row per window, spread by its hash."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                row, place, values = _window_hashes(rows, hashes)
                yield pd.DataFrame(
                    {
                        "hash": values.view(np.int64),
                        "doc_id": rows["doc_id"].to_numpy()[row],
                        "start": rows["start"].to_numpy()[row] + place,
                        "is_single": rows["is_single"].to_numpy()[row],
                    }
                )

    spread = surroundings.mapInPandas(windows, "hash bigint, doc_id bigint, start bigint, is_single boolean")
    several = spread.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return spread.where("is_single").join(several, "hash").select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_spans(docs: DataFrame, max_together: int = MAX_TOGETHER) -> DataFrame:
    """(doc_id, start, stop): spans that together cover every repeated byte; they may overlap."""
    runs = _runs(docs)
    anchors = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("extent").alias("least"), F.max("extent").alias("most"))
        .where("n > 1")
        .select("anchor", (F.col("least") != F.col("most")).alias("differs"))
    )
    again = landed(runs.join(anchors, "anchor"), "repeated-anchors")
    stop = F.col("start") + F.col("windows") - 1 + LENGTH
    # One run stands for all with its extent. Of those that occur once it is not yet known what repeats.
    extents = landed(
        again.where("differs")
        .groupBy("anchor", "extent")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows", "lead")).alias("run"))
        .select("anchor", "extent", "run.*", (F.col("n") == 1).alias("is_single")),
        "extents",
    )
    whole = again.join(extents.where("is_single").select("anchor", "extent"), ["anchor", "extent"], "left_anti")
    edges = extents.groupBy("anchor").agg(F.count("*").alias("n"), F.max("is_single").alias("open")).where("open")
    compared = landed(_surroundings(docs, extents.join(edges.select("anchor", "n"), "anchor").drop("extent", "n")), "surroundings")
    crowded = edges.where(F.col("n") > max_together).select("anchor")
    return (
        whole.select("doc_id", "start", stop.alias("stop"))
        .unionByName(_compared(compared.join(crowded, "anchor", "left_anti")))
        .unionByName(_compared_apart(compared.join(crowded, "anchor", "left_semi")))
    )


def _united(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.append(first[1:], True)]


def without_repeated_bytes(docs: DataFrame, max_together: int = MAX_TOGETHER) -> DataFrame:
    """Per document: bytes, bytes removed, maximal removed spans and a digest of the rest."""

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [_united(np.asarray(a), np.asarray(b)) for a, b in zip(batch["starts"], batch["stops"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "starts": [a for a, _ in spans], "stops": [b for _, b in spans]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in batch[["doc_id", "text", "starts", "stops"]].itertuples(index=False):
                data, kept, at = (text or "").encode(), [], 0
                spans = [] if starts is None else list(zip(starts, stops))
                for start, stop in spans:
                    kept.append(data[at:start])
                    at = stop
                rest = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(rest), len(spans), sha256(rest).hexdigest()))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in RESULT.split(", ")])

    spans = repeated_spans(docs, max_together).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    united = landed(spans.mapInPandas(unite, "doc_id bigint, starts array<bigint>, stops array<bigint>"), "repeated-spans")
    joined = docs.select("doc_id", "text").join(broadcast_if_small(united, MAX_BROADCAST_DOCS), "doc_id", "left")
    return joined.mapInPandas(cut, RESULT)
