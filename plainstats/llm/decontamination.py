"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, the units after them, and names (words with a
capital) turn into typed placeholders. Windows of five template words of the
documents are joined by hash with those of the benchmark. A window that matches
at a different distance from the start of the question belongs to another
alignment; within one alignment the slots must be consistent, that is, each
value of the question must stand for one value of the document throughout.
Capitals alone tell names, so the plain words in lower case are compared as well:
a copy in other letter case has other templates but the same words.
A document is contaminated when consistent alignments cover at least
``min_share`` of the question's windows.

Questions under five words match nothing: they cannot be told from ordinary
prose. Null and empty texts match nothing. Repeated rows of a document or of a
question count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plainstats.llm.landing import landed
from plainstats.llm.native_words import exploded_windows, window_hashes
from plainstats.llm.sizes import broadcast_if_small

WINDOW_WORDS = 5
MIN_SHARE = 0.8

#: Benchmark windows that are broadcast at most, 24 bytes each.
MAX_BROADCAST_WINDOWS = 2_000_000

#: Written units of length, weight, volume, time, temperature, share and money.
UNITS = (
    "mm", "cm", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres",
    "mg", "kg", "gram", "grams", "kilogram", "kilograms", "ounce", "ounces", "pound", "pounds", "ton", "tons",
    "ml", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "degrees", "percent",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "usd", "eur",
)

#: Each word of a template is one word of the text, so places in both agree.
NUMBER, UNIT, NAME = "0", "%", "~"
_SEPARATORS = f"[^\\p{{L}}0-9{UNIT}{NAME}]+"


def spaced(text: Column) -> Column:
    """``text`` with every number as one word of its own: ``1,200.5kg`` becomes ``12005 kg``."""
    numbers = F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "")
    return F.regexp_replace(numbers, f"(?<=[0-9])(?=(?:{'|'.join(UNITS)})\\b)", " ")


def template(text: Column) -> Column:
    """``text``, spaced, in lower case with placeholders for numbers, units after them, and names."""
    numbers = F.regexp_replace(text, "[0-9]+", NUMBER)
    units = F.regexp_replace(numbers, f"(?<={NUMBER} )(?:{'|'.join(UNITS)})\\b", UNIT)
    return F.lower(F.regexp_replace(units, "(?<!\\p{L})\\p{Lu}\\p{L}*", NAME))


def text_windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, window): hashed runs of template words and of plain words, by first word.

    Where both are the same there is one row. ``text`` must be spaced.
    """

    def hashes(words: Column) -> Column:
        return F.transform(F.split(words, _SEPARATORS), lambda word: F.xxhash64(word))

    text = F.col("text")
    hashed = texts.select(key, hashes(template(text)).alias("slots"), hashes(F.lower(text)).alias("plain"))
    both = hashed.select(
        key,
        window_hashes(F.col("slots"), WINDOW_WORDS).alias("slots"),
        window_hashes(F.col("plain"), WINDOW_WORDS).alias("plain"),
    )
    others = F.transform("plain", lambda window, k: F.when(~window.eqNullSafe(F.get("slots", k)), window))
    joined = both.select(key, F.size("slots").alias("n"), F.concat("slots", others).alias("windows"))
    place = F.col("place")
    return exploded_windows(joined, "windows", key, "n").select(
        key, F.when(place < F.col("n"), place).otherwise(place - F.col("n")).alias("place"), "window"
    )


def _words(text: Column) -> Column:
    return F.split(text, _SEPARATORS)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a question of ``benchmark`` (``item_id``, ``text``).

    Returns ``(doc_id, item_id, share, n_slots, n_changed)``: the share of the
    question's windows found, its slots, and those with another value.
    """
    trimmed = F.regexp_replace("text", "^[^\\p{L}0-9]+|[^\\p{L}0-9]+$", "")
    items = benchmark.select("item_id", spaced(trimmed).alias("text"))
    texts = docs.select("doc_id", spaced(F.col("text")).alias("text"))
    questions = text_windows(items, "item_id").withColumnRenamed("place", "item_place").distinct()
    sizes = questions.groupBy("item_id").agg(F.count_distinct("item_place").alias("n_windows"))
    shifts = landed(
        text_windows(texts, "doc_id")
        .join(broadcast_if_small(landed(questions, "question-windows"), MAX_BROADCAST_WINDOWS), "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places")),
        "matched-windows",
    )
    # Slots can only take windows away, so the words are looked up where enough were found.
    n_found = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    near = shifts.groupBy("doc_id", "item_id").agg(n_found.alias("n")).join(sizes, "item_id").where(F.col("n") >= min_share * F.col("n_windows"))
    near = landed(shifts.join(near.drop("n"), ["doc_id", "item_id"]), "near-leaks")
    held = texts.join(near.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words(F.lower("text")).alias("found"))
    asked = items.select("item_id", _words(template(F.col("text"))).alias("slot"), _words(F.lower("text")).alias("asked"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda place: F.sequence(place, place + WINDOW_WORDS - 1))))
    words = F.transform(
        covered,
        lambda place: F.struct(
            (F.get("slot", place) != F.get("asked", place)).alias("is_slot"),
            F.get("asked", place).alias("asked"),
            F.get("found", place + F.col("shift")).alias("found"),
        ),
    )
    slots = F.array_distinct(F.filter(words, lambda word: word["is_slot"]))
    aligned = near.join(held, "doc_id").join(asked, "item_id").select("doc_id", "item_id", "n_windows", "places", slots.alias("slots"))
    values = F.array_distinct(F.transform("slots", lambda slot: slot["asked"]))
    found = aligned.where(F.size("slots") == F.size(values)).groupBy("doc_id", "item_id", "n_windows").agg(
        n_found.alias("n_found"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots")
    )
    share = F.col("n_found") / F.col("n_windows")
    return found.where(share >= min_share).select(
        "doc_id",
        "item_id",
        share.alias("share"),
        F.size("slots").alias("n_slots"),
        F.size(F.filter("slots", lambda slot: slot["asked"] != slot["found"])).alias("n_changed"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no question of ``benchmark``."""
    return docs.join(contaminated(docs, benchmark, min_share).select("doc_id").distinct(), "doc_id", "left_anti")
