"""Find licence notices in documents.

A document holds a notice when most of the notice's word shingles occur in it.
The shingles of all notices are few, so those of the documents are compared with
them directly, and each notice is counted for itself: a short one is found
beside, inside or between others. Where a notice stands is told by overlapping
windows three times its length.

Null and empty texts hold no notice. Repeated rows of a document count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.llm.native_words import exploded_windows, split_words, window_hashes

SHINGLE_WORDS = 5

#: Short notices and standard headers of public licences, by SPDX-like name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 sentence": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _shingles(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, shingle): hashed runs of five lower-case words, by first word."""
    words = texts.select(key, split_words(F.lower("text"), "[^\\p{L}\\p{N}]").alias("words"))
    hashed = words.select(key, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windows = hashed.select(key, window_hashes(F.col("hashes"), SHINGLE_WORDS).alias("shingles"))
    return exploded_windows(windows, "shingles", key).withColumnRenamed("window", "shingle")


def _notice_table(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("notice"), F.lit(v).alias("text")) for k, v in notices.items()])
    return spark.range(1).select(F.inline(rows))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, min_share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``min_share`` of a notice's shingles.

    Returns ``(doc_id, notice, share, first_word, last_word)``; the last two
    bound the words that hold the notice, all copies of it included. Notices
    under five words match nothing. ``notices`` comes with the call, so it is
    small, and its shingles are broadcast.
    """
    table = _notice_table(docs.sparkSession, notices or NOTICES)
    shingles = _shingles(table, "notice").select("notice", "shingle").distinct()
    sizes = shingles.groupBy("notice").agg(F.count("*").alias("size"))
    known = shingles.join(F.broadcast(sizes), "notice")

    last = F.floor(F.col("place") / F.col("size")).cast("long")
    in_windows = (
        _shingles(docs.select("doc_id", "text"), "doc_id")
        .join(F.broadcast(known), "shingle")
        .select("doc_id", "notice", "size", "place", "shingle", F.explode(F.array(last, last - 1, last - 2)).alias("window"))
    )
    windows = in_windows.groupBy("doc_id", "notice", "size", "window").agg(
        F.collect_set("shingle").alias("shingles"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    # A notice in scattered parts fills no window; all its parts bound it then.
    is_full = F.size("shingles") >= min_share * F.col("size")
    held = windows.groupBy("doc_id", "notice", "size").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("shingles")))).alias("found"),
        F.coalesce(F.min(F.when(is_full, F.col("first"))), F.min("first")).alias("first"),
        F.coalesce(F.max(F.when(is_full, F.col("last"))), F.max("last")).alias("last"),
    )
    share = F.col("found") / F.col("size")
    return held.where(share >= min_share).select(
        "doc_id",
        "notice",
        share.alias("share"),
        F.col("first").cast("long").alias("first_word"),
        (F.col("last") + SHINGLE_WORDS - 1).cast("long").alias("last_word"),
    )
