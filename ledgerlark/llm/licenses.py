"""Licence notices in documents, found by diagonal voting over word pairs.

Every rolling word pair of a text is hashed and joined to the places of the
same pair in known notices. A pair votes for its offset: the place in the text
minus the place in the notice. A copied notice puts all its votes on one offset
("diagonal"), or on neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table, text_or_empty

#: Short phrases that must stand word by word; the label that each one gives.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notices, short ones word by word and long ones with small changes.
NOTICES = {
    "apache license": "apache",
    "apache software foundation": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
#: Notices of at least this many words may differ in a few words.
LONG_NOTICE = 8
#: Share of a long notice's word pairs that must be found.
LEAST_SHARE = 0.8
#: Votes that a diagonal of a long notice needs to count, and words that neighbours may be apart.
LEAST_VOTES, MOST_SHIFT = 2, 3

#: What separates words: all of ASCII but digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_pairs(spark: SparkSession) -> DataFrame:
    """(notice, label, is_base, n_pairs, place, pair): the word pairs of all notices.

    One more row with notice -1 and a null place answers the row that every
    text sends for itself. The table is as small as the notices above.
    """
    notices = [(text, label, True) for text, label in BASE_PHRASES.items()]
    notices += [(text, label, False) for text, label in NOTICES.items()]
    rows = [
        (number, label, is_base, len(words) - 1, place, *words[place : place + 2])
        for number, (text, label, is_base) in enumerate(notices)
        for words in [text.split()]
        for place in range(len(words) - 1)
    ]
    rows.append((-1, None, False, 0, None, None, None))
    columns = "notice int, label string, is_base boolean, n_pairs int, place int, a string, b string"
    return spark.createDataFrame(rows, columns).select("*", F.xxhash64("a", "b").alias("pair")).drop("a", "b")


def votes(frame: DataFrame) -> DataFrame:
    """One row per text, notice and diagonal with its votes, and one with notice -1 per text."""
    words = f"array_remove(split(lower(text), '{SEPARATORS}'), '')".replace("\\", "\\\\")
    pairs = """
        posexplode(concat(array(xxhash64(null, null)),
            zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b)))) as (at, pair)
    """
    sent = (
        frame.select("*", F.expr(words).alias("words"))
        .selectExpr("row", "id", "size(words) as n_words", pairs)
    )
    hits = sent.join(F.broadcast(notice_pairs(frame.sparkSession)), "pair")
    return hits.groupBy(
        "row", "id", "n_words", "notice", "label", "is_base", "n_pairs",
        F.expr("at - 1 - place").alias("diagonal"),
    ).agg(
        F.count("*").alias("votes"),
        F.expr("min(at) - 1").alias("start"),
        F.max("at").alias("end"),
    )


def verified_spans(diagonals: DataFrame) -> DataFrame:
    """The diagonals merged with their neighbours, with ``found``: whether they make up a notice.

    Short notices stand on one diagonal with all their pairs. Long ones need
    most of their pairs on neighbouring diagonals, within about their length.
    """
    is_long = f"n_pairs >= {LONG_NOTICE - 1}"
    of_notice = "over (partition by row, notice order by diagonal)"
    kept = diagonals.where(f"notice < 0 or votes = n_pairs or ({is_long} and votes >= {LEAST_VOTES})")
    merged = (
        kept.selectExpr("*", f"diagonal - lag(diagonal) {of_notice} as gap")
        .selectExpr("*", f"sum(if({is_long} and gap <= {MOST_SHIFT}, 0, 1)) {of_notice} as span")
        .groupBy("row", "id", "n_words", "notice", "label", "is_base", "n_pairs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
    )
    near_length = f"end - start <= n_pairs + {2 * MOST_SHIFT}"
    return merged.withColumn(
        "found", F.expr(f"notice >= 0 and votes >= {LEAST_SHARE} * n_pairs and {near_length}")
    )


def find_notices(frame: DataFrame, key: str = "doc_id") -> DataFrame:
    """Licence notices of every row: counts and places of the base phrases, and all labels.

    ``score`` is the best share of a notice's word pairs that was found, 0
    without any notice. A null or empty text has no words and no notice. Each
    row is judged by itself, also when rows repeat or keys are null or equal.
    """
    texts = frame.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), text_or_empty("text").alias("text")
    )
    base = "found and is_base"
    labels = "coalesce(array_join(array_sort(collect_set(label) filter (where {})), ','), '')"
    return (
        verified_spans(votes(texts))
        .groupBy("row", F.col("id").alias(key), F.col("n_words").cast("long").alias("n_words"))
        .agg(
            F.expr(f"count_if({base})").alias("n_base"),
            F.expr(f"cast(min(start) filter (where {base}) as bigint)").alias("first_word"),
            F.expr(f"cast(max(start) filter (where {base}) as bigint)").alias("last_word"),
            F.expr(labels.format(base)).alias("base_labels"),
            F.expr(labels.format("found")).alias("labels"),
            F.expr("coalesce(max(least(votes / n_pairs, 1D)) filter (where found), 0D)").alias("score"),
        )
        .drop("row")
    )


def document_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in every document."""
    return find_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
