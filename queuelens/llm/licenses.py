"""License mentions and license texts in documents, by diagonal voting.

Every pair of neighbouring words of a document that also stands in a template
votes for the offset between the two places.  Votes for the same offset lie on
a diagonal: a template that stands in the text word by word puts all of its
votes on one.  Words that were added or left out move the rest of the template
to a neighbouring diagonal, so neighbours are merged.  A notice is verified by
the different places of its template that were found on them: a phrase that is
repeated many times votes often, but always for the same few places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: License names, found word by word, and their labels.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Opening passages of license texts and notices, found with small changes too, and their labels.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]
#: Separators of words, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals up to this far apart belong together; a notice counts from this share of its word pairs on.
NEAR, COVERED = 6, 0.6


def _words(text: Column) -> Column:
    """Words of a text.  Letters beyond A-Z are lower-cased too, which moves no word's border."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Hashes of each word with the next, and null for the last word."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _templates(spark: SparkSession) -> DataFrame:
    """Template positions by word-pair hash: a few hundred rows."""
    rows = [(k, label, k < len(PHRASES), text) for k, (text, label) in enumerate(PHRASES + NOTICES)]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, template_text string")
    words = _words(F.col("template_text"))
    pairs = F.slice(_grams(words), F.lit(1), F.size(words) - 1)
    return table.select("template", "label", "phrase", (F.size(words) - 1).alias("pairs"), F.posexplode(pairs).alias("place", "gram"))


def license_labels(docs: DataFrame) -> DataFrame:
    """Labels of the licenses that each document names or quotes.

    Returns one row per input row, also where rows share a ``doc_id`` or have
    none: ``doc_id``, ``n_words``, ``n_base`` (places where a license's name
    stands), ``first_word`` and ``last_word`` (smallest and largest of them,
    counted from 0), ``base_labels``, ``labels`` (those of quoted notices too;
    both sorted and comma-joined) and ``score`` (share of the best template
    that was found, 1 for a name).  Null text has no words.
    """
    templates = F.broadcast(_templates(docs.sparkSession))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    grams = numbered.select("row", "doc_id", F.posexplode_outer(_grams(_words(F.col("text")))).alias("word", "gram"))
    # The last word has no pair; its row tells the number of words and keeps documents without a vote.
    votes = grams.join(templates, "gram", "left").where("gram is null or template is not null").repartition("row")
    diagonals = votes.groupBy("row", "template", "label", "phrase", "pairs", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("gram").isNull(), F.coalesce(F.col("word") + 1, F.lit(0)))).alias("n_words"),
        F.collect_list("place").alias("places"),
    )
    band = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, NEAR)
    merged = F.when(F.col("phrase"), F.col("places")).otherwise(F.array_distinct(F.flatten(F.collect_list("places").over(band))))
    found = diagonals.withColumn("share", F.size(merged) / F.col("pairs"))
    named = F.col("phrase") & (F.col("share") == 1)
    quoted = named | ~F.col("phrase") & (F.col("share") >= COVERED)
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(F.when(named, F.col("label"))).alias("base_labels"),
        joined(F.when(quoted, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(quoted, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
