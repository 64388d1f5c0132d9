"""Detect license notices in text using an exact set-similarity join against templates.

Each text is split into overlapping blocks of words, sized per template. Blocks and templates are tokenized
into two-word shingles, so matching respects word order but tolerates line wrapping, punctuation and small
edits. A block matches when it contains at least a threshold fraction of the template's distinct tokens.
Tokens are ordered by corpus frequency, and the prefix, length and positional filters of Xiao et al. (2008)
prune blocks with no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.folders import ensure_checkpoint_dir

# Only non-alphanumeric ASCII characters separate words.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# License names, matched as exact phrases, and their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, standard notice text) pairs. Each Creative Commons term adds its own label.
NOTICES = [
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
        "See the NOTICE file distributed with this work for additional information regarding copyright "
        "ownership.",
    ),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "boost",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
        "and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-nc", "Attribution-NonCommercial"),
    ("cc-nc", "CC BY-NC"),
    ("cc-nd", "Attribution-NoDerivatives"),
    ("cc-nd", "Licensed under CC BY-ND"),
    ("cc-sa", "Attribution-ShareAlike"),
    ("cc-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License",
    ),
    ("epl", "SPDX-License-Identifier: EPL"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
]


def tokenize_words(text: str) -> Column:
    """Split a text column into lowercase words.

    Lowercasing characters outside A-Z does not change word boundaries or create license name matches.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per adjacent word pair, with its ``position`` and ``shingle`` hash."""
    words = F.col("words")
    position = F.col("position")
    exploded_positions = F.posexplode(
        F.array_repeat(F.lit(0), F.size(words) - 1)
    ).alias("position", "slot")
    return df.select("*", exploded_positions).withColumn(
        "shingle", F.xxhash64(words[position], words[position + 1])
    )


def find_notices(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find every block that contains at least a ``threshold`` fraction of a notice's distinct shingles.

    ``notices`` holds (label, text) pairs. For a notice of n words, blocks have a stride of n + n // 4 + 1
    words and span two strides, so a copy with 25% more words still fits in one block.
    Returns doc_id, text_hash (the text's xxhash64, which distinguishes rows with the same id), notice_no,
    label, block_start (zero-based word offset) and containment.

    Null or empty texts and notices shorter than two words never match. Texts are never truncated.
    Duplicate rows count once, and null is treated as a regular id. Other columns are ignored,
    and empty input gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    tokenized_docs = docs.select(doc_key, tokenize_words("text").alias("words"))

    # Every table broadcast below has at most one row per word in the notices.
    notice_rows = [(notice_no, *notice) for notice_no, notice in enumerate(notices)]
    notice_texts = spark.createDataFrame(
        notice_rows, "notice_no int, label string, wording string"
    )
    notice_shingles = (
        explode_shingles(notice_texts.withColumn("words", tokenize_words("wording")))
        .withColumn("stride", F.floor(F.size("words") * 1.25 + 1).cast("int"))
        .select("notice_no", "label", "stride", "shingle")
        .distinct()
    )
    vocabulary = notice_shingles.select("shingle").distinct()
    # A token is a (corpus frequency, shingle) struct, so tokens sort by ascending frequency.
    token_lookup = (
        explode_shingles(tokenized_docs)
        .select("shingle")
        .join(F.broadcast(vocabulary), "shingle")
        .unionByName(vocabulary)
        .groupBy("shingle")
        .agg(F.struct(F.count("*").alias("frequency"), "shingle").alias("token"))
        .checkpoint()
    )
    min_overlap = F.col("needed")
    tokens = F.col("tokens")
    templates = (
        notice_shingles.join(F.broadcast(token_lookup), "shingle")
        .groupBy("notice_no", "label", "stride")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .withColumn("needed", F.ceil(F.size(tokens) * threshold - 1e-9).cast("int"))
        .checkpoint()
    )

    # Prefix filter: a matching block must contain one of the template's size - min_overlap + 1 rarest tokens.
    prefix = F.slice(tokens, 1, F.size(tokens) - min_overlap + 1)
    prefixes = templates.select(
        "notice_no", "stride", F.explode(prefix["shingle"]).alias("shingle")
    )
    stride = F.col("stride")
    block_start = F.col("block_start")
    aligned_start = F.col("position") - F.col("position") % stride
    candidates = (
        explode_shingles(tokenized_docs)
        .join(F.broadcast(prefixes), "shingle")
        .withColumn(
            "block_start", F.explode(F.array(aligned_start - stride, aligned_start))
        )
        .filter(block_start >= 0)
        .withColumn("words", F.slice("words", block_start + 1, 2 * stride))
        .select("key", "notice_no", "block_start", "words")
    )
    blocks = (
        explode_shingles(candidates)
        .join(F.broadcast(token_lookup), "shingle")
        .groupBy("key", "notice_no", "block_start")
        .agg(F.sort_array(F.collect_set("token")).alias("block"))
    )

    # Length filter, then positional filter: both sides need min_overlap tokens from the first shared token on.
    block = F.col("block")
    first_shared = F.get(F.array_intersect(prefix, block), 0)
    suffix_lengths = [
        F.size(side) - F.array_position(side, first_shared) + 1
        for side in (block, tokens)
    ]
    overlap = F.size(F.array_intersect(tokens, block))
    return (
        blocks.join(F.broadcast(templates), "notice_no")
        .filter(F.size(block) >= min_overlap)
        .filter(F.least(*suffix_lengths) >= min_overlap)
        .filter(overlap >= min_overlap)
        .select(
            "key.*",
            "notice_no",
            "label",
            "block_start",
            (overlap / F.size(tokens)).alias("containment"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for license names and notices, and label each row.

    ``n_base`` counts the license name matches, ``first_word`` and ``last_word`` are their minimum and
    maximum start offsets, and ``base_labels`` lists their labels. ``labels`` also includes notice labels.
    ``score`` is 1 if a name matches, otherwise the highest notice containment, or 0 if nothing matches.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    notice_summary = (
        find_notices(docs)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.collect_set("label").alias("noticed"),
            F.max("containment").alias("containment"),
        )
    )

    words = F.col("words")
    name_matches = F.col("places")

    def find_name_matches(name: str, label: str) -> Column:
        name_words = name.split()
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: (words[pos] == name_words[0])
            & (F.slice(words, pos + 1, len(name_words)) == F.lit(name_words)),
        )
        matches = F.transform(
            starts,
            lambda pos: F.struct(pos.alias("start"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains(words, name_words[-1]), matches).otherwise(
            F.array()
        )

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    name_summary = (
        docs.select("doc_id", doc_key, tokenize_words("text").alias("words"))
        .withColumn(
            "places",
            F.concat(
                *[
                    find_name_matches(name, label)
                    for name, label in LICENSE_NAMES.items()
                ]
            ),
        )
        .select(
            "doc_id",
            "key",
            F.size(words).cast("long").alias("n_words"),
            F.size(name_matches).cast("long").alias("n_base"),
            F.array_min(name_matches["start"]).cast("long").alias("first_word"),
            F.array_max(name_matches["start"]).cast("long").alias("last_word"),
            F.array_distinct(name_matches["label"]).alias("named"),
        )
    )
    all_labels = F.array_union("named", F.coalesce("noticed", F.array()))
    return name_summary.join(notice_summary, "key", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("named"), ",").alias("base_labels"),
        F.array_join(F.sort_array(all_labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )
