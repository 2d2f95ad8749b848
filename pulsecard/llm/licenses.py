"""License notice detection using phrase matching and an exact set-similarity join with templates.

Texts are split into blocks with 50% overlap, so that any notice fits entirely within one block. A
block matches a template if it contains a given fraction of the template's tokens (word bigrams).
The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):
tokens are ordered by ascending corpus frequency, and a block and a template become a candidate pair
only if they share a token in the template's prefix and pass the length and positional filters.
These filters produce no false negatives, and each candidate's overlap is then verified exactly.

The texts are read once. Tokens that appear in no template cannot contribute to an overlap, so the
scan drops them. The templates are passed as a parameter, which bounds the data sent to every task.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from pulsecard.functions.literals import typed_literal
from pulsecard.llm.arrays import enumerate_runs, to_list_array
from pulsecard.llm.batches import map_texts
from pulsecard.llm.rows import text_of
from pulsecard.llm.words import Tokens, WordOffsets
from pulsecard.sources.schemas import create_inline_table
from pulsecard.sources.scratch import materialize

MIN_CONTAINMENT = 0.8
BLOCK_WORDS = 128
TOKEN_WORDS = 2

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs with the wording typically used to grant or name each license.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "the Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "under the MIT License"),
    ("mpl", "the Mozilla Public License"),
    (
        "proprietary",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_PHRASE_TYPE = pa.struct({"label": pa.string(), "first_word": pa.int64()})
_BLOCK_TYPE = pa.struct({"first_word": pa.int64(), "tokens": pa.list_(pa.int32())})
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(_PHRASE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
    block_words: int = BLOCK_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists (label, first_word) for every phrase match, and ``notices`` lists
    (first_word, label, containment) for every matching block and template, both in text order.
    Words are runs of digits, lowercased ASCII letters and non-ASCII characters, and are indexed
    from 0. The block size is raised to twice the longest template if ``block_words`` is smaller.

    Null and empty texts have no words, and texts are never truncated. Rows are processed
    independently, so null ids and duplicates are preserved. A single-word template never matches.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    template_words = _tokenize(
        pa.array([template_text for _, template_text in templates], pa.string())
    )
    tokens = template_words.shingles(TOKEN_WORDS)
    vocabulary, token_ids = np.unique(tokens.hashes, return_inverse=True)
    token_sets = [
        np.unique(ids) for ids in np.split(token_ids, np.cumsum(tokens.counts))[:-1]
    ]
    stride = max(block_words // 2, template_words.counts.max(initial=1))

    scan = map_texts(
        partial(_scan_texts, phrases, pd.Index(vocabulary), stride),
        _SCAN_RESULT_TYPE,
        text_of(text),
    )
    scanned_df = docs.select(col(doc_id).alias("id"), scan.alias("scan"))
    # The generated row ids are stable only after they are materialized.
    scanned_df = scanned_df.select(
        monotonically_increasing_id().alias("row"), "id", "scan.*"
    )
    scanned_df = materialize(scanned_df, "license-scan")
    labeled_token_sets = [
        (label, ids) for (label, _), ids in zip(templates, token_sets, strict=True)
    ]
    blocks = scanned_df.select("row", inline("blocks"))
    notice = struct("first_word", "label", "containment")
    notices = (
        _containment_join(blocks, labeled_token_sets, len(vocabulary), min_containment)
        .groupBy("row")
        .agg(sort_array(collect_list(notice)).alias("notices"))
    )
    return scanned_df.join(notices, "row", "left").select(
        col("id").alias(doc_id),
        "n_words",
        "phrases",
        coalesce("notices", F.array()).alias("notices"),
    )


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, np.ndarray]],
    vocab_size: int,
    min_containment: float,
) -> DataFrame:
    """Return one row per (block, template) pair whose containment is at least ``min_containment``."""
    frequency = np.zeros(vocab_size, np.int64)
    for token, count in (
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    ):
        frequency[token] = count
    ranks = np.argsort(np.argsort(frequency, kind="stable"))

    template_rows = [
        (
            label,
            sorted(ranks[token_ids].tolist()),
            math.ceil(min_containment * len(token_ids) - 1e-9),
        )
        for label, token_ids in templates
    ]
    schema = {"label": "string", "wanted": "array<int>", "needed": "int"}
    required_overlap = col("needed")
    tokens = col("tokens")
    template_tokens = col("wanted")
    prefix = F.slice(template_tokens, 1, size(template_tokens) - required_overlap + 1)
    prefixes = create_inline_table(blocks.sparkSession, template_rows, schema).select(
        "*", posexplode(prefix).alias("wanted_at", "token")
    )

    rank_lookup = typed_literal(ranks.tolist(), "array<int>")
    min_overlap = min((row[-1] for row in template_rows), default=1)
    probes = (
        blocks.where(size(tokens) >= min_overlap)
        .withColumn(
            "tokens", sort_array(transform(tokens, lambda token: rank_lookup[token]))
        )
        .select("*", posexplode(F.slice(tokens, 1, size(tokens) - min_overlap + 1)))
        .withColumnRenamed("col", "token")
    )
    max_overlap = least(
        size(tokens) - col("pos"), size(template_tokens) - col("wanted_at")
    )
    shared_tokens = array_intersect(tokens, template_tokens)
    # Keep each pair only at its first shared token, which deduplicates without a shuffle.
    is_match = (size(shared_tokens) >= required_overlap) & (
        array_min(shared_tokens) == col("token")
    )
    return (
        probes.join(broadcast(prefixes), "token")
        .where(
            (size(tokens) >= required_overlap)
            & (max_overlap >= required_overlap)
            & is_match
        )
        .withColumn("containment", size(shared_tokens) / size(template_tokens))
    )


def _tokenize(texts: pa.Array) -> Tokens:
    return WordOffsets(pc.ascii_lower(texts)).tokens()


def _scan_texts(
    phrases: Mapping[str, str], vocabulary: pd.Index, stride: int, texts: pa.Array
) -> pa.Array:
    words = _tokenize(texts)
    fields = [
        words.counts,
        _find_phrase_positions(words, phrases),
        _build_token_blocks(words, vocabulary, stride),
    ]
    return pa.StructArray.from_arrays(fields, _SCAN_RESULT_TYPE.names)


def _find_phrase_positions(words: Tokens, phrases: Mapping[str, str]) -> pa.Array:
    text_indices, positions = enumerate_runs(words.counts)
    matches_by_text: list[list[tuple[str, int]]] = [[] for _ in words.counts]
    for phrase, label in phrases.items():
        phrase_hashes = _tokenize(pa.array([phrase])).hashes
        starts = np.flatnonzero(np.isin(words.hashes, phrase_hashes[:1]))
        starts = starts[
            positions[starts] + len(phrase_hashes) <= words.counts[text_indices[starts]]
        ]
        for offset, word_hash in enumerate(phrase_hashes):
            starts = starts[words.hashes[starts + offset] == word_hash]
        for start in starts:
            matches_by_text[text_indices[start]].append((label, positions[start]))
    sorted_matches = [
        sorted(matches, key=lambda match: match[::-1]) for matches in matches_by_text
    ]
    return pa.array(sorted_matches, pa.list_(_PHRASE_TYPE))


def _build_token_blocks(words: Tokens, vocabulary: pd.Index, stride: int) -> pa.Array:
    """Return, for each text, the blocks that contain vocabulary tokens, with those tokens' ids."""
    tokens = words.shingles(TOKEN_WORDS)
    token_ids = vocabulary.get_indexer(tokens.hashes)
    text_indices, positions, known_ids = (
        array[token_ids >= 0] for array in (*enumerate_runs(tokens.counts), token_ids)
    )
    block_starts = positions // stride * stride
    block_tokens = [
        np.column_stack([text_indices, starts, known_ids])
        for starts in (np.maximum(block_starts - stride, 0), block_starts)
    ]
    block_tokens = np.unique(np.concatenate(block_tokens), axis=0)
    blocks, sizes = np.unique(block_tokens[:, :2], axis=0, return_counts=True)
    fields = [blocks[:, 1], to_list_array(block_tokens[:, 2], sizes)]
    blocks_per_text = np.bincount(blocks[:, 0], minlength=len(words.counts))
    return to_list_array(
        pa.StructArray.from_arrays(fields, _BLOCK_TYPE.names), blocks_per_text
    )
