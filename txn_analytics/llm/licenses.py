"""License notice detection using an exact set-similarity join in pure Spark SQL.

Each text is split into overlapping blocks of words. A block matches a template if it contains at least a given fraction
of the template's distinct words, in any order and across line breaks. Words are ordered by ascending corpus frequency,
and the prefix, length and positional filters of PPJoin (Xiao et al., 2008) prune the candidate (block, template) pairs
with no false negatives.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from txn_analytics.runtime import materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """A license label and the notice text that identifies it."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


# License names, matched as exact phrases.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Distinctive phrases from the standard notices of common licenses.
LICENSE_NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution License"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 Public Domain Dedication"),
    LicenseTemplate("gpl", "GNU GPL version"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    names: Sequence[LicenseTemplate] = LICENSE_NAMES,
    threshold: float = 0.85,
    stride: int = 32,
) -> DataFrame:
    """Detect license names and notices in each text, ignoring ASCII case. Return one row per input row, with:

    - ``doc_id`` and ``n_words``.
    - ``n_base``, the number of exact phrase matches of ``names``; ``first_word`` and ``last_word``, the minimum and
      maximum zero-based start offsets of those matches, or null; and ``base_labels``.
    - ``matches``: the block's start offset and the template's label for each pair with containment >= ``threshold``.
      Blocks start every ``stride`` words and are twice that long. For a longer template, such as a full license text,
      the stride is doubled until it fits, so every notice fits in a block and short ones still require nearby words.
    - ``labels``, the distinct labels of name and template matches, sorted and comma-separated; and ``score``, which
      is 1 for a name match, otherwise the highest containment of a template match, or 0 if there is none.

    Null text is treated as empty, and long text is not truncated. Rows with null or duplicate ids are scanned
    independently, and empty input gives empty output. Tied templates are all reported. Other columns are ignored,
    regardless of name.
    """
    if (
        stride < 1
        or not 0 < threshold <= 1
        or not all(template.words for template in (*templates, *names))
    ):
        raise ValueError(
            "templates and the stride need words, and the threshold must be above 0 and at most 1"
        )
    groups = _group_by_stride(templates, stride)
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    scanned = materialize(
        tokenized.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_name_matches(col("words"), names).alias("places"),
            *(
                _blocks(col("words"), group, step).alias(f"blocks_{step}")
                for step, group in groups.items()
            ),
        )
    )

    def match_templates(step: int) -> DataFrame:
        blocks = scanned.select(
            "row_id", posexplode(f"blocks_{step}").alias("block_no", "words")
        )
        match = struct(
            (col("block_no").cast("long") * step).alias("first_word"),
            "label",
            "containment",
        )
        return _containment_join(blocks, groups[step], threshold).select(
            "row_id", match.alias("match")
        )

    matches_by_row = reduce(DataFrame.union, map(match_templates, groups)).groupBy(
        "row_id"
    )
    matches = matches_by_row.agg(sort_array(collect_list("match")).alias("matches"))
    return (
        scanned.join(matches, "row_id", "left")
        .withColumn("matches", coalesce("matches", array()))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(places)) as n_base",
            "bigint(array_min(places.start)) as first_word",
            "bigint(array_max(places.start)) as last_word",
            "array_join(sort_array(array_distinct(places.label)), ',') as base_labels",
            "array_join(sort_array(array_union(places.label, matches.label)), ',') as labels",
            "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) as score",
            "matches",
        )
    )


def _group_by_stride(
    templates: Sequence[LicenseTemplate], min_stride: int
) -> dict[int, list[LicenseTemplate]]:
    """Group templates by the smallest stride ``min_stride * 2**k`` that is at least their word count."""
    groups = defaultdict(list)
    for template in templates:
        groups[
            min_stride << ((len(template.words) - 1) // min_stride).bit_length()
        ].append(template)
    return groups or {min_stride: []}


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted({word for template in templates for word in template.words})


def _find_name_matches(words: Column, names: Sequence[LicenseTemplate]) -> Column:
    """Return the start offset and label of every exact phrase match of a license name."""
    first_words = [name.words[0] for name in names]
    starts = array_compact(
        transform(words, lambda word, start: when(word.isin(first_words), start))
    )

    def match_names_at(start: Column) -> Column:
        matches = (
            when(
                F.slice(words, start + 1, len(name.words)) == lit(name.words),
                struct(start, lit(name.label)),
            )
            for name in names
        )
        return array(*matches).cast("array<struct<start: int, label: string>>")

    return array_compact(flatten(transform(starts, match_names_at)))


def _blocks(words: Column, templates: Sequence[LicenseTemplate], stride: int) -> Column:
    """Return each block's distinct words, limited to the template vocabulary since no others can add to an overlap."""
    vocabulary = _build_vocabulary(templates)
    starts = sequence(lit(1), greatest(size(words) - stride, lit(1)), lit(stride))
    return transform(
        starts,
        lambda start: array_distinct(
            F.filter(
                F.slice(words, start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        ),
    )


def _containment_join(
    blocks: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return one row per matching (block, template) pair, with the template's label and the containment score."""
    frequencies = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    # A word's token id is its 1-based position in this list, so the rarest word has the highest id.
    by_frequency = sorted(
        _build_vocabulary(templates), key=lambda word: -frequencies.get(word, 0)
    )
    token_ids = {word: token for token, word in enumerate(by_frequency, start=1)}
    token_sets = [
        sorted({token_ids[word] for word in template.words}, reverse=True)
        for template in templates
    ]
    required_overlaps = [
        max(math.ceil(threshold * len(tokens) - 1e-9), 1) for tokens in token_sets
    ]
    min_overlap = min(required_overlaps, default=1)

    entries = [
        struct(*map(lit, entry))
        for entry in zip((t.label for t in templates), token_sets, required_overlaps)
    ]
    template_array = array(*entries).cast(
        "array<struct<label: string, template: array<bigint>, need: int>>"
    )
    prefix_index = (
        blocks.sparkSession.range(1)
        .select(inline(template_array))
        .selectExpr(
            "*",
            "posexplode(slice(template, 1, size(template) - need + 1)) as (template_place, token)",
        )
    )
    ranking = lit(by_frequency).cast("array<string>")
    tokens = sort_array(
        transform("words", lambda word: array_position(ranking, word)), asc=False
    )
    probes = (
        blocks.filter(size("words") >= min_overlap)
        .select("row_id", "block_no", tokens.alias("block"))
        .selectExpr(
            "*",
            f"posexplode(slice(block, 1, size(block) - {min_overlap - 1})) as (block_place, token)",
        )
    )
    length_filter = "size(block) >= need"
    positional_filter = (
        "least(size(block) - block_place, size(template) - template_place) >= need"
    )
    # Verify each pair only at its first common token, which avoids a shuffle to deduplicate pairs.
    is_first_common_token = "not arrays_overlap(slice(block, 1, block_place), slice(template, 1, template_place))"
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter(f"{length_filter} and {positional_filter} and {is_first_common_token}")
        .withColumn("overlap", size(array_intersect("block", "template")))
        .filter("overlap >= need")
        .selectExpr(
            "row_id", "block_no", "label", "overlap / size(template) as containment"
        )
    )
