"""License scans: which documents state a license, and which one.

Plain names of licenses are found as phrases.  Notices that are worded or
wrapped otherwise are found by an exact set-similarity join of text blocks with
notice templates: a block matches if it holds a given share of a template's
different words, in any order.  Words are ordered by the number of documents
that hold them, rarest first.  A block that matches shares one of the first
words of the template, and one of its own first words, so only blocks with such
words are compared (prefix filter); blocks with too few words of templates are
not (length filter), nor are those where too few words are left after the shared
one (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.common import read_columns, text_or_empty, without
from gale.llm.decontamination import words_of

# Names of licenses and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Labels and words of license notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("gpl", "licensed under the GPL"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
# Share of a template's different words that a text block must hold.
CONTAINMENT = 0.85
# Blocks have so many words and start at every half block, so each notice of up to half a block lies whole in one.
BLOCK_WORDS = 64


class TemplateIndex:
    """Templates by the words that a matching text block must share one of."""

    def __init__(self, templates, frequency: dict[bytes, int], containment: float):
        words = [sorted(set(words_of(text)), key=lambda w: (frequency.get(w, 0), w)) for _, text in templates]
        everywhere = sorted({w for found in words for w in found}, key=lambda w: (frequency.get(w, 0), w))
        self.order = {w: i for i, w in enumerate(everywhere)}
        self.templates = [(label, frozenset(self.order[w] for w in found), max(1, math.ceil(containment * len(found))))
                          for (label, _), found in zip(templates, words, strict=True) if found]
        self.prefixes: dict[int, list[tuple[int, int]]] = {}
        for number, (_, members, least) in enumerate(self.templates):
            for place, word in enumerate(sorted(members)[:len(members) - least + 1]):
                self.prefixes.setdefault(word, []).append((number, place))
        self.starters = {w for w, i in self.order.items() if i in self.prefixes}

    def matches(self, block: list[bytes]) -> list[tuple[str, float]]:
        """Labels of all templates that the block holds, with the share of their words."""
        held = sorted({self.order[w] for w in block if w in self.order})
        compared, found = set(), []
        for place, word in enumerate(held):
            for number, template_place in self.prefixes.get(word, ()):
                label, members, least = self.templates[number]
                left = min(len(members) - template_place, len(held) - place)
                if number in compared or len(held) < least or place > len(held) - least or left < least:
                    continue
                compared.add(number)
                shared = len(members.intersection(held))
                if shared >= least:
                    found.append((label, shared / len(members)))
        return found


def word_frequencies(docs: DataFrame, templates=TEMPLATES) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; one row a word reaches the driver."""
    wanted = {w for _, text in templates for w in words_of(text)}

    def counted(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    rows = docs.select(text_or_empty("text")).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}


def _search(column: Column, phrases: dict[str, str], index: TemplateIndex) -> Column:
    half = BLOCK_WORDS // 2
    named = {}
    for phrase, label in phrases.items():
        words = words_of(phrase)
        named.setdefault(words[0], []).append((words, label))
    interesting = index.starters | set(named)

    @F.arrow_udf("n_words long, places array<struct<word:long,label:string>>, notices array<struct<word:long,label:string,share:double>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            places, blocks = [], set()
            for at, word in enumerate(words):
                if word in interesting:
                    places += [(at, label) for phrase, label in named.get(word, ()) if words[at:at + len(phrase)] == phrase]
                    if word in index.starters:
                        blocks.update((max(0, at // half - 1), at // half))
            notices = [(b * half, *match) for b in sorted(blocks) for match in index.matches(words[b * half:b * half + BLOCK_WORDS])]
            rows.append({"n_words": len(words), "places": [{"word": at, "label": label} for at, label in places],
                         "notices": [{"word": at, "label": label, "share": share} for at, label, share in notices]})
        place = pa.struct([("word", pa.int64()), ("label", pa.string())])
        notice = pa.struct([("word", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("notices", pa.list_(notice))]))
    return found(column)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``n_words``, ``places`` and ``notices``.

    ``places`` has the first word (from 0) and the label of every place where the
    words of a phrase follow each other.  ``notices`` has every text block that
    holds the share ``containment`` of a template's different words: its first
    word, the template's label and the share.  Words are runs of digits, letters
    and non-ASCII characters; the case of A to Z does not count.  Templates have
    half as many words as a block at most, so each notice lies whole in a block.
    Null and empty texts have no words.  Columns of the added names are replaced.
    Documents are read where they lie, without a shuffle.
    """
    if any(len(words_of(text)) > BLOCK_WORDS // 2 for _, text in templates):
        raise ValueError(f"a template has more than {BLOCK_WORDS // 2} words")
    index = TemplateIndex(templates, word_frequencies(docs, templates), containment)
    kept = without(docs, "n_words", "places", "notices", "_found")
    return (kept.withColumn("_found", _search(text_or_empty("text"), phrases, index))
            .select(*kept.columns, "_found.n_words", "_found.places", "_found.notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes; the score is 1 for a name, or the largest share of a notice's words."""
    found = scan_licenses(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    named, quoted = F.col("places.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"), joined(named).alias("base_labels"), joined(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
