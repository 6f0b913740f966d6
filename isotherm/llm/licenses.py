"""Licence notice detection using a positional inverted index of rare words.

For each key phrase of each template, the index stores the two words that are rarest in the corpus
and their offsets. Each occurrence of an indexed word yields a candidate start position for that
phrase. Candidates produced by both words are verified word by word, and a template matches if all
its key phrases are verified. The index size depends only on the templates, so a scan is a single
column expression with no shuffle or Python UDF.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import bind, nested_literal, with_struct_fields

# Words consist of ASCII letters, digits and any non-ASCII characters. Delimiters are listed
# individually because Java then tests them with a single lookup, several times faster than ranges.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# The Kelvin sign is the only non-ASCII character that lowercases to ASCII, so it is replaced with a
# placeholder letter first.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_STAND_IN = "\N{LATIN SMALL LETTER KRA}"

_POSTINGS_SCHEMA = "map<string, array<struct<phrase: int, offset: int>>>"
_PHRASES_SCHEMA = (
    "array<struct<words: array<string>, template: int, label: string, is_first: boolean, "
    "mandatory: array<int>, context: array<struct<word: string, offset: int, weight: double>>>>"
)


class Template(NamedTuple):
    """A licence label and its typical notice text, with key phrases marked in braces."""

    label: str
    wording: str


# Short references to a licence by name.
MENTIONS = (
    Template("mit", "Released {under the MIT License}"),
    Template("apache-2", "Licensed under the {Apache License, Version 2}.0"),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
)

# The short references, plus the standard notices and opening text prescribed by each licence.
TEMPLATES = (
    *MENTIONS,
    Template("agpl-3", "under the {GNU Affero General Public License}, {version 3}"),
    Template("all-rights-reserved", "{All rights reserved}"),
    Template("apache-2", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted provided that} the following conditions are met",
    ),
    Template(
        "cc-by", "under a {Creative Commons Attribution 4.0} International License"
    ),
    Template("cc-by", "Licensed under {CC BY 4.0}"),
    Template(
        "cc-by-nc", "under a {Creative Commons Attribution-NonCommercial} 4.0 License"
    ),
    Template("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    Template(
        "cc-by-sa", "under a {Creative Commons Attribution-ShareAlike} 4.0 License"
    ),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Template("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("gpl-2", "licensed under the {GNU General Public License, version 2}"),
    Template(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; {either version 2} of the License",
    ),
    Template("gpl-3", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, {either version 3} of the License",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge, to any person obtaining a copy} of this "
        "software and associated documentation files (the Software), {to deal in the Software}",
    ),
    Template("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Detect licence notices, adding ``n_words``, ``matches``, sorted ``labels`` and top ``score``.

    Each occurrence of a template's first key phrase is a match, provided its other key phrases also
    occur. A match contains the zero-based word position ``start``, the ``template`` index, its
    ``label``, and a ``score``: the IDF-weighted fraction of template words found at their expected
    positions. Matching ignores case and ASCII punctuation. All rows are returned; null text has no
    words, and rows without a match score 0.
    """
    index = _Index(templates, _inverse_document_frequencies(docs, templates))

    def scan_words(words: Column) -> Column:
        return bind(
            index.matches(words),
            lambda matches: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
                F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
            ),
        )

    return with_struct_fields(docs, bind(_text_words(), scan_words))


class _Index:
    """Positional inverted index over the two rarest words of each template key phrase."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[str, float]):
        phrases = []
        for idx, template in enumerate(templates):
            phrases += _key_phrases(template, idx, len(phrases), idf)
        postings = defaultdict(list), defaultdict(list)
        for idx, phrase in enumerate(phrases):
            by_rarity = sorted(
                enumerate(phrase["words"]), key=lambda entry: -idf[entry[1]]
            )
            for postings_by_word, (offset, word) in zip(postings, by_rarity * 2):
                postings_by_word[word].append({"phrase": idx, "offset": offset})
        self._phrase_count = len(phrases)
        self._phrases = nested_literal(phrases, _PHRASES_SCHEMA)
        self._postings = [
            (sorted(p), nested_literal(p, _POSTINGS_SCHEMA)) for p in postings
        ]

    def matches(self, words: Column) -> Column:
        """Return the template matches in an array of words, ordered by start position."""

        def build_matches(hits: Column, found_ids: Column) -> Column:
            def is_match(hit: Column) -> Column:
                phrase = self._phrases[hit["phrase"]]
                missing_ids = F.array_except(phrase["mandatory"], found_ids)
                return phrase["is_first"] & (F.size(missing_ids) == 0)

            return F.transform(
                F.filter(hits, is_match), lambda hit: self._match(words, hit)
            )

        return bind(
            self._verified_places(words),
            lambda hits: bind(
                F.array_distinct(hits["phrase"]),
                lambda found_ids: build_matches(hits, found_ids),
            ),
        )

    def _verified_places(self, words: Column) -> Column:
        def decode(candidate: Column) -> Column:
            start = F.call_function("div", candidate, F.lit(self._phrase_count))
            phrase_id = candidate % self._phrase_count
            return F.struct(
                start.cast("int").alias("start"), phrase_id.cast("int").alias("phrase")
            )

        def is_exact_match(hit: Column) -> Column:
            # Avoid slice(), which would copy the whole word array for every candidate.
            expected = self._phrases[hit["phrase"]]["words"]
            return expected == F.transform(
                expected, lambda _, i: F.get(words, hit["start"] + i)
            )

        rarest, second_rarest = (
            self._votes(words, *postings) for postings in self._postings
        )
        has_rare_word = F.arrays_overlap(
            words, nested_literal(self._postings[0][0], "array<string>")
        )
        intersection = F.when(
            has_rare_word, F.sort_array(F.array_intersect(rarest, second_rarest))
        )
        candidates = F.filter(
            F.coalesce(intersection, F.array()), lambda candidate: candidate >= 0
        )
        return F.filter(F.transform(candidates, decode), is_exact_match)

    def _votes(
        self, words: Column, indexed_words: list[str], postings: Column
    ) -> Column:
        """Return candidate (start, phrase) pairs for the indexed words, each encoded as a long."""

        def get_candidates(word: Column, position: Column) -> Column:
            def encode(posting: Column) -> Column:
                start = position.cast("long") - posting["offset"]
                return start * self._phrase_count + posting["phrase"]

            return F.when(word.isin(indexed_words), F.transform(postings[word], encode))

        return F.flatten(F.array_compact(F.transform(words, get_candidates)))

    def _match(self, words: Column, hit: Column) -> Column:
        def add_if_present(acc: Column, expected: Column) -> Column:
            is_present = (
                F.get(words, hit["start"] + expected["offset"]) == expected["word"]
            )
            return acc + F.when(is_present, expected["weight"]).otherwise(0.0)

        phrase = self._phrases[hit["phrase"]]
        return F.struct(
            hit["start"].cast("long").alias("start"),
            phrase["template"].alias("template"),
            phrase["label"].alias("label"),
            F.round(
                F.aggregate(phrase["context"], F.lit(0.0), add_if_present), 9
            ).alias("score"),
        )


def _key_phrases(
    template: Template, template_id: int, first_phrase_id: int, idf: Mapping[str, float]
) -> list[dict]:
    """Build index entries for a template's key phrases, numbered from ``first_phrase_id``."""
    phrases = [_split(phrase) for phrase in re.findall(r"\{(.*?)\}", template.wording)]
    if not phrases or not all(phrases):
        raise ValueError(
            f"The template for {template.label} needs key phrases with words in them."
        )
    words = _split(template.wording)
    prefix_length = len(_split(template.wording.partition("{")[0]))
    total_idf = sum(idf[word] for word in words)
    context = [
        {"word": word, "offset": offset, "weight": idf[word] / total_idf}
        for offset, word in enumerate(words, -prefix_length)
    ]
    required_ids = list(range(first_phrase_id, first_phrase_id + len(phrases)))
    metadata = {
        "template": template_id,
        "label": template.label,
        "mandatory": required_ids,
        "context": context,
    }
    return [
        {**metadata, "words": phrase, "is_first": phrase is phrases[0]}
        for phrase in phrases
    ]


def _inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _split(template.wording)}
    )
    terms = F.array_intersect(
        _text_words(), nested_literal(vocabulary, "array<string>")
    )
    doc_freqs = dict(
        docs.select(F.explode(terms).alias("word")).groupBy("word").count().collect()
    )
    num_docs = docs.count()
    return {
        word: math.log1p((1 + num_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _text_words() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized = F.lower(F.replace(text, F.lit(_KELVIN_SIGN), F.lit(_STAND_IN)))
    return F.regexp_extract_all(normalized, F.lit(_WORD), 0)


def _split(text: str) -> list[str]:
    return re.findall(_WORD, text.replace(_KELVIN_SIGN, _STAND_IN).lower())
