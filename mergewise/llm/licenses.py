"""Find licences in files with a positional index of rare words.

Licence notices are templates: words at fixed distances, some of them a
mandatory key phrase. Words that any text has, such as "the", keep their place in
a template but are not looked up. Each file's licence words are kept with their
positions.
A template is looked up by its rarest word (highest inverse document frequency
in the corpus at hand) and only in files that have it; positions of all its
words are then intersected by their distance from the template's start. A place
counts when the key phrase is complete and enough of the rest is there.

Everything is DataFrame work. Words are runs of letters, digits and non-ASCII
characters after A-Z are lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.session import materialize


@dataclass(frozen=True)
class Template:
    """A licence wording; ``key`` is the part that must be complete."""

    label: str
    words: str
    key: str
    general: bool = False


#: ``general`` templates are plain names of licences: all their places are counted.
TEMPLATES = (
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        "without restriction including without limitation",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "without fee",
    ),
    Template(
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
        "for any damages arising from the use of this software",
        "held liable",
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "unencumbered software released",
    ),
    Template("bsl-1.0", "boost software license version 1 0", "boost software license"),
    Template("mpl-2.0", "mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0"),
    Template("epl", "eclipse public license", "eclipse public license"),
)
LEAST_SHARE = 0.6
#: Words of no use for finding a licence. Key phrases are looked up whole all the same.
COMMON = frozenset("a all and any appear are as be by copy for from in into is of or that the this to under use will with".split())
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_positions(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(``row``, ``doc_id``, ``n_words``, ``hits``): words of ``vocabulary`` with their positions from 0."""
    cut = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), _BREAKS, -1).alias("cut"))
    # A text that starts or ends with a break has an empty piece there.
    lead, tail = (F.get("cut", F.lit(0)) == "").cast("int"), (F.element_at("cut", -1) == "").cast("int")
    hits = F.filter(
        F.transform("cut", lambda w, at: F.struct(at.alias("at"), F.lower(w).alias("word"), (F.length(w) == F.octet_length(w)).alias("plain"))),
        lambda h: h["word"].isin(vocabulary) & h["plain"],
    )
    return cut.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.greatest(F.size("cut") - lead - tail, F.lit(0)).cast("long").alias("n_words"),
        F.transform(hits, lambda h: F.struct((h["at"] - lead).alias("at"), h["word"].alias("word"))).alias("hits"),
    )


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(``doc_id``, ``n_words``, ``places``) for every row of ``docs``.

    ``places`` lists (``start``, ``label``, ``general``, ``share``) of each
    template found: its first word's position, and how much of its words'
    weight is there. It is null without any. A null text counts as empty;
    repeated rows are repeated.
    """
    spark = docs.sparkSession
    cut = [t.words.split() for t in templates]
    keys = [t.key.split() for t in templates]
    sought = [[(at, w) for at, w in enumerate(words) if w not in COMMON or w in key] for words, key in zip(cut, keys)]
    vocabulary = sorted({w for template in sought for _, w in template})
    files = materialize(word_positions(docs, vocabulary))
    with_word = files.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    number, seen = files.count(), {r["word"]: r["count"] for r in with_word.collect()}
    weight = {w: log((number + 1) / (seen.get(w, 0) + 1)) + 1e-3 for w in vocabulary}

    postings = []
    for k, (words, key) in enumerate(zip(cut, keys)):
        first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        whole = sum(weight[w] for _, w in sought[k])
        postings += [(k, w, at, int(first <= at < first + len(key)), weight[w] / whole) for at, w in sought[k]]
    rarest = [max(key, key=weight.get) for key in keys]
    # Constant tables of a few dozen rows.
    index = spark.createDataFrame(postings, "template int, word string, place int, in_key int, part double")
    named = spark.createDataFrame(
        [(k, t.label, t.general, len(keys[k])) for k, t in enumerate(templates)],
        "template int, label string, general boolean, key_words int",
    )

    # Words of templates whose rarest word the file lacks are left out before anything is joined.
    wanted = F.flatten(
        F.array(*[F.when(F.array_contains("hits.word", r), F.array(*[F.lit(w) for w in sorted({w for _, w in words})])).otherwise(F.array().cast("array<string>")) for r, words in zip(rarest, sought)])
    )
    hits = (
        files.withColumn("wanted", wanted)
        .where(F.size("wanted") > 0)
        .select("row", F.explode(F.filter("hits", lambda h: F.array_contains("wanted", h["word"]))).alias("hit"))
    )
    aligned = (
        hits.join(F.broadcast(index), F.col("hit.word") == F.col("word"))
        .groupBy("row", "template", (F.col("hit.at") - F.col("place")).alias("start"))
        .agg(F.sum("in_key").alias("in_key"), F.sum("part").alias("share"))
    )
    found = aligned.join(F.broadcast(named), "template").where((F.col("in_key") == F.col("key_words")) & (F.col("share") >= least_share))
    places = found.groupBy("row").agg(
        F.collect_list(F.struct(F.col("start").cast("long").alias("start"), "label", "general", F.least("share", F.lit(1.0)).alias("share"))).alias("places")
    )
    return files.join(places, "row", "left").select("doc_id", "n_words", "places")
