"""Language identification of extracted text by frequent-word profiles.

Profiles are learned from text with Spark (:func:`learn_profiles`): for each
language, the words found in the largest share of its documents and in a much
smaller share of any other language's documents. The detector counts profile
words in a text (:func:`text_language`); the language with a clear lead wins,
otherwise the text is 'und'. A profile's words are each in a fifth of the
language's documents, so profiles are small, collected once and shipped with the UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warcscope.functions import html as H
from warcscope.functions.language import SEED_PROFILES, as_sets
from warcscope.operators.pages import words_of


def learn_profiles(labelled: DataFrame, min_share: float = 0.2) -> DataFrame:
    """(lang, word, share) from (text, lang) rows: the telling words of each language.

    A word's share in a language is the fraction of that language's documents
    containing it. A word is kept for the language where its share is highest
    when that share is at least ``min_share`` and at least twice its share in
    any other language.
    """
    docs = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_lang = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    word_docs = (docs.select("lang", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
                     .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("df")))
    shares = word_docs.join(F.broadcast(per_lang), "lang").select(
        "lang", "word", (F.col("df") / F.col("n_docs")).alias("share"))
    ranked = (shares.groupBy("word")
                    .agg(F.sort_array(F.collect_list(F.struct("share", "lang")), asc=False).alias("s"))
                    .select("word", F.col("s")[0]["lang"].alias("lang"), F.col("s")[0]["share"].alias("share"),
                            F.coalesce(F.get(F.col("s"), 1)["share"], F.lit(0.0)).alias("other")))
    telling = ranked.filter((F.col("share") >= min_share) & (F.col("share") >= 2 * F.col("other")))
    return telling.select("lang", "word", "share")


def profiles_dict(profiles: DataFrame, seeds: dict | None = None) -> dict[str, tuple[str, ...]]:
    """Collect a learned profile table (bounded: each word is in a fifth of its language's texts) and merge seeds."""
    merged: dict[str, set] = {lang: set(words) for lang, words in (seeds or {}).items()}
    for row in profiles.select("lang", "word").collect():
        merged.setdefault(row["lang"], set()).add(row["word"])
    return {lang: tuple(sorted(words)) for lang, words in merged.items()}


def text_language(text: Column, profiles: dict | None = None) -> Column:
    """ISO 639-1 code of ``text`` by profile words, 'und' when undecidable."""
    sets = as_sets(profiles or SEED_PROFILES)

    def detect(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else H.language_of(t, sets))

    return F.pandas_udf(detect, "string").asNondeterministic()(text)
