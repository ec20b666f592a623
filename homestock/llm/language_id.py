"""Language identification by multinomial naive Bayes over hashed character 1- to 4-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestock.errors import DataError
from homestock.llm.corpus import map_text_batches, sanitized_text, with_text_columns
from homestock.llm.kernels import bayes
from homestock.llm.kernels.bayes import UNDETERMINED
from homestock.storage.workspace import materialize

HASH_BITS = 18
SMOOTHING = 0.1
# The likelihood table is collected and broadcast, and takes 1 MB per language at the default size.
MAX_LANGUAGES = 512
# Number of languages whose counts are collected to the driver at a time.
_LANGUAGES_PER_CHUNK = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes parameters: sorted languages, their log priors, and log likelihoods per hash bucket and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_profiles(
    docs: DataFrame, hash_bits: int = HASH_BITS, smoothing: float = SMOOTHING
) -> LanguageProfiles:
    """Train on the full text of every row with a non-null `lang`. N-gram counts are pre-aggregated before the shuffle."""
    labelled_df = docs.filter("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} values")
    if not (languages := list(doc_counts)):
        return LanguageProfiles([], np.empty(0), np.empty((1, 0)))
    partial_counts_df = map_text_batches(
        labelled_df,
        partial(bayes.count_grams, languages, hash_bits),
        "cell long, count long",
    )
    counts_df = partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count"))
    counts_df = (
        materialize(counts_df, "gram-counts")
        if len(languages) > _LANGUAGES_PER_CHUNK
        else counts_df
    )
    likelihoods = np.zeros((1 << hash_bits, len(languages)), np.float32)
    for start in range(0, len(languages), _LANGUAGES_PER_CHUNK):
        chunk = counts_df.filter(
            F.shiftright("cell", hash_bits).between(
                start, start + _LANGUAGES_PER_CHUNK - 1
            )
        ).toArrow()
        likelihoods.T[np.divmod(chunk["cell"].to_numpy(), len(likelihoods))] = chunk[
            "count"
        ].to_numpy()
    # Scale smoothing by each language's n-gram total so that unseen n-grams do not favour the smallest language.
    totals = likelihoods.sum(axis=0, dtype=float)
    likelihoods += smoothing * totals / totals.mean()
    likelihoods /= likelihoods.sum(axis=0, dtype=float)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageProfiles(
        languages, np.log(priors), np.log(likelihoods, out=likelihoods)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score` to every row, based only on the full text.

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if `profiles` has no languages.
    Ties go to the language that sorts first. Ids are not used, so null and duplicate ids are safe. Each text is
    processed whole and needs about ten times its size in task memory.
    """
    if not profiles.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    model_params = profiles.languages, profiles.log_priors, profiles.log_likelihoods
    model_bc = docs.sparkSession.sparkContext.broadcast(model_params)
    return with_text_columns(
        docs,
        lambda texts: bayes.classify(*model_bc.value, texts),
        "lang_pred string, score double",
    )
