"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

Each word's Levenshtein automaton is run against a trie of terms. Benign words that only resemble a term are
allowlisted. Other matches are weighted by how well the term, at that edit distance, separates toxic from clean texts.
A context score then lowers the weight inside quotation marks or reported speech and raises it for direct address.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.llm.calibration import (
    clean_binary_labels,
    fit_platt_scaling,
    probability,
)
from homestock.llm.corpus import (
    bind_once,
    doc_key,
    map_text_batches,
    sanitized_text,
    with_doc_results,
    with_text_columns,
)
from homestock.llm.kernels import abuse
from homestock.llm.kernels.lexicon import (
    LONGEST_STEM,
    MAX_TERM_LENGTH,
    SHORTEST_STEM,
    STEM_MARKER,
    wilson_lower_bound,
    prune_terms,
)
from homestock.llm.kernels.lookup import WorkerSingleton
from homestock.llm.stored_lexicon import StoredLexicon, pieces, term_sort_order
from homestock.operators.skew import MAX_BROADCAST_KEYS
from homestock.storage.workspace import (
    create_intermediate_folder,
    intermediates,
    materialize,
)

# Lexicons up to this size (about 100,000 terms) are broadcast as one trie; larger ones are searched in shards this big.
MAX_LEXICON_BYTES = 4 << 20
# Allowlists up to this size are broadcast; larger ones are applied with a join.
MAX_ALLOWLIST_BYTES = 4 << 20

# Priors: the weight at each edit distance (with a pseudo-count of two examples) and the calibration coefficients.
_PRIOR_WEIGHTS = (1.0, 0.8, 0.6)
_PRIOR_EXAMPLES = 2
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 2.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their weights per edit distance, an allowlist (`harmless`) and calibration coefficients (`curve`).

    Data too large to broadcast stays in storage: the weighted terms, and the allowlist as a table with a `word` column.
    """

    terms: list[str] | StoredLexicon
    weights: np.ndarray | None = None
    harmless: tuple[str, ...] | DataFrame = ()
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def build_model_from_lexicon(terms: Iterable[str]) -> ToxicityModel:
    """Build a model without labels. Terms are single words; a trailing * makes a term a prefix match.

    Words longer than 26 letters require an exact match.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms))
    if invalid_terms := [
        term
        for term in terms
        if term in ("", STEM_MARKER)
        or term[MAX_TERM_LENGTH + 1 :].endswith(STEM_MARKER)
    ]:
        raise ValueError(
            f"a term needs a letter, and a stem has at most {MAX_TERM_LENGTH}: {invalid_terms}"
        )
    return ToxicityModel(terms, np.tile(_PRIOR_WEIGHTS, (len(terms), 1)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    harmless_bytes: int = MAX_ALLOWLIST_BYTES,
    lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> ToxicityModel:
    """Train a model on all documents whose `labels.toxic` is 0 or 1.

    The lexicon consists of `known_terms` plus every word and stem that reliably predicts toxicity. The model always
    includes the full lexicon and allowlist; `harmless_bytes` and `lexicon_bytes` only control how they are stored.
    Unless both classes are present, training is skipped and the result is that of `build_model_from_lexicon`.
    """
    spark = docs.sparkSession
    base_model = build_model_from_lexicon(known_terms)
    allowlist_folder, lexicon_folder = (
        create_intermediate_folder(spark, name)
        for name in ("harmless-words", "lexicon")
    )
    with intermediates():
        labels = materialize(
            clean_binary_labels(labels, "toxic").join(
                docs.select("doc_id"), "doc_id", "semi"
            ),
            "labels",
        )
        num_labels, base_rate = labels.agg(F.count("*"), F.avg("label")).first()
        if base_rate in (None, 0, 1):
            return base_model
        labels = F.broadcast(labels) if num_labels <= MAX_BROADCAST_KEYS else labels
        examples = docs.select("doc_id", sanitized_text().alias("text")).join(
            labels, "doc_id"
        )
        lexicon = materialize(
            _with_known_terms(
                _find_predictive_terms(examples, base_rate), base_model.terms
            ),
            "terms",
        )
        num_shards = pieces(lexicon, "term", lexicon_bytes)
        matched_examples = _with_matches(
            examples, _build_model(lexicon, num_shards)
        ).withColumn("row", F.monotonically_increasing_id())
        matched_examples = materialize(
            matched_examples.select("row", "label", "n_tokens", "matches"), "matches"
        )
        matches = matched_examples.select("row", "label", F.inline("matches"))
        _learn_allowlist(matches).write.mode("append").parquet(allowlist_folder)
        allowlist_df = spark.read.schema("word string").parquet(allowlist_folder)
        can_broadcast = (
            allowlist_df.agg(F.sum(F.octet_length("word") + 8)).first()[0] or 0
        ) <= harmless_bytes
        matches = matches.join(
            F.broadcast(allowlist_df) if can_broadcast else allowlist_df,
            "word",
            "left_anti",
        )
        _with_term_weights(lexicon, matches, base_rate).write.mode("append").parquet(
            lexicon_folder
        )
        lexicon = spark.read.schema(lexicon.schema).parquet(lexicon_folder)
        weighted_matches = matches.join(
            F.broadcast(lexicon) if num_shards == 1 else lexicon, "term"
        )
        evidence = weighted_matches.groupBy("row").agg(
            F.expr("sum(weights[distance] * context) AS evidence")
        )
        evidence = (
            matched_examples.drop("matches")
            .join(evidence, "row", "left")
            .fillna(0, "evidence")
        )
        coefficients = fit_platt_scaling(
            evidence, _evidence_features(), _PRIOR_COEFFICIENTS
        )
    allowlist = (
        tuple(allowlist_df.toArrow()[0].to_pylist()) if can_broadcast else allowlist_df
    )
    return replace(
        _build_model(lexicon, num_shards), harmless=allowlist, curve=tuple(coefficients)
    )


def _build_model(lexicon: DataFrame, num_shards: int) -> ToxicityModel:
    """Build a model from stored terms and weights, collecting them to the driver only if they fit in one shard."""
    if num_shards > 1:
        return ToxicityModel(StoredLexicon(lexicon, num_shards))
    rows = lexicon.orderBy(*term_sort_order()).collect()
    weights = np.reshape(
        [row.weights for row in rows], (len(rows), len(_PRIOR_WEIGHTS))
    )
    return ToxicityModel([row.term for row in rows], weights)


def _with_known_terms(terms_df: DataFrame, known_terms: list[str]) -> DataFrame:
    """Merge learned and known terms and assign the prior weights. Known terms rank first, in the order given."""
    if known_terms:
        ranked_terms = [
            (term, i - len(known_terms) - 1.0) for i, term in enumerate(known_terms)
        ]
        terms_df = terms_df.union(
            terms_df.sparkSession.createDataFrame(ranked_terms, terms_df.schema)
        )
    return (
        terms_df.groupBy("term")
        .agg(F.min("rank").alias("rank"))
        .withColumn("weights", F.lit(list(_PRIOR_WEIGHTS)))
    )


def _find_predictive_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Find words and stems whose toxic rate has a Wilson lower bound closer to 1 than to the base rate.

    Toxic occurrences count once per distinct context, so duplicates of one toxic page don't turn all its words into
    terms. Each `term` has a `rank` between -1 (highest confidence) and 0.
    """
    occurrences = map_text_batches(
        examples.drop("doc_id"),
        abuse.count_words,
        "word string, context long, clean long",
    )
    word_counts = occurrences.groupBy("word").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    stem_lengths_expr = (
        f"filter(sequence({SHORTEST_STEM}, {LONGEST_STEM}), n -> n <= length(word))"
    )
    candidates_expr = f"array_append(transform({stem_lengths_expr}, n -> left(word, n) || '{STEM_MARKER}'), word)"
    aggregates = [
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.max("toxic").alias("commonest"),
    ]
    terms = (
        word_counts.withColumn("term", F.explode(F.expr(candidates_expr)))
        .groupBy("term")
        .agg(*aggregates)
    )
    # Keep a stem only if it generalizes across several words.
    terms = terms.filter(
        f"NOT endswith(term, '{STEM_MARKER}') OR toxic > 2 * commonest"
    )
    lower_bound = wilson_lower_bound(F.col("toxic"), F.col("clean"))
    threshold = (1 + base_rate) / 2
    ranked_terms = terms.filter(lower_bound > threshold).withColumns(
        {"rank": -lower_bound, "family": F.left("term", F.lit(SHORTEST_STEM))}
    )
    terms_by_prefix = ranked_terms.repartition("family").sortWithinPartitions(
        "family", *term_sort_order()
    )
    return terms_by_prefix.mapInArrow(
        partial(prune_terms, threshold), "term string, rank double"
    )


def _learn_allowlist(matches: DataFrame) -> DataFrame:
    """Return matched words that occur in at least two clean texts and in more clean than toxic texts."""
    occurrences = matches.select("word", "row", "label").distinct()
    counts = occurrences.groupBy("word").agg(
        F.expr("count_if(label = 0) AS clean"), F.sum("label").alias("toxic")
    )
    return counts.filter("clean > greatest(toxic, 1)").select("word")


def _with_term_weights(
    lexicon: DataFrame, matches: DataFrame, base_rate: float
) -> DataFrame:
    """Weight each term and edit distance by its smoothed, normalized excess toxic rate over the base rate, squared."""

    def estimate_weight(distance: int, prior: float) -> Column:
        at_distance = F.col("distance") == distance
        text_count = F.count_if(at_distance)
        toxic_count = F.count_if(at_distance & (F.col("label") == 1))
        excess_toxic = (toxic_count - base_rate * text_count) / (1 - base_rate)
        return (
            F.greatest(
                (excess_toxic + _PRIOR_EXAMPLES * prior**0.5)
                / (text_count + _PRIOR_EXAMPLES),
                F.lit(0.0),
            )
            ** 2
        )

    matches_by_term = (
        matches.select("term", "distance", "row", "label").distinct().groupBy("term")
    )
    learned_weights = matches_by_term.agg(
        F.array(*(estimate_weight(*pair) for pair in enumerate(_PRIOR_WEIGHTS))).alias(
            "learned"
        )
    )
    return lexicon.join(learned_weights, "term", "left").selectExpr(
        "term", "rank", "coalesce(learned, weights) AS weights"
    )


def _with_matches(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    spark = docs.sparkSession
    allowlist_is_df = isinstance(model.harmless, DataFrame)
    if isinstance(model.terms, StoredLexicon):
        allowlist_df = (
            model.harmless
            if allowlist_is_df
            else spark.createDataFrame(list(zip(model.harmless)), "word string")
        )
        return model.terms.with_matches(docs, allowlist_df)
    matcher_args = model.terms, model.weights, () if allowlist_is_df else model.harmless
    matcher = WorkerSingleton(spark.sparkContext, abuse.LexiconMatcher, *matcher_args)
    matched_docs = with_text_columns(
        docs, partial(abuse.find_terms, matcher), abuse.MATCH_SCHEMA, abuse.SLICE_BYTES
    )
    return (
        _remove_allowlisted_matches(matched_docs, model.harmless)
        if allowlist_is_df
        else matched_docs
    )


def _remove_allowlisted_matches(
    matched_docs: DataFrame, allowlist_df: DataFrame
) -> DataFrame:
    """Drop matches of allowlisted words and recompute the evidence."""

    def find_allowlisted_words() -> DataFrame:
        words = matched_docs.select(
            doc_key().alias("doc"),
            F.explode(F.array_distinct("matches.word")).alias("word"),
        )
        return (
            words.join(allowlist_df, "word", "left_semi")
            .groupBy("doc")
            .agg(F.collect_set("word").alias("words"))
        )

    def build_columns(doc_result: Column) -> dict[str, Column]:
        remaining_words = F.array_except(
            "matches.word", F.coalesce(doc_result["words"], F.array())
        )
        remaining_matches = bind_once(
            remaining_words,
            lambda words: F.filter(
                "matches", lambda match: F.array_contains(words, match["word"])
            ),
        )
        evidence = F.aggregate(
            remaining_matches,
            F.lit(0.0),
            lambda acc, match: acc + match["weight"] * match["context"],
        )
        return {"matches": remaining_matches, "evidence": evidence}

    return with_doc_results(matched_docs, find_allowlisted_words, build_columns)


def _evidence_features() -> list[Column]:
    """Return log-scaled features for total evidence and evidence per 100 tokens."""
    return [
        F.log1p("evidence"),
        F.log1p(100 * F.col("evidence") / (F.col("n_tokens") + 10)),
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and the supporting columns n_tokens, `evidence` and `matches`.

    Each match includes its position, word, nearest term, edit distance, weight and context score.
    Every row is scored independently on its full text, regardless of its id. Null and empty texts have no evidence and
    score the same as any text without matches. Empty input gives empty output. Each text is loaded fully into its
    task's memory, using about 20x its size.
    """
    return _with_matches(docs, model).withColumn(
        "score", probability(_evidence_features(), model.curve)
    )
