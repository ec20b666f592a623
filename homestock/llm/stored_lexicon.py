"""Match texts against a lexicon that is too large to broadcast.

A word's nearest term does not depend on its context, so each distinct word in the corpus is searched once. Words are
hash-partitioned into blocks and terms into parts, and each task runs the automata of one block against the trie of one
part. Each word's nearest match is then joined back to the texts that contain it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.llm.corpus import (
    doc_key,
    sanitized_text,
    with_doc_results,
    with_text_columns,
)
from homestock.llm.kernels import abuse
from homestock.llm.kernels.lexicon import MASK_CHAR, search_tile
from homestock.storage.workspace import materialize

MAX_BLOCK_BYTES = 32 << 20

_ENTRY_BYTES = 32


def term_sort_order() -> list[Column]:
    """Return the tie-break order for terms at equal distance: `rank`, then longest first, then lexicographic."""
    return [F.col("rank"), (-F.length("term")).alias("brevity"), F.col("term")]


def pieces(df: DataFrame, column: str, max_bytes: int) -> int:
    """Return the number of partitions needed to hold a string column in at most about `max_bytes` each."""
    return math.ceil(
        (df.agg(F.sum(F.octet_length(column) + _ENTRY_BYTES)).first()[0] or 1)
        / max_bytes
    )


@dataclass(frozen=True)
class StoredLexicon:
    """Materialized `rows` of term, rank and weights per edit distance, partitioned into `parts` tries for search."""

    rows: DataFrame
    parts: int
    block_bytes: int = MAX_BLOCK_BYTES

    def with_matches(self, docs: DataFrame, allowlist: DataFrame) -> DataFrame:
        """Add n_tokens, `evidence` and `matches` as a single trie of all terms would, skipping each allowlisted `word`."""

        def find_doc_matches() -> DataFrame:
            tokenized = with_text_columns(
                docs, abuse.distinct_words, "words array<string>", abuse.SLICE_BYTES
            )
            doc_words = materialize(
                tokenized.select(
                    doc_key().alias("doc"), F.explode("words").alias("word")
                ),
                "uses",
            )
            vocabulary = materialize(
                doc_words.select("word")
                .distinct()
                .join(allowlist, "word", "left_anti"),
                "vocabulary",
            )
            nearest = materialize(self.nearest_terms(vocabulary), "nearest-terms")
            return (
                doc_words.join(nearest, "word")
                .groupBy("doc")
                .agg(F.collect_set(F.struct(*nearest.columns)).alias("all"))
            )

        def build_match_columns(doc_matches: Column) -> dict[str, Column]:
            match_udf = F.arrow_udf(abuse.find_listed_terms, abuse.MATCH_SCHEMA)
            result = match_udf(sanitized_text(), doc_matches["all"])
            return {name: result[name] for name in match_udf.returnType.names}

        return with_doc_results(docs, find_doc_matches, build_match_columns)

    def nearest_terms(self, words: DataFrame) -> DataFrame:
        """Return the nearest term, its edit distance and its weight for each `word` that has a match.

        An unmatched word containing mask characters may be several words, so each segment is tried as an exact match.
        """
        forms = words.select(
            "word",
            F.explode(
                F.array_union(F.array("word"), F.split("word", f"[{MASK_CHAR}]"))
            ),
        )
        forms = forms.toDF("word", "form")
        matches = forms.join(
            self._search(forms.select("form").distinct()), "form"
        ).filter("form = word OR distance = 0")
        weight = F.expr("weights[distance] AS weight")
        best_match = F.max(
            F.struct(
                F.expr("form = word AS whole"), *term_sort_order(), "distance", weight
            )
        ).alias("best")
        return (
            matches.groupBy("word")
            .agg(best_match)
            .select("word", "best.term", "best.distance", "best.weight")
        )

    def _search(self, forms: DataFrame) -> DataFrame:
        num_blocks = pieces(forms, "form", self.block_bytes)
        words = forms.withColumns(
            {
                "block": _hash_bucket(num_blocks, "form"),
                "part": _explode_buckets(self.parts),
            }
        )
        terms = self.rows.withColumns(
            {
                "part": _hash_bucket(self.parts, "term"),
                "block": _explode_buckets(num_blocks),
            }
        )
        tiles = words.groupBy("block", "part").cogroup(terms.groupBy("block", "part"))
        schema = (
            "form string, distance int, term string, rank double, weights array<double>"
        )
        nearest = F.min(F.struct("distance", *term_sort_order(), "weights")).alias(
            "nearest"
        )
        return (
            tiles.applyInArrow(search_tile, schema)
            .groupBy("form")
            .agg(nearest)
            .select("form", "nearest.*")
        )


def _hash_bucket(num_buckets: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
