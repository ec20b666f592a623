"""Exact substring deduplication using run-length Burrows-Wheeler transform (BWT) indexes.

The corpus is too large to index on one machine, so it is sharded such that equal strings land in the same shard. The
anchor (minimizer) of a byte window is the minimum hash of its shorter substrings, and consecutive windows with the
same anchor form a phrase. As in prefix-free parsing, phrases are deduplicated and counted. The phrases of each anchor
then go into one run-length index, whose matching statistics identify the duplicate windows. An anchor with too many
phrases for one index is re-parsed with longer anchors, so the result is exact and memory usage is bounded.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import (
    DOC_KEY_TYPE,
    WORD_PATTERN,
    bind_once,
    materialize_and_cleanup,
    doc_key,
    map_text_batches,
    with_doc_results,
)
from homestock.llm.kernels import phrases as kernel
from homestock.operators.skew import join_summary, prefilter
from homestock.storage.workspace import materialize

MIN_MATCH_BYTES = 400
# Building an index takes about 100x the size of its text in memory.
MAX_INDEX_BYTES = 1 << 19

_PHRASE_SCHEMA = f"doc {DOC_KEY_TYPE}, origin long, start long, length long, anchor long, digest long, recurs boolean"
_RANGE_SCHEMA = f"doc {DOC_KEY_TYPE}, start long, stop long"


def remove_repeated_substrings(
    docs: DataFrame,
    shortest_match: int = MIN_MATCH_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
    shortest_reported: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `shortest_match` bytes that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal removed (start, stop) ranges of the UTF-8 text, and `kept_bytes`, the remaining
    bytes, which may be cut mid-character. All occurrences are removed, including overlapping ones within a document;
    matches never cross document boundaries. `max_index_bytes` affects only speed and memory usage.

    Also adds `repeated_spans`, the ranges covered by matches of at least `shortest_reported` bytes (by default, the
    removed ranges). These report repeats too short to remove. Longer matches always lie within these spans, so only
    these spans are searched for them.

    Null text is treated as empty. Every row is a document, even if its id is null or duplicated, so a repeated row
    counts as a duplicate. Empty input gives empty output. Each text is loaded fully into its task's memory, using a
    few times its size.
    """
    min_reported_bytes = (
        shortest_match if shortest_reported is None else shortest_reported
    )
    if not 1 <= min_reported_bytes <= shortest_match:
        raise ValueError(
            "a reported match has at least one byte, and at most as many as a removed one"
        )
    texts = docs.select(
        doc_key().alias("doc"),
        F.lit(0).cast("long").alias("origin"),
        _text_bytes().alias("text"),
    )

    def find_spans() -> DataFrame:
        if min_reported_bytes == shortest_match:
            return _merge_ranges(
                find_repeated_ranges(texts, shortest_match, max_index_bytes)
            ).selectExpr("*", "spans AS repeats")
        repeated_spans = materialize_and_cleanup(
            docs.sparkSession,
            lambda: _merge_ranges(
                find_repeated_ranges(texts, min_reported_bytes, max_index_bytes)
            ),
        )
        passages = materialize(
            _extract_passages(texts, repeated_spans, shortest_match),
            "repeated-passages",
        )
        removed_spans = _merge_ranges(
            find_repeated_ranges(passages, shortest_match, max_index_bytes)
        )
        return repeated_spans.withColumnRenamed("spans", "repeats").join(
            removed_spans, "doc", "left"
        )

    return with_doc_results(docs, find_spans, _span_removal_columns)


def _extract_passages(
    texts: DataFrame, repeated_spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the text of each span of at least `min_bytes` bytes, once per occurrence of its row."""
    long_spans = F.filter(
        "spans", lambda span: span["stop"] - span["start"] >= min_bytes
    ).alias("spans")
    spans_by_doc = repeated_spans.select("doc", long_spans).filter("size(spans) > 0")
    key = F.xxhash64("doc").alias("key")
    texts_with_spans = prefilter(texts.select("*", key), spans_by_doc.select(key)).join(
        spans_by_doc.hint("merge"), "doc"
    )
    passage_expr = "struct(span.start AS origin, substring(text, span.start + 1, span.stop - span.start) AS text)"
    return texts_with_spans.selectExpr(
        "doc", f"inline(transform(spans, span -> {passage_expr}))"
    )


def find_repeated_ranges(
    pending_texts: DataFrame, window_bytes: int, max_index_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Return possibly overlapping (doc, start, stop) ranges that cover all windows occurring more than once.

    `pending_texts` holds the binary `text` to search and its byte offset `origin` within `doc`.
    """
    range_dfs = []
    # The last pass uses the whole window as the anchor, so only identical phrases share one.
    for anchor_bytes in sorted(
        {max(window_bytes // 6, 1), window_bytes - window_bytes // 12, window_bytes}
    ):
        split_phrases = partial(kernel.cut_phrases, anchor_bytes, window_bytes)
        phrases = materialize(
            map_text_batches(pending_texts, split_phrases, _PHRASE_SCHEMA), "phrases"
        )
        candidate_phrases = materialize(
            _filter_shared_anchors(phrases), "shared-phrases"
        )
        dictionary = materialize(
            _build_phrase_dictionary(candidate_phrases), "dictionary"
        )
        duplicate_phrases = candidate_phrases.join(
            dictionary.filter("copies > 1"), ["anchor", "digest"], "left_semi"
        )
        range_dfs.append(
            duplicate_phrases.selectExpr("doc", "start", "start + length AS stop")
        )

        is_oversized = (F.col("anchor_size") > max_index_bytes) & F.lit(
            anchor_bytes < window_bytes
        )
        entries = materialize(
            _attach_phrase_text(pending_texts, _find_unresolved_entries(dictionary)),
            "index-entries",
        )
        shards = (
            entries.filter(~is_oversized)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        range_dfs.append(
            shards.mapInArrow(partial(kernel.mark_repeats, window_bytes), _RANGE_SCHEMA)
        )
        pending_texts = entries.filter(is_oversized).selectExpr(
            "doc", "start AS origin", "text"
        )
        if pending_texts.isEmpty():
            break
    return reduce(DataFrame.union, range_dfs)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _filter_shared_anchors(phrases: DataFrame) -> DataFrame:
    """Keep only phrases that may contain a repeat. Most have a unique anchor and are dropped here."""
    anchor_stats = phrases.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(recurs) AS repeats")
    )
    return join_summary(
        phrases.drop("recurs"),
        anchor_stats.filter("repeats").select("anchor"),
        "anchor",
    )


def _build_phrase_dictionary(phrases: DataFrame) -> DataFrame:
    """Deduplicate phrases, recording each one's occurrence count (`copies`) and first location."""
    first_occurrence = F.min(F.struct("doc", "origin", "start", "length")).alias(
        "first"
    )
    phrase_counts = phrases.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    return phrase_counts.select("anchor", "digest", "copies", "first.*")


def _find_unresolved_entries(dictionary: DataFrame) -> DataFrame:
    """Return the entries of anchors with a phrase that occurs only once, adding their total bytes as `anchor_size`."""
    anchor_stats = dictionary.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), F.sum("length").alias("anchor_size")
    )
    return join_summary(dictionary, anchor_stats.filter("fewest = 1"), "anchor")


def _attach_phrase_text(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Fetch each dictionary entry's bytes from its source text, only once even if the source row is duplicated."""
    join_keys = ["doc", "origin"]
    entries_by_text = entries.groupBy(*join_keys).agg(
        F.expr("collect_list(struct(anchor, anchor_size, start, length)) AS entries")
    )
    entries_by_text = materialize(entries_by_text, "wanted")
    key = F.xxhash64(*join_keys).alias("key")
    texts = prefilter(
        texts.select("*", key), entries_by_text.select(key)
    ).dropDuplicates(join_keys)
    text_expr = "substring(text, entry.start - origin + 1, entry.length) AS text"
    entries_expr = f"transform(entries, entry -> struct(entry.anchor, entry.anchor_size, entry.start, {text_expr}))"
    return texts.join(entries_by_text.hint("merge"), join_keys).selectExpr(
        "doc", f"inline({entries_expr})"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping ranges into a sorted `spans` array."""
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = ranges.withColumn("gap", F.col("start") > prev_max_stop).withColumn(
        "span", F.count_if("gap").over(doc_window)
    )
    spans = with_span_ids.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _span_removal_columns(finding: Column) -> dict[str, Column]:
    spans = F.coalesce(finding["spans"], F.array())

    def remove_spans(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.length(text_bytes).cast("long"))
        fragments = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(text_bytes, start + 1, stop - start),
        )
        # array_join only accepts strings; the casts leave the bytes unchanged.
        return F.array_join(fragments.cast("array<string>"), "").cast("binary")

    repeated_spans = F.coalesce(finding["repeats"], F.array())
    return {
        "removed_spans": spans,
        "kept_bytes": bind_once(_text_bytes(), remove_spans),
        "repeated_spans": repeated_spans,
    }


def max_span_word_count(spans_col: str) -> Column:
    """Return the maximum word count, including partial words, over a row's spans of `text`, or 0 if it has none."""

    def count_max_words(text_bytes: Column) -> Column:
        fragments = F.transform(
            spans_col,
            lambda span: F.substring(
                text_bytes, span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return F.array_max(
            F.transform(
                fragments,
                lambda fragment: F.regexp_count(
                    fragment.cast("string"), F.lit(WORD_PATTERN)
                ),
            )
        )

    return (
        F.when(F.size(spans_col) > 0, bind_once(_text_bytes(), count_max_words))
        .otherwise(0)
        .cast("long")
    )
