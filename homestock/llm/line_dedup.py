"""Deduplicate runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each sliding window of lines. Equal
windows have equal minima, so every duplicate run of window length shares a fingerprint with its first occurrence. A
line can be a whole paragraph, so smaller windows are also fingerprinted when they contain enough words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.llm.corpus import WORD_PATTERN, bind_once, doc_key, with_doc_results
from homestock.operators.fence import fenced
from homestock.operators.skew import join_summary
from homestock.storage.workspace import materialize

# A run of lines counts as a passage if it meets either the line threshold or the word threshold.
MIN_RUN_LINES = 3
MIN_PASSAGE_WORDS = 50

_NON_BLANK_LINES_SQL = rf"""
    filter(
        transform(split(text, '\n'), (line, number) -> struct(
            number, xxhash64(btrim(line, ' \t\r')) AS hash, regexp_count(line, r'{WORD_PATTERN}') AS words)),
        line -> line.hash != xxhash64(''))
"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Remove every passage that also starts at an earlier position in the corpus.

    A passage is a run of whole lines with at least `min_lines` lines or at least `min_words` words, split on ASCII
    whitespace. Duplicates below both thresholds, such as headings, are kept.

    Returns the rows with the cleaned `text`, the original `n_lines`, and the zero-based `removed_lines`. Positions are
    ordered by doc_id, then line number, so the first occurrence of a line is always kept. Lines are compared after
    trimming spaces, tabs and carriage returns. Blank lines are ignored when matching, but removed with an enclosing run.

    A null text stays null and, like an empty text, has no lines. Null ids sort first, and different texts with the same
    id are ordered by hash. Duplicate rows count as one document and get the same result. Empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    return with_doc_results(
        docs,
        lambda: _find_duplicate_lines(docs, min_lines, min_words),
        _drop_duplicate_lines,
    )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return, per `doc`, the sorted numbers of the `lines` that belong to a duplicate run."""
    fingerprints_df = materialize(
        compute_fingerprints(docs, min_lines, min_words), "line-fingerprints"
    )
    repeated_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs_df = materialize(
        _extend_fingerprints(
            join_summary(fingerprints_df, repeated_df, "fingerprint"),
            min_lines,
            min_words,
        ),
        "line-runs",
    )
    # Join each run only to its first occurrence, so that a footer in a third of the corpus has linear, not quadratic, cost.
    first_seen_df = runs_df.groupBy("fingerprint", "extension").agg(
        F.min("place").alias("first_place")
    )
    duplicates_df = join_summary(
        runs_df, first_seen_df, ["fingerprint", "extension"]
    ).filter("place > first_place")
    lines_df = duplicates_df.selectExpr(
        "place.doc", "explode(sequence(place.first_line, last_line)) AS line"
    )
    return lines_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def _passages_sql(lines_col: str, window: int, min_words: int) -> str:
    """Build SQL for the `start` and `run` of every passage of up to `window` lines. The array must be non-empty."""
    widths_sql = f"sequence(1, least({window}, size({lines_col}) - start + 1))"
    runs_sql = f"transform({widths_sql}, width -> struct(start, slice({lines_col}, start, width) AS run))"
    word_count_sql = "aggregate(one.run, 0, (total, line) -> total + line.words)"
    passages_sql = f"filter({runs_sql}, one -> size(one.run) = {window} OR {word_count_sql} >= {min_words})"
    return (
        f"flatten(transform(sequence(1, size({lines_col})), start -> {passages_sql}))"
    )


def compute_fingerprints(
    docs: DataFrame, window: int, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Return the leftmost minimum hash of each passage of up to `window` lines, with the lines `around` it in a window."""
    lines_df = fenced(
        docs.select(doc_key().alias("doc"), F.expr(_NON_BLANK_LINES_SQL).alias("lines"))
    )
    argmin_sql = "passage.start - 1 + int(array_position(passage.run.hash, array_min(passage.run.hash)))"
    positions_sql = f"array_distinct(transform({_passages_sql('lines', window, min_words)}, passage -> {argmin_sql}))"
    context_sql = f"slice(lines, greatest(at - {window} + 1, 1), least(at, {window}) + {window} - 1)"
    fingerprints_sql = f"transform({positions_sql}, at -> struct(element_at(lines, at).hash AS fingerprint, {context_sql} AS around))"
    return lines_df.filter(F.size("lines") > 0).selectExpr(
        "doc", f"inline({fingerprints_sql})"
    )


def _extend_fingerprints(
    fingerprints_df: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Extend each fingerprint to every surrounding passage where it is the minimum hash. Longer runs are chains of these."""
    extensions_sql = f"filter({_passages_sql('around', window, min_words)}.run, run -> array_min(run.hash) = fingerprint)"
    return fingerprints_df.selectExpr(
        "doc", "fingerprint", f"explode({extensions_sql}) AS run"
    ).selectExpr(
        "fingerprint",
        "xxhash64(run.hash) AS extension",
        "struct(doc, run[0].number AS first_line) AS place",
        "element_at(run, -1).number AS last_line",
    )


def _drop_duplicate_lines(finding: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), finding["lines"]
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    lines = F.split("text", "\n")
    return {
        "text": F.when(finding.isNull(), F.col("text")).otherwise(
            bind_once(lines, join_remaining_lines)
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines)).otherwise(0).cast("long"),
        "removed_lines": F.coalesce(finding["lines"], F.array()),
    }
