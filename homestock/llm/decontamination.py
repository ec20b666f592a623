"""Finding benchmark passages in training documents by spaced seeds, with built-in functions only.

A seed hashes the tokens under the ones of a mask and ignores those under its zeros (Ma, Tromp and Li, 2002), so it
survives a substitution that would break a plain n-gram. Where a document and a benchmark item share a seed, the
tokens around the hit are compared.

Benchmarks often repeat one instruction in every item. Items are therefore compared by `passage`: a class of places that
no comparison can tell apart, however many items have it. Under most seeds, those are the few distinct contexts. Under a
crowded seed they are the stretches of tokens that would make an overlap, and a document looks up the hashes of its own.
Either way, the work for a hit does not grow with the items.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.llm.corpus import doc_key, sanitized_text, with_doc_results
from homestock.operators.fence import fenced
from homestock.operators.skew import join_summary
from homestock.storage.workspace import materialize

# The filter of the benchmark's seeds has at most this many 64-bit words, about 80 MB as a broadcast. With twenty
# million seeds it passes one foreign seed in fifteen, which costs time but changes no result.
BLOOM_FILTER_WORDS = 1 << 21
# A seed with more distinct contexts than this is crowded.
MAX_CONTEXTS = 16

_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is a `window` of tokens that agree but for some `substitutions`.

    An item too short for that must occur whole, and one under `shortest_item` tokens is no evidence. Masks are
    refused unless one of them hits however the substitutions fall, so the seeds miss no overlap.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placed = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placed):
                raise ValueError(f"no mask survives substitutions at {changed}")
        if (
            any(mask.strip("0") != mask for mask in self.masks)
            or min(map(len, self.masks)) > self.shortest_item
        ):
            raise ValueError(
                "masks must begin and end with 1, and one must fit the shortest item"
            )

    @property
    def lead(self) -> int:
        """How far before a seed a window that contains it can start."""
        return self.window - min(map(len, self.masks))

    def shapes(self) -> list[list[list[int]]]:
        """Every way in which just enough tokens can agree, listed under the first mask that it contains.

        Positions are those among the tokens around that mask's seed.
        """
        needed = self.window - self.substitutions
        spread = (
            [0, *others] for others in combinations(range(1, self.window), needed - 1)
        )
        whole_items = (
            list(range(length)) for length in range(self.shortest_item, needed)
        )
        by_mask = [[] for _ in self.masks]
        for shape in (*spread, *whole_items):
            number, start = next(
                (number, start)
                for number, mask in enumerate(self.masks)
                for start in shape
                if {start + offset for offset in _mask_offsets(mask)} <= set(shape)
            )
            by_mask[number].append([self.lead + place - start for place in shape])
        return by_mask


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


DEFAULT_RULE = OverlapRule()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add `contaminated` and the sorted `overlaps` (item_id, first_token, last_token, n_items) to every row.

    Items that share the overlapping passage are reported by the least of their ids, with their number as n_items;
    `BenchmarkIndex.links` names them all. Tokens are runs of letters and digits, compared without case and numbered
    from 0. Null and empty texts overlap nothing, on either side, and an empty benchmark flags nothing. Null and
    repeated ids and repeated rows are judged by their own text. Items that share an item_id, or have none, count as
    one. A text and its token hashes are held whole by a task, in about twenty times the text's size.
    """

    def find() -> DataFrame:
        spans = F.collect_list(
            F.struct("item_id", "first_token", "last_token", "n_items")
        ).alias("spans")
        return BenchmarkIndex(benchmark, rule).overlaps(docs).groupBy("doc").agg(spans)

    def columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "overlaps": F.coalesce(F.sort_array(finding["spans"]), F.array()),
        }

    return with_doc_results(docs, find, columns)


class BenchmarkIndex:
    """The seeds of a benchmark (item_id, text), its `members` (passage, item_id), and how many items are `too_short`.

    `filter_words` affects only speed, and `most_contexts` only speed and which items are reported together.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        rule: OverlapRule = DEFAULT_RULE,
        filter_words: int = BLOOM_FILTER_WORDS,
        most_contexts: int = MAX_CONTEXTS,
    ) -> None:
        self._rule = rule
        self._filter_words = filter_words
        self.too_short = benchmark.filter(
            F.size(_tokenize()) < rule.shortest_item
        ).count()
        if self.too_short:
            log.warning(
                "%d benchmark items have under %d tokens and flag nothing",
                self.too_short,
                rule.shortest_item,
            )
        items = _seeds(benchmark, F.col("item_id"), rule).filter(
            F.col("length") >= rule.shortest_item
        )
        needed = F.least("length", F.lit(rule.window - rule.substitutions)).alias(
            "needed"
        )
        places = materialize(
            items.select(
                "seed", "mask", "item_id", needed, _seed_context(rule).alias("wanted")
            ),
            "seeds",
        )
        places = places.withColumn(
            "context", F.xxhash64("seed", "needed", "wanted", F.size("wanted"))
        )
        sizes = places.groupBy("seed").agg(
            (F.count_distinct("context") > most_contexts).alias("crowded")
        )
        places = materialize(join_summary(places, sizes, "seed"), "contexts")
        compared = F.when(
            ~F.col("crowded"), F.struct("context", "needed", "wanted")
        ).alias("compared")
        self._seeds = places.select("seed", "mask", compared).distinct()
        stretches = places.filter("crowded").selectExpr(
            "item_id", "needed", f"inline({_passage_hashes_sql('wanted', rule)})"
        )
        by_context = places.filter("NOT crowded").selectExpr(
            "context AS passage", "item_id"
        )
        self.members = by_context.union(
            stretches.filter("size = needed").select("passage", "item_id")
        ).distinct()

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Per `doc` and least `item_id` of a passage in it: its first and last token, and the most items of one."""
        classes = self.members.groupBy("passage").agg(
            F.min("item_id").alias("item_id"), F.count("*").alias("n_items")
        )
        found = join_summary(self._passages_in(docs), classes, "passage")
        return found.groupBy("doc", "item_id").agg(
            *_token_span_aggs(), F.max("n_items").alias("n_items")
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """One row per `doc` and overlapping `item_id`, with the document's first and last token that agree with it.

        If many documents and many items share a passage, these are as many rows as their product.
        """
        found = (
            self._passages_in(docs).groupBy("doc", "passage").agg(*_token_span_aggs())
        )
        return (
            found.join(self.members, "passage")
            .groupBy("doc", "item_id")
            .agg(*_token_span_aggs())
        )

    def _passages_in(self, docs: DataFrame) -> DataFrame:
        """The verified contexts and the hashed stretches around each hit: doc, passage, first_token and last_token.

        The corpus is read once and never shuffled, however large the benchmark. Its seeds are made and tested against a
        Bloom filter within one generated loop, and only the few that pass go on to the join, with the tokens around.
        """
        rule = self._rule
        probes = _apply_bloom_filter(
            _seeds(docs, doc_key().alias("doc"), rule), self._seeds, self._filter_words
        )
        # The fence keeps the comparison out of that loop, where it would copy all of a document's tokens for each seed.
        probes = fenced(
            probes.select("seed", "doc", "at", _seed_context(rule).alias("found"))
        )
        passages = f"if(compared IS NULL, {_passage_hashes_sql('found', rule)}, {_matching_spans_sql(rule)})"
        start = f"at - {rule.lead}"
        return (
            fenced(
                probes.join(self._seeds, "seed").selectExpr(
                    "doc", "at", f"{passages} AS passages"
                )
            )
            .selectExpr("doc", "at", "inline(passages)")
            .selectExpr(
                "doc",
                "passage",
                f"{start} + first AS first_token",
                f"{start} + last AS last_token",
            )
        )


def _token_span_aggs() -> tuple[Column, Column]:
    return F.min("first_token").alias("first_token"), F.max("last_token").alias(
        "last_token"
    )


def _apply_bloom_filter(
    probes: DataFrame, known: DataFrame, filter_words: int
) -> DataFrame:
    """The probes whose `seed` finds its three bits set in its word of a filter of the known seeds."""
    word = F.pmod("seed", filter_words)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    words = known.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    return probes.join(
        F.broadcast(words),
        (word == F.col("word")) & (bits.bitwiseAND(F.col("bits")) == bits),
        "semi",
    )


def _tokenize() -> Column:
    return F.array_remove(
        F.split(F.lower(sanitized_text()), _TOKEN_SEPARATOR_PATTERN), ""
    )


def _seeds(texts: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """The `seed` of each `mask` `at` every token, beside the hashed `tokens`, which begin with `rule.lead` nulls."""
    words = _tokenize()
    padding = F.array_repeat(F.lit(None).cast("long"), rule.lead)
    hashed = fenced(
        texts.select(
            key,
            F.concat(padding, F.transform(words, lambda w: F.xxhash64(w))).alias(
                "tokens"
            ),
        )
    )
    span = min(map(len, rule.masks))
    places = (
        hashed.withColumn("length", F.size("tokens") - rule.lead)
        .filter(F.col("length") >= span)
        .selectExpr("*", f"explode(sequence(0, length - {span})) AS at")
    )
    seeds = [
        F.xxhash64(
            F.lit(number),
            *(
                F.get("tokens", F.col("at") + rule.lead + offset)
                for offset in _mask_offsets(mask)
            ),
        )
        for number, mask in enumerate(rule.masks)
    ]
    return places.select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))


def _seed_context(rule: OverlapRule) -> Column:
    """The tokens of all windows that contain the seed."""
    return F.slice("tokens", F.col("at") + 1, rule.lead + rule.window)


def _matching_spans_sql(rule: OverlapRule) -> str:
    """SQL for the stretches in which enough tokens `found` agree with the `compared` context within one window."""
    agreeing = (
        "filter(sequence(0, size(found) - 1), i -> found[i] = get(compared.wanted, i))"
    )
    stretch = "struct(compared.context AS passage, first, get(places, i + compared.needed - 1) AS last, 0 AS size)"
    stretches = f"transform(array({agreeing}), places -> transform(places, (first, i) -> {stretch}))[0]"
    return (
        f"filter({stretches}, stretch -> stretch.last - stretch.first < {rule.window})"
    )


def _passage_hashes_sql(around: str, rule: OverlapRule) -> str:
    """SQL for the hash, as `passage`, of each shape of the row's `mask` that fits among the tokens around its seed."""
    shapes = str(rule.shapes()).replace("[", "array(").replace("]", ")")
    fitting = f"filter({shapes}[mask], shape -> forall(shape, i -> get({around}, i) IS NOT NULL))"
    passage = f"xxhash64(shape, transform(shape, i -> {around}[i])) AS passage"
    ends = "shape[0] AS first, element_at(shape, -1) AS last"
    return (
        f"transform({fitting}, shape -> struct({passage}, {ends}, size(shape) AS size))"
    )
