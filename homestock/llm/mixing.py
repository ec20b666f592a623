"""Mix sources to target weights with a multivariate hypergeometric splitting tree, using only built-in functions.

Each source is treated as a stream of words: its documents in a seeded order, repeated until the target is reached and
split into blocks. This fixes its block quota exactly. A tree recursively bisects the shards and splits the quotas by
sampling without replacement. Each shard then takes its own ranges of a block permutation and sorts them randomly. The
result is equivalent to a global shuffle of all blocks, but requires no coordination between shards.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import (
    WORD_PATTERN,
    doc_key,
    exclusive_cumsum,
    sanitized_text,
    with_global_cumsums,
)
from homestock.llm.sampling import sample_multivariate_hypergeometric, permute_index
from homestock.operators.fence import fenced
from homestock.storage.workspace import materialize

# Approximate number of sources sorted per task. Larger sets, such as the hosts of a crawl, span several tasks.
SOURCES_PER_TASK = 1_000_000

# Number of independent bands in each source's stream, so that a large source is spread over many tasks.
_NUM_BANDS = 4096
# Maximum number of quotas the tree tracks. Beyond this, sources are pooled and the permutation separates them.
_MAX_QUOTAS = 256
_LEVELS_PER_STAGE = 6
_MAX_SORT_TASKS = 200_000
_WEIGHT_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Source weights, output volume, and block and shard sizes for a mix.

    `weights` is either a mapping by source (unlisted sources get 0) or a sequence cycled over the sources in code point
    order, nulls last. The mix has `volume` times the corpus word count, with each source capped at `most_epochs` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    volume: float = 1.0
    most_epochs: float = 4.0
    block_words: int = 512
    blocks_per_shard: int = 16_384
    fewest_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.most_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and no weight, volume or epoch limit may be negative"
            )
        if min(self.block_words, self.blocks_per_shard, self.fewest_shards) < 1:
            raise ValueError("blocks and shards must have a positive size and number")


@dataclass(frozen=True)
class MixPlan:
    """A materialized mix plan. It contains no document text.

    `rows` has one `row` per input row, with doc, origin (the source wrapped in a struct), size, source_size and target.
    `pieces` has the word ranges assigned to blocks: shard, position, row, epoch, first_word (0-based) and n_words.
    """

    rows: DataFrame
    pieces: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, words `taken`, source and output `shards` for each input row."""
        shards = F.sort_array(F.collect_set("shard")).alias("shards")
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), shards
        )
        return self.rows.join(row_usage, "row", "left").selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
            "coalesce(shards, array()) AS shards",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the exact mix, one row per block: shard, position and ordered `passages` (doc_id, first_word, text)."""
        doc_pieces = self.pieces.join(self.rows, "row").groupBy("doc")
        doc_pieces = doc_pieces.agg(
            F.collect_list(F.struct(*self.pieces.columns)).alias("pieces")
        )
        texts = (
            docs.select(doc_key().alias("doc"), "text")
            .dropDuplicates(["doc"])
            .join(doc_pieces, "doc")
        )
        words = F.regexp_extract_all(
            sanitized_text(), F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        exploded = fenced(
            texts.select("doc.doc_id", "pieces", words.alias("words"))
        ).select("*", F.inline("pieces"))
        passage = "struct(doc_id, first_word, array_join(slice(words, first_word + 1, n_words), '') AS text)"
        sorted_passages = F.expr(
            f"sort_array(collect_list(struct(at, {passage} AS passage))).passage AS passages"
        )
        return exploded.groupBy("shard", "position").agg(sorted_passages)

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as whole rows of `docs`, one per epoch, ordered by their first block's shard and position.

        The document truncated by its source's target is included if at least half of it is taken. Rows with the same
        id, text and source are all represented by the one whose other columns sort first as JSON.
        """
        location = F.min_by(F.struct("shard", "position", "at"), "first_word").alias(
            "place"
        )
        occurrences = self.pieces.groupBy("row", "epoch").agg(
            F.sum("n_words").alias("taken"), location
        )
        occurrences = (
            occurrences.join(self.rows, "row")
            .filter("2 * taken >= size")
            .select("doc", "origin", "place.*")
        )
        keyed_docs = docs.select(
            doc_key().alias("doc"), _source_join_key(), F.struct("*").alias("columns")
        )
        canonical_row = F.min_by(
            "columns", F.to_json(F.col("columns").dropFields("text"))
        ).alias("columns")
        selected = occurrences.join(
            keyed_docs.groupBy("doc", "origin").agg(canonical_row), ["doc", "origin"]
        )
        # Shards are equal in size, so they can be range-partitioned without sampling the texts.
        num_partitions = min(self.shards, _MAX_SORT_TASKS)
        partitioned = selected.repartitionById(
            num_partitions, F.expr(f"int(shard * {num_partitions} div {self.shards})")
        )
        return partitioned.sortWithinPartitions("shard", "position", "at").select(
            "columns.*"
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, sources_per_task: int = SOURCES_PER_TASK
) -> MixPlan:
    """Plan a mix of the documents by `source`. Each source contributes its target, rounded to a whole word.

    Within a source, the number of times each word is used differs by at most one. The plan depends only on the rows
    and the seed, not on row order or partitioning. A null source is treated as a separate source. Null and empty texts
    have size 0 and are never selected. Every row counts, even if its id is null or duplicated. Empty input yields an
    empty plan. A very long text is only counted here, and spans many blocks. `sources_per_task` affects only speed and
    memory.
    """
    word_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(doc_key().alias("doc"), _source_join_key(), word_count), "sizes"
    )
    sources = materialize(
        compute_source_quotas(doc_sizes, config, sources_per_task), "quotas"
    )
    rows = materialize(
        _assign_stream_offsets(doc_sizes, sources, config.seed), "streams"
    )
    # Force a sort-merge join: the blocks derive from the tree's single root row, so the planner would broadcast them.
    assignments = assign_blocks_to_shards(sources, config).hint("merge")
    pieces = (
        _split_into_blocks(rows, config.block_words)
        .join(assignments, "block")
        .drop("block")
    )
    rows = rows.select("row", "doc", "origin", "size", "source_size", "target")
    return MixPlan(
        rows,
        materialize(pieces, "pieces"),
        _count_blocks_and_shards(sources, config)[1],
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").cast("struct<source: string>").alias("origin")


def compute_source_quotas(
    doc_sizes: DataFrame, config: MixConfig, sources_per_task: int = SOURCES_PER_TASK
) -> DataFrame:
    """Return each source's size, `target`, integer `words`, block `quota`, `first_block` index and `pool`."""
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), "sources"
    )
    num_sources = sources.count()
    name_order = [F.col("origin.source").asc_nulls_last()]
    num_partitions = math.ceil(num_sources / sources_per_task)
    sources = with_global_cumsums(
        sources, {"rank": F.lit(1)}, name_order, num_partitions
    )
    sources = sources.withColumn(
        "weight", _integer_weight(config.weights, F.col("rank")).cast("decimal(19)")
    )
    water_level = _solve_water_level(sources, config, num_partitions)
    quotas = (
        sources.withColumn("cap", F.col("source_size") * float(config.most_epochs))
        .withColumn("target", F.least("cap", water_level * F.col("weight")))
        .withColumn("words", F.expr("least(bigint(round(target)), floor(cap))"))
        .withColumn(
            "quota",
            F.expr(f"(words + {config.block_words - 1}) div {config.block_words}"),
        )
        .withColumn("pool", F.expr(f"rank * {_MAX_QUOTAS} div {max(num_sources, 1)}"))
        .drop("rank", "weight", "cap")
    )
    return with_global_cumsums(
        quotas, {"first_block": F.col("quota")}, name_order, num_partitions
    )


def _solve_water_level(
    sources: DataFrame, config: MixConfig, num_partitions: int
) -> float:
    """Return the water-filling level: the words allocated per unit of weight to every source below its cap.

    Assuming that the first k sources to saturate are capped gives a lower bound on the level. The bound is exact for
    the correct k, so the level is the maximum over all k.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    saturation_order = [
        F.try_divide("source_size", F.col("weight").cast("double")),
        F.col("origin.source"),
    ]
    cumsum_cols = {"full_size": F.col("source_size"), "full_weight": F.col("weight")}
    cumulative = with_global_cumsums(
        sources.filter("weight > 0"), cumsum_cols, saturation_order, num_partitions
    )
    remaining_words = total_words * float(config.volume) - F.col("full_size") * float(
        config.most_epochs
    )
    return cumulative.agg(
        F.max(remaining_words / (F.lit(total_weight) - F.col("full_weight")))
    ).first()[0]


def _integer_weight(
    weights: Mapping[str | None, float] | Sequence[float], rank: Column
) -> Column:
    """Return a source's weight scaled to an integer by a power of two, so that sums are order-independent."""
    raw_weights = list(weights.values() if isinstance(weights, Mapping) else weights)
    shift = _WEIGHT_BITS - math.frexp(max(raw_weights))[1]
    int_weights = [F.lit(round(math.ldexp(weight, shift))) for weight in raw_weights]
    if not isinstance(weights, Mapping):
        return F.array(*int_weights)[(rank % len(int_weights)).cast("int")]
    source = F.col("origin.source")
    cases = (
        F.when(source.eqNullSafe(name), weight)
        for name, weight in zip(weights, int_weights, strict=True)
    )
    return F.coalesce(*cases, F.lit(0))


def _assign_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add a unique `row` id and each row's `start` word offset in its source's stream."""
    hashed = doc_sizes.withColumn("luck", F.xxhash64(F.lit(seed), "doc")).withColumn(
        "band", F.pmod("luck", _NUM_BANDS)
    )
    bands = hashed.groupBy("origin", "band").agg(F.sum("size").alias("size"))
    bands = bands.select(
        "origin",
        "band",
        exclusive_cumsum("size", ["origin"], ["band"]).alias("band_start"),
    )
    start = F.col("band_start") + exclusive_cumsum(
        "size", ["origin", "band"], ["luck", "doc"]
    )
    with_offsets = hashed.join(
        bands.join(sources, "origin"), ["origin", "band"]
    ).withColumn("start", start)
    return with_offsets.drop("luck", "band", "band_start").withColumn(
        "row", F.monotonically_increasing_id()
    )


def _split_into_blocks(rows: DataFrame, block_words: int) -> DataFrame:
    """Split each row into one piece per `block` it overlaps; `at` is the piece's offset in the repeated stream."""
    return (
        rows.filter("size > 0 AND start < words")
        .selectExpr(
            "*", "explode(sequence(0, (words - start - 1) div source_size)) AS epoch"
        )
        .selectExpr(
            "*",
            "start + epoch * source_size AS begin",
            "least(begin + size, words) AS end",
        )
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, (end - 1) div {block_words})) AS number",
        )
        .selectExpr(
            "first_block + number AS block",
            "row",
            "epoch",
            f"greatest(begin, number * {block_words}) AS at",
            "int(at - begin) AS first_word",
            f"int(least(end, (number + 1) * {block_words}) - at) AS n_words",
        )
    )


def _count_blocks_and_shards(sources: DataFrame, config: MixConfig) -> tuple[int, int]:
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    return num_blocks, max(
        config.fewest_shards, math.ceil(num_blocks / config.blocks_per_shard)
    )


def assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the `shard` and `position` of every `block`. Shard sizes differ by at most one block."""
    num_blocks, num_shards = _count_blocks_and_shards(sources, config)
    num_partitions = min(
        num_shards, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pools = sources.groupBy("pool").agg(
        F.min("first_block").alias("base"), F.sum("quota").alias("quota")
    )
    # Each tree node covers shards [low, high) and, for each quota, `count` draws starting at `first`.
    nodes = pools.agg(
        F.expr(
            "sort_array(collect_list(struct(base, quota, 0L AS first, quota AS count))) AS shares"
        )
    )
    nodes = nodes.selectExpr("0L AS low", f"{num_shards}L AS high", "shares")
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _bisect_nodes(nodes, num_blocks, num_shards, config.seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(num_partitions, "low")
    leaves = (
        nodes.selectExpr("low AS shard", "shares")
        .repartition(num_partitions, "shard")
        .select("shard", F.inline("shares"))
    )
    draws = leaves.filter("count > 0").selectExpr(
        "*", "explode(sequence(first, first + count - 1)) AS draw"
    )
    block = F.col("base") + permute_index(
        F.col("draw"), F.col("quota"), F.xxhash64(F.lit(config.seed), "base")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "shard", "block"), "block"
    )
    return draws.select("shard", block.alias("block")).withColumn(
        "position", F.row_number().over(shard_window) - 1
    )


def _bisect_nodes(
    nodes: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Replace each node with its two children. A single-shard node has an empty left child, so it is unchanged."""

    def block_offset(shard_col: str) -> Column:
        return F.col(shard_col) * (num_blocks // num_shards) + F.least(
            shard_col, F.lit(num_blocks % num_shards)
        )

    left_capacity = block_offset("middle") - block_offset("low")
    left_counts = sample_multivariate_hypergeometric(
        F.col("shares.count"), left_capacity, F.xxhash64(F.lit(seed), "low", "high")
    )
    children_expr = """inline(array(
        struct(low, middle AS high, zip_with(shares, left, (share, n) ->
            struct(share.base, share.quota, share.first, n AS count)) AS shares),
        struct(middle AS low, high, zip_with(shares, left, (share, n) ->
            struct(share.base, share.quota, share.first + n AS first, share.count - n AS count)) AS shares)))"""
    split_nodes = nodes.withColumn("middle", F.expr("(low + high) div 2")).withColumn(
        "left", left_counts
    )
    return split_nodes.selectExpr(children_expr).filter("low < high")
