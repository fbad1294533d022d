"""Mix sources to target weights by sampling fixed-length blocks of words into shards.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples how many of its slots go to each source. The sample is multinomial,
   conditioned on the source totals, so shards vary randomly while every source meets its target
   word count exactly.
3. A source's slots, numbered across shards, are mapped to block numbers by a keyed permutation that
   changes every epoch (pass over the source). No block repeats until all others have been used.
4. Slots are joined to blocks on block number.

Only sizes and keys are shuffled until ``CorpusMix.documents`` joins the texts back in. All
randomness comes from hashes, so the mix is deterministic given the input rows and the seed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.expressions import let, alias_columns
from fieldlake.llm.frames import (
    WORD,
    digest,
    numbers,
    integer_divide,
    row_key,
    stage,
    word_count,
)

_PERMUTATION_ROUNDS = 48
_TICKETS_PER_ROW = 1 << 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and shard layout for a corpus mix.

    ``weights`` are assigned to sources in code-point order, nulls last, and cycle if there are more
    sources than weights. The mix contains ``budget`` times the corpus word count, with at most
    ``max_passes`` epochs per source. Any shortfall is redistributed to the other sources by weight.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_passes: int = 2
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        sizes = self.max_passes, self.block_words, self.shard_blocks
        if not self.weights or min(*self.weights, self.budget, *sizes) <= 0:
            raise ValueError(
                "A recipe needs weights, and all its numbers must be positive"
            )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed swap-or-not shuffle of 0 .. size - 1 (Hoang et al., 2012)."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_no), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        numbers(F.lit(_PERMUTATION_ROUNDS)), index.cast("long"), swap_or_not
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table with one ``(source, source_size)`` row per source.

    Uses water-filling: each target is the source's weight times a common level, limited to its cap.
    Assuming that the first k sources by cap-to-weight ratio are saturated gives a lower bound on
    the level that is exact for some k. The level is thus the maximum over k, with no iteration.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_passes
    weights = F.lit([float(weight) for weight in config.weights])
    fill_window = Window.orderBy(cap / weight, "source_no")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(global_window) * config.budget
    remaining_words = budget - (F.sum(cap).over(fill_window) - cap)
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window) - weight
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        source_sizes.withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", weights[F.col("source_no") % len(config.weights)])
        .withColumn("level", remaining_words / remaining_weight)
        .withColumn(
            "target",
            F.least(cap.cast("double"), F.max("level").over(global_window) * weight),
        )
        .drop("level", "weight")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, value: Column, bucket: Column, order_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per source, ordered by bucket and ``order_col``.

    One window runs within each bucket and another over the bucket totals, so no task processes an
    entire source.
    """
    bucketed = df.withColumn("bucket", bucket)
    bucket_cumsum = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("bucket")
    )
    bucket_offsets = (
        bucketed.groupBy("source_no", "bucket")
        .agg(F.sum(value).alias("total"))
        .select(
            "source_no", "bucket", (bucket_cumsum - F.col("total")).alias(output_col)
        )
    )
    row_cumsum = F.sum(value).over(
        Window.partitionBy("source_no", "bucket").orderBy(order_col)
    )
    prefix_sum = F.col(output_col) + row_cumsum - value
    return bucketed.join(bucket_offsets, ["source_no", "bucket"]).withColumn(
        output_col, prefix_sum
    )


def _document_key() -> Column:
    return row_key("doc_id", "source", F.hex(digest("text"))).alias("key")


class CorpusMix:
    """Weighted mix of ``(doc_id, text, source)`` rows.

    The constructor counts words and samples the slots.

    Null and empty texts have no words and are never sampled. A null source is treated as a separate
    source. Each row is treated as a document, even if its id is null or duplicated, and long
    documents span multiple blocks. Empty input produces empty output. Other columns are ignored,
    except that ``documents`` passes them through.

    The source table (one row per source) is ranked in a single task.
    """

    def __init__(self, docs: DataFrame, config: MixConfig = MixConfig()):
        self._docs, self._recipe = docs, config
        doc_sizes = docs.select(
            _document_key(), "doc_id", "source", word_count("text").alias("size")
        )
        doc_counts = stage(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
        )
        source_sizes = doc_counts.groupBy("source").agg(
            *alias_columns(
                source_size=F.sum(F.col("size") * F.col("copies")), rows=F.count("*")
            )
        )
        self._sources = stage(
            self._with_quotas(compute_source_targets(source_sizes, config))
        )
        max_rows, n_slots = self._sources.agg(F.max("rows"), F.sum("quota")).first()
        self._buckets = math.isqrt(max_rows or 0) + 1
        self._n_slots = n_slots or 0
        sources = self._sources.select(
            F.col("source").alias("name"), "source_no", "source_size", "target"
        )
        self._rows = stage(
            doc_counts.join(sources, F.col("source").eqNullSafe(F.col("name")))
        )
        self._slots = stage(self._drawn_slots(stage(self._shard_counts())))

    def _with_quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's block count (``blocks``) and slots needed for its target (``quota``)."""
        block_words = self._recipe.block_words
        source_size = F.col("source_size")
        target_words = F.col("wanted")
        full_epoch_slots = integer_divide(target_words, source_size) * F.col("blocks")
        quota = full_epoch_slots + integer_divide(
            target_words % source_size + block_words - 1, block_words
        )
        return (
            sources.withColumns(
                {
                    "wanted": F.floor("target"),
                    "blocks": integer_divide(
                        source_size + block_words - 1, block_words
                    ),
                }
            )
            .withColumn("quota", F.when(source_size > 0, quota).otherwise(0))
            .withColumn(
                "first_ticket",
                F.sum("quota").over(Window.orderBy("source_no")) - F.col("quota"),
            )
        )

    def _shard_counts(self) -> DataFrame:
        """Randomly assign each source's quota to slots and return ``(shard, source_no, count)``."""
        quota = F.col("quota")
        chunk_offset = F.col("roll") * _TICKETS_PER_ROW
        chunks = self._sources.select(
            "*", F.explode(numbers(F.ceil(quota / _TICKETS_PER_ROW))).alias("roll")
        )
        n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        samples = chunks.repartition(n_partitions, "source_no", "roll").select(
            "*",
            F.explode(
                numbers(F.least(quota - chunk_offset, F.lit(_TICKETS_PER_ROW)))
            ).alias("nth"),
        )
        sample_idx = F.col("first_ticket") + chunk_offset + F.col("nth")
        slot = permute_index(sample_idx, F.lit(self._n_slots), F.lit(self._recipe.seed))
        shard = integer_divide(slot, self._recipe.shard_blocks).alias("shard")
        return samples.select(shard, "source_no").groupBy("shard", "source_no").count()

    def _drawn_slots(self, shard_counts: DataFrame) -> DataFrame:
        block_words = self._recipe.block_words
        seed = F.lit(self._recipe.seed)
        shards_per_bucket = math.isqrt(self._n_slots // self._recipe.shard_blocks) + 1
        draw = F.col("draw")
        epoch = F.col("epoch")
        source_size = F.col("source_size")
        draws = (
            _with_exclusive_prefix_sum(
                shard_counts,
                F.col("count"),
                integer_divide("shard", shards_per_bucket),
                "shard",
                "draw",
            )
            .join(self._sources, "source_no")
            .withColumn("draw", F.explode(F.sequence(draw, draw + F.col("count") - 1)))
            .withColumn("epoch", integer_divide(draw, F.col("blocks")))
        )
        # A source's partial block comes last in each epoch, so every draw's word offset is known.
        position = draw % F.col("blocks")
        full_blocks = integer_divide(source_size, block_words)
        permuted_block = permute_index(
            position, full_blocks, F.xxhash64(seed, "source", epoch)
        )
        remaining_words = (
            F.least(source_size, F.col("wanted") - epoch * source_size)
            - position * block_words
        )
        interleave_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(seed, "source_no", draw), "source_no", draw
        )
        return draws.select(
            "shard",
            (F.row_number().over(interleave_window) - 1).alias("slot"),
            "source",
            "source_no",
            "epoch",
            *alias_columns(
                block=F.when(position < full_blocks, permuted_block).otherwise(
                    position
                ),
                length=F.least(remaining_words, F.lit(block_words)),
            ),
        )

    def pieces(self) -> DataFrame:
        """Return the document spans that fill the slots, one row per slot and document.

        Starting at word ``offset``, ``slot`` of ``shard`` holds the document's words from ``start``
        to ``end`` (exclusive). ``epoch`` numbers the passes over the ``source``; ``key`` and
        ``copy`` distinguish rows that share a ``doc_id``. Only the last slot of a source's epoch
        can be partially filled.
        """
        block_words = self._recipe.block_words
        size = F.col("size")
        first_word = F.col("first_word")
        bucket = F.pmod(
            F.xxhash64(F.lit(self._recipe.seed), "key"), F.lit(self._buckets)
        )
        block_range = F.sequence(
            integer_divide(first_word, block_words),
            integer_divide(first_word + size - 1, block_words),
        )
        packed = (
            _with_exclusive_prefix_sum(
                self._rows.filter(size > 0),
                size * F.col("copies"),
                bucket,
                "key",
                "first_word",
            )
            .withColumn("copy", F.explode(numbers("copies")))
            .withColumn("first_word", first_word + F.col("copy") * size)
            .withColumn("block", F.explode(block_range))
        )
        block_start = F.col("block") * block_words - first_word
        # Force a sort-merge join: the slot table grows with the corpus, but compresses so well
        # that Spark would otherwise broadcast it.
        slots = self._slots.drop("source").hint("merge")
        return (
            packed.join(slots, ["source_no", "block"])
            .select(
                *("shard", "slot", "source", "epoch", "doc_id", "key", "copy"),
                *alias_columns(
                    offset=F.greatest(-block_start, F.lit(0)),
                    start=F.greatest(block_start, F.lit(0)),
                    end=F.least(block_start + F.col("length"), size),
                ),
            )
            .filter(F.col("start") < F.col("end"))
        )

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)`` per input row, in words."""
        sampled_counts = (
            self.pieces()
            .groupBy("key", "copy")
            .agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
        )
        return (
            self._rows.withColumn("copy", F.explode(numbers("copies")))
            .join(sampled_counts, ["key", "copy"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "taken")
            .fillna(0, "taken")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, one row per epoch and contiguous sampled span.

        A document sampled in full during an epoch is returned unchanged. If only some of its blocks
        are sampled, ``text`` holds the corresponding excerpt.
        """

        def merge_adjacent_spans(spans: Column, span: Column) -> Column:
            last_span = F.try_element_at(spans, F.lit(-1))
            extended = F.array_append(
                F.slice(spans, 1, F.size(spans) - 1),
                last_span.withField("end", span["end"]),
            )
            is_adjacent = last_span["end"] == span["start"]
            return F.when(is_adjacent, extended).otherwise(F.array_append(spans, span))

        def extract_excerpts(words: Column) -> Column:
            def extract_excerpt(span: Column) -> Column:
                n_words = span["end"] - span["start"]
                excerpt = F.rtrim(
                    F.array_join(F.slice(words, span["start"] + 1, n_words), "")
                )
                return F.when(n_words < F.col("size"), excerpt).otherwise(
                    F.col("row.text")
                )

            return F.transform("runs", extract_excerpt)

        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        empty_spans = F.array().cast("array<struct<start: long, end: long>>")
        merged_spans = stage(
            self.pieces()
            .repartition("key")
            .groupBy("key", "copy", "epoch")
            .agg(
                F.aggregate(sorted_spans, empty_spans, merge_adjacent_spans).alias(
                    "runs"
                )
            )
            .join(self._rows, "key")
            .select("key", "size", "runs")
        )
        keyed_docs = self._docs.select(_document_key(), F.struct("*").alias("row"))
        is_partial = F.exists(
            "runs", lambda span: span["end"] - span["start"] < F.col("size")
        )
        words = F.when(
            is_partial, F.regexp_extract_all("row.text", F.lit(rf"{WORD}\s*"), 0)
        )
        return (
            keyed_docs.groupBy("key")
            .agg(F.first("row").alias("row"))
            .join(merged_spans, "key")
            .select("row", F.explode(let(words, extract_excerpts)).alias("text"))
            .select(F.col("row").withField("text", F.col("text")).alias("row"))
            .select("row.*")
        )
