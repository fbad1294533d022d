"""Group rare spellings under more frequent ones at edit distance 1.

Neighbours are the word pairs accepted by the acceptor-transducer-acceptor composition
(``automata``). The acceptor for a large vocabulary does not fit in one task, so it is partitioned
by initial state. A single edit leaves either the prefix or the suffix of a word unchanged. Each
partition therefore holds the words that pass through the state reached by a given prefix or, in
reverse, a given suffix. Its task builds, minimises and composes only that part of the acceptor.
Nothing is broadcast.
"""

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.functions.expressions import alias_columns
from fieldlake.llm.automata import Acceptor, one_edit_pairs
from fieldlake.llm.batches import Batches, iter_rows
from fieldlake.llm.frames import ascii_lower, integer_divide, stage
from fieldlake.operators.projection import union_all

MIN_LENGTH = 6
# Maximum number of words a task composes at a time. Affects work distribution, not results.
PARTITION_WORDS = 20_000

# ASCII letters and the upper quarter of Latin-1.
_LETTER = r"[A-Za-zÀ-ÿ]"
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters.

    A-Z is lowercased. Null and empty texts produce no rows, long texts are not truncated, and
    other columns are ignored.
    """
    words = F.regexp_extract_all(
        ascii_lower("text"), F.lit(f"{_LETTER}{{{min_length},}}"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def _explode_affix_lengths(
    prefix_len: Column, suffix_len: Column, prefix_step: Column, suffix_step: Column
) -> Column:
    """Emit two rows of partition key lengths: one extends the prefix, the other the suffix."""
    affix_lengths = alias_columns(
        head=prefix_len + prefix_step, tail=suffix_len
    ), alias_columns(head=prefix_len, tail=suffix_len + suffix_step)
    return F.inline(F.array(*map(F.struct, affix_lengths)))


def _split_partitions(assignments_df: DataFrame) -> DataFrame:
    """Split partitions by the ``length`` of a pair's shorter word and by its unedited half."""
    word_len = F.length("word")
    length = F.col("length")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    lengths = F.when(length.isNull(), F.array(word_len, word_len - 1)).otherwise(
        F.array(length)
    )
    middle_len = length - prefix_len - suffix_len
    half_len = integer_divide(middle_len, 2).cast("int")
    return assignments_df.withColumn("length", F.explode(lengths)).select(
        "word",
        "n",
        "length",
        _explode_affix_lengths(prefix_len, suffix_len, half_len, middle_len - half_len),
    )


def _partition_vocabulary(
    vocabulary: DataFrame, min_length: int, max_words: int
) -> DataFrame:
    """Return ``(part, word, n)`` such that any two neighbours share at least one partition.

    Partitions larger than ``max_words`` are split again by halving the unkeyed part of the word,
    so the number of passes is logarithmic in word length. Once a partition's words can differ in
    only two positions, its size is bounded by the alphabet.
    """
    zero, half_len = F.lit(0), F.lit(min_length // 2)
    assignments_df = vocabulary.select(
        "word",
        "n",
        F.lit(None).cast("int").alias("length"),
        _explode_affix_lengths(zero, zero, half_len, half_len),
    )
    partition_key = F.xxhash64(
        "length", "head", "tail", F.left("word", "head"), F.right("word", "tail")
    )
    completed_dfs = []
    while True:
        keyed_df = assignments_df.withColumn("part", partition_key)
        sizes_df = (
            keyed_df.where("length IS NULL OR length - head - tail > 1")
            .groupBy("part")
            .count()
        )
        oversized_df = stage(sizes_df.where(F.col("count") > max_words))
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, keyed_df]).select("part", "word", "n")
        completed_dfs.append(keyed_df.join(oversized_df, "part", "left_anti"))
        assignments_df = stage(
            _split_partitions(keyed_df.join(oversized_df, "part", "left_semi"))
        )


def _find_pairs_in_partitions(batches: Batches) -> Batches:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        word_counts = sorted({row[1:] for row in rows})
        acceptor = Acceptor([word for word, _ in word_counts])
        if pairs := [
            word_counts[i] + word_counts[j] for i, j in one_edit_pairs(acceptor)
        ]:
            yield pa.record_batch(list(zip(*pairs)), _PAIR_SCHEMA)


def find_near_pairs(
    vocabulary: DataFrame,
    min_length: int = MIN_LENGTH,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return one ``(word, n, near, near_n)`` row for each pair of words at edit distance 1.

    ``vocabulary`` is ``(word, n)``, with distinct words of at least ``min_length`` code points.
    """
    partitioned_df = _partition_vocabulary(vocabulary, min_length, partition_words)
    sorted_df = partitioned_df.repartition("part").sortWithinPartitions("part")
    return sorted_df.mapInArrow(
        _find_pairs_in_partitions, from_arrow_schema(_PAIR_SCHEMA)
    ).distinct()


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve ``(word, form)`` edges to ``(word, root)``, doubling the path length on each pass."""
    roots_df = forms_df.selectExpr("word", "form AS root", "true AS moved")
    while not roots_df.where("moved").isEmpty():
        next_hop_df = roots_df.selectExpr("word AS root", "root AS further")
        roots_df = stage(
            roots_df.join(next_hop_df, "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots_df.drop("moved")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: int = 5,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` given one row per ``word`` occurrence.

    The vocabulary contains words of at least ``min_length`` code points whose count ``n`` is at
    least ``min_count``. ``n_near`` is the number of vocabulary words at edit distance 1. ``form``
    is the most frequent of these neighbours if it occurs at least ``dominance`` times as often as
    the word, otherwise null. Ties are broken by code point order. ``root`` is the last word in the
    chain of ``form`` links.

    Null and empty words are ignored, long words are not truncated, and duplicate rows are each
    counted. Other columns are ignored, and empty input gives empty output.
    """
    if min_length < 1 or min_count < 1 or dominance <= 1:
        raise ValueError(
            "min_length and min_count must be positive, and dominance above 1"
        )
    # Checking the length in a filter would evaluate the caller's word expression twice.
    frequency = F.count_if(F.length("word") >= min_length).alias("n")
    vocabulary = stage(
        occurrences.groupBy("word").agg(frequency).where(F.col("n") >= min_count)
    )

    endpoints = F.struct("word", "n"), F.struct(*alias_columns(word="near", n="near_n"))
    symmetric_edges = F.array(
        *(
            F.struct(*alias_columns(own=a, near=b))
            for a, b in (endpoints, endpoints[::-1])
        )
    )
    top_neighbour = F.min(F.struct((-F.col("near.n")).alias("rarity"), "near"))["near"]
    neighbours_df = (
        find_near_pairs(vocabulary, min_length, partition_words)
        .select(F.inline(symmetric_edges))
        .groupBy(F.col("own.word").alias("word"))
        .agg(*alias_columns(n_near=F.count("*"), best=top_neighbour))
    )
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    forms_df = stage(
        vocabulary.join(neighbours_df, "word", "left")
        .select(
            "word", "n", "n_near", *alias_columns(form=form["word"], form_n=form["n"])
        )
        .fillna(0, ["n_near"])
    )
    return forms_df.join(
        _resolve_roots(forms_df.where("form IS NOT NULL")), "word", "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
