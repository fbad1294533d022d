import json
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from hashlib import sha256
from itertools import cycle
from statistics import mean, variance
from struct import Struct

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldlake.llm import queries
from fieldlake.llm.mixing import CorpusMix, MixConfig, permute_index
from tests.llm.corpora import (
    get_executed_plan,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCKS_RECIPE = MixConfig(
    weights=(5, 2, 1), budget=1.5, block_words=16, shard_blocks=64
)
as_int = Struct("<i").pack
as_long = Struct("<q").pack


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    remaining_budget, capped_targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, shares | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            remaining_budget -= capped_targets[source]
            del weights[source]


def assert_usage_matches_targets(usage, rows):
    sizes, targets = compute_redistributed_targets(rows)
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(words(text)), source) for doc_id, text, source in rows
    )
    sampled_counts = Counter()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 1 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["Z", "a", "é", "￿", "😀", "", None]
    generated_rows = [
        (
            doc_id,
            " ".join(f"{doc_id}.{i}" for i in range(rng.randrange(90))),
            rng.choice(sources),
        )
        for doc_id in range(10, 900)
    ]
    edge_cases = [
        (1, None, "a"),
        (2, "", "wordless"),
        (None, "no\tid", "a"),
        (3, " said twice ", "tiny"),
    ]
    long_doc = (4, "\n".join(f"long.{i}" for i in range(30_000)), "hot")
    return [
        *generated_rows,
        *edge_cases,
        edge_cases[-1],
        (3, "same id", "tiny"),
        long_doc,
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs_df = spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS key", "3 AS row"
    )
    return CorpusMix(docs_df, SMALL_BLOCKS_RECIPE)


def test_every_source_meets_its_target(mix, rows):
    assert_usage_matches_targets(mix.usage().collect(), rows)


def spark_hash(*encoded):
    """Compute Spark's ``xxhash64`` of byte-encoded values as a signed 64-bit integer."""
    hashed = reduce(
        lambda seed, value: seed if value is None else xxh64_intdigest(value, seed),
        encoded,
        42,
    )
    return hashed - (hashed >> 63 << 64)


def shuffled_place(index, size, key):
    for round_id in map(as_int, range(48)):
        partner = (spark_hash(key, round_id) % 2**64 // 2 - index) % size
        index = (
            partner
            if spark_hash(key, round_id, as_long(max(index, partner))) < 0
            else index
        )
    return index


def compute_document_key(doc_id, text, source):
    def digest(value):
        return sha256(value.encode()).digest()[:16]

    parts = [doc_id and str(doc_id), source, digest(text).hex().upper()]
    return digest(json.dumps(parts, ensure_ascii=False, separators=",:"))


def test_sampled_word_counts_match_reference(mix, rows):
    num_buckets = (
        math.isqrt(max(Counter(source for *_, source in set(rows)).values())) + 1
    )
    seed = as_int(SMALL_BLOCKS_RECIPE.seed)
    block_size = SMALL_BLOCKS_RECIPE.block_words
    sampled_counts = Counter()
    for source, target in compute_redistributed_targets(rows)[1].items():
        doc_keys = {
            i: compute_document_key(*row)
            for i, row in enumerate(rows)
            if row[2] == source and row[1]
        }
        doc_order = sorted(
            doc_keys,
            key=lambda i: (spark_hash(seed, doc_keys[i]) % num_buckets, doc_keys[i]),
        )
        word_to_doc = [i for i in doc_order for _ in words(rows[i][1])]
        sampled = []
        num_full_blocks = len(word_to_doc) // block_size
        for epoch in range(SMALL_BLOCKS_RECIPE.max_passes):
            source_bytes = None if source is None else source.encode()
            shuffle_key = as_long(spark_hash(seed, source_bytes, as_long(epoch)))
            for block in [
                *(
                    shuffled_place(i, num_full_blocks, shuffle_key)
                    for i in range(num_full_blocks)
                ),
                num_full_blocks,
            ]:
                sampled += word_to_doc[block * block_size : (block + 1) * block_size]
        sampled_counts.update(sampled[: math.floor(target)])
    expected = [(row[0], sampled_counts[i]) for i, row in enumerate(rows)]
    assert_rows_equal(mix.usage().select("doc_id", "taken"), expected)


def test_slots_are_contiguous_and_shard_counts_have_multinomial_variance(mix):
    slots = defaultdict(list)
    for piece in sorted(mix.pieces().collect(), key=lambda row: row.offset):
        assert piece.offset == sum(
            row.end - row.start for row in slots[piece.shard, piece.slot]
        )
        slots[piece.shard, piece.slot].append(piece)
    assert sorted(slots) == [divmod(i, 64) for i in range(len(slots))]
    partial_blocks = [
        pieces[0]
        for pieces in slots.values()
        if sum(piece.end - piece.start for piece in pieces) != 16
    ]
    assert len(partial_blocks) == len(
        {(piece.source, piece.epoch) for piece in partial_blocks}
    )

    hot_blocks_per_shard = Counter(
        shard for (shard, _), pieces in slots.items() if pieces[0].source == "hot"
    )
    counts = [hot_blocks_per_shard[shard] for shard in range(len(slots) // 64)]
    assert 0.6 < variance(counts) / (mean(counts) * (1 - mean(counts) / 64)) < 1.5


def test_mixed_documents_contain_exactly_the_sampled_words(mix, rows):
    doc_words = {
        (doc_id, len(words(text))): words(text)
        for doc_id, text, _ in rows
        if doc_id != 3
    }
    sizes = {doc_id: size for doc_id, size in doc_words}
    expected = Counter(
        word
        for piece in mix.pieces().filter("doc_id IS DISTINCT FROM 3").collect()
        for word in doc_words[piece.doc_id, sizes[piece.doc_id]][
            piece.start : piece.end
        ]
    )
    mixed_rows = mix.documents().collect()
    assert (
        Counter(
            word for row in mixed_rows if row.doc_id != 3 for word in words(row.text)
        )
        == expected
    )
    assert (
        sum(len(words(row.text)) for row in mixed_rows)
        == mix.usage().groupBy().sum("taken").first()[0]
    )
    originals = defaultdict(list)
    for doc_id, text, source in rows:
        originals[doc_id, source].append(text)
    assert all(
        any(row.text in text for text in originals[row.doc_id, row.source])
        for row in mixed_rows
    )
    assert {tuple(row[3:]) for row in mixed_rows} == {(1, 2, 3)}


def test_result_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    reordered_mix = CorpusMix(
        spark.createDataFrame(rows[::-1], SOURCE_DOCS_SCHEMA).repartition(3),
        SMALL_BLOCKS_RECIPE,
    )
    assert_rows_equal(reordered_mix.pieces(), mix.pieces().collect())


def test_permute_index_is_a_permutation_at_every_size(spark):
    indices_df = spark.range(1, 40).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted = indices_df.select(
        "id", "col", permute_index(F.col("col"), F.col("id"), F.lit(7))
    ).collect()
    assert sorted((size, new_index) for size, _, new_index in permuted) == sorted(
        row[:2] for row in permuted
    )
    assert sum(
        index == new_index for _, index, new_index in permuted
    ) < 39 + 4 * math.sqrt(39)


def test_handles_empty_input_and_null_text(spark):
    assert (
        CorpusMix(spark.createDataFrame([], SOURCE_DOCS_SCHEMA)).documents().collect()
        == []
    )
    null_text_mix = CorpusMix(
        spark.createDataFrame([(1, None, None)], SOURCE_DOCS_SCHEMA)
    )
    assert_rows_equal(null_text_mix.usage(), [(1, None, 0, 0, 0.0, 0)])


def test_config_requires_positive_weights():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, 0))


def test_sample_documents_meet_source_targets(spark):
    usage_df = queries.source_mix(spark, get_sample_folder())
    assert_usage_matches_targets(
        usage_df.collect(), read_sample_rows("documents", "doc_id", "text", "source")
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(usage_df)
    )
