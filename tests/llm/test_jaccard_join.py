import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from fieldlake.llm import jaccard_join, queries
from fieldlake.llm.components import connected_components
from fieldlake.llm.jaccard_join import JaccardJoin, deduplicate
from fieldlake.llm.shingles import ShingleSimilarity
from tests.llm.corpora import (
    DOC_TEXT_SCHEMA,
    edited,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
    generate_words,
)


def shingles(text, width):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_edges(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]


def brute_force_components(rows, width, percent):
    components = [{i} for i in range(len(rows))]
    for i, j in brute_force_edges(rows, width, percent):
        if components[i] is not components[j]:
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        (
            doc_id,
            len(shingles(text, width)),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
        )
        for (doc_id, text), component in zip(rows, components)
    ]


def tangled_corpus(seed):
    """Generate near-duplicates of varied lengths, one dense cluster and a sliding-window chain."""
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 40)
    for size in (1, 2, 3, 5, 6, 8, 9, 12, 13, 17, 22, 31, 45, 66, 97, 145, 400):
        original = generate_words(rng, size)
        texts += [
            edited(rng, original, rng.randrange(2 + size // 20)) for _ in range(6)
        ]
        texts += [
            original[: size * 9 // 10],
            original + passage,
            passage + original[:2],
        ]
    base_words = generate_words(rng, 90)
    texts += [edited(rng, base_words, rng.randrange(6)) for _ in range(150)]
    chain_words = generate_words(rng, 260)
    texts += [chain_words[start : start + 60] for start in range(0, 200, 4)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def small_families(seed):
    """Generate independent clusters of 2-6 documents, each copy edited from an earlier member."""
    rng, texts = random.Random(seed), []
    for cluster_size in [2, 3, 3, 4, 5, 6] * 50:
        cluster = [generate_words(rng, rng.choice((4, 8, 15, 30, 45, 60, 90)))]
        while len(cluster) < cluster_size:
            cluster.append(edited(rng, rng.choice(cluster), rng.randint(1, 3)))
        texts += cluster
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def select_components(join):
    return join.components().select("doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("corpus", [tangled_corpus, small_families])
@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_pairs_and_components_match_brute_force(spark, corpus, width, percent):
    rows = corpus(seed=percent)
    join = JaccardJoin(
        spark.createDataFrame(rows, DOC_TEXT_SCHEMA),
        ShingleSimilarity(width, percent),
        2000,
    )
    assert_rows_equal(
        select_components(join), brute_force_components(rows, width, percent)
    )

    text_keys = {row.doc_id: bytes(row.text_key) for row in join.members().collect()}
    expected = {
        frozenset((text_keys[i], text_keys[j]))
        for i, j in brute_force_edges(rows, width, percent)
    }
    actual = [frozenset(map(bytes, pair)) for pair in join.pairs().collect()]
    assert len(actual) == len(set(actual))
    assert set(actual) == {pair for pair in expected if len(pair) == 2}


@pytest.mark.parametrize(
    "spans",
    [
        [(6300, 6323), (6302, 6322)],
        [(6300, 6323), (6302, 6322), (6303, 6324)],
        [(6701, 6724), (6701, 6723), (6700, 6721)],
    ],
    ids=["pair", "pair beside a near miss", "chain"],
)
def test_finds_pairs_whose_segments_differ_by_one_shingle(spark, spans):
    rows = list(enumerate(" ".join(f"n{i}" for i in range(*span)) for span in spans))
    join = JaccardJoin(
        spark.createDataFrame(rows, DOC_TEXT_SCHEMA), ShingleSimilarity(4, 85)
    )
    assert_rows_equal(select_components(join), brute_force_components(rows, 4, 85))


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 99, 100])
def test_compatible_sizes_share_a_band_with_sufficient_signature_budget(percent):
    similarity = ShingleSimilarity(percent=percent)
    for small_size in range(1, 120):
        small_band = similarity.bands(small_size)[0]
        for large_size in range(small_size, small_size * 100 // percent + 1):
            (large_band,) = [
                band
                for band in similarity.bands(large_size)
                if band.top == small_band.top
            ]
            min_overlap = next(
                n
                for n in range(small_size + 1)
                if similarity.holds(n, small_size, large_size)
            )
            assert (
                large_band.segments
                == small_band.segments
                >= max(small_band.need, large_band.need)
            )
            assert (
                min(small_band.need, large_band.need)
                > small_size + large_size - 2 * min_overlap
            )


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(random.Random(1), 60_000)
    numbered_words = [f"n{i}" for i in range(23)]
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[(5, "Two WORDS"), (6, "two\x0bwords "), (7, "two words"), (8, "É"), (9, "é")],
        *[
            (None, "two words"),
            (None, "no id at all"),
            (10, "twice"),
            (10, "twice"),
            (10, "other"),
        ],
        *[
            (11, " ".join(long_doc_words)),
            (-12, " ".join(long_doc_words[500:])),
            (13, "again " * 5000),
        ],
        # 17 of 20 shingles is exactly the threshold; 16 of 20 is below it.
        *[
            (14, " ".join(numbered_words)),
            (15, " ".join(numbered_words[:20])),
            (16, " ".join(numbered_words[4:])),
        ],
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "1 AS text_key", "2 AS node", "3 AS size"
    )
    result_df = select_components(JaccardJoin(docs_df, ShingleSimilarity(4, 85)))
    expected = brute_force_components(rows, 4, 85)
    assert {
        (15, 17, 14),
        (16, 16, 16),
        (2, 0, 2),
        (None, 1, 5),
        (None, 1, None),
    } <= set(expected)
    assert_rows_equal(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(spark.createDataFrame([], DOC_TEXT_SCHEMA)).collect() == []


def test_deduplicate_keeps_first_row_per_component_with_all_columns(spark):
    words = generate_words(random.Random(2), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[3:])
    rows = [
        (3, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, text),
        (4, "alone"),
        (5, None),
        (6, None),
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "doc_id AS key", "7 AS row"
    )
    assert_rows_equal(
        deduplicate(docs_df),
        [
            (2, near_duplicate, 2, 7),
            (4, "alone", 4, 7),
            (5, None, 5, 7),
            (6, None, 6, 7),
        ],
    )


def test_dense_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    base_words = generate_words(random.Random(3), 120)
    variants = [
        [*base_words[: i % 120], f"typo{i}", *base_words[i % 120 + 1 :]]
        for i in range(1500)
    ]
    rows = list(enumerate(" ".join(words) for words in [*variants, base_words]))
    comparison_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(requests_df, **options):
        comparison_counts.append(
            requests_df.selectExpr("coalesce(sum(size(candidates)), 0)").first()[0]
        )
        return original_verify(requests_df, **options)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    result_df = JaccardJoin(spark.createDataFrame(rows, DOC_TEXT_SCHEMA)).components()
    assert result_df.filter("component_id = 0").count() == len(rows)
    assert sum(comparison_counts) <= 3 * len(rows)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, leaf) for leaf in range(400, 900)
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert len(roots) == 802
    assert len({roots[i] for i in range(301)}) == 1 and len(set(roots.values())) == 2


def test_sample_documents_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_duplicate_components(spark, get_sample_folder()),
        brute_force_components(rows, 4, 85),
    )
