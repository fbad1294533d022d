"""All words here are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fieldlake.llm import spelling
from fieldlake.llm.automata import Acceptor, one_edit_pairs
from fieldlake.llm.spelling import group_variants, extract_words
from tests.llm.corpora import DOC_TEXT_SCHEMA, assert_rows_equal


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def generate_random_words(rng, count, letters, min_length, max_length):
    lengths = rng.choices(range(min_length, max_length + 1), k=count)
    return sorted({"".join(rng.choices(letters, k=length)) for length in lengths})


def brute_force_corrections(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_candidates = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        for word in counts
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if counts[candidate] >= 5 * counts[word]
    }
    for word, count in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, count, len(neighbours[word]), counts.get(
            correction
        )


def occurrences(spark, counts):
    counts_df = spark.createDataFrame(counts.items(), "word string, n int")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'clash' AS root"
    )


@pytest.mark.parametrize("letters", ["a", "ab", "abé😀"])
def test_one_edit_pairs_yields_each_pair_once(letters):
    words = generate_random_words(random.Random(1), 400, letters, 0, 7)
    expected = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    actual = [
        (words[min(ranks)], words[max(ranks)])
        for ranks in one_edit_pairs(Acceptor(words))
    ]
    assert expected and sorted(actual) == expected


def test_acceptor_has_one_state_per_suffix_set():
    words = generate_random_words(random.Random(2), 300, "abc", 1, 6)
    prefixes = {word[:i] for word in words for i in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(p) :] for word in words if word.startswith(p))
        for p in prefixes
    }
    assert len(Acceptor(words).arcs) == len(suffix_sets) < len(prefixes)
    assert (
        list(one_edit_pairs(Acceptor([])))
        == list(one_edit_pairs(Acceptor(["lone"])))
        == []
    )


@pytest.mark.parametrize("partition_words", [spelling.PARTITION_WORDS, 8])
def test_variant_groups_match_brute_force(spark, partition_words):
    rng = random.Random(3)
    counts = {
        word: rng.choice((5, 6, 25, 25, 125))
        for word in generate_random_words(rng, 700, "aé", 6, 9)
    }
    expected = list(brute_force_corrections(counts))
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert_rows_equal(
        group_variants(occurrences(spark, counts), partition_words=partition_words),
        expected,
    )


def test_common_prefix_and_suffix_do_not_skew_partitions(spark):
    words = [
        f"sameprefix{infix}sameending"
        for infix in generate_random_words(random.Random(4), 3000, "abcdefgh", 4, 6)
    ]
    vocabulary_df = spark.createDataFrame(
        [(word, 5) for word in words], "word string, n long"
    )
    partition_sizes = Counter(
        row.part
        for row in spelling._partition_vocabulary(vocabulary_df, 6, 100).collect()
    )
    assert max(partition_sizes.values()) <= 100


def test_long_correction_chain_resolves_to_single_root(spark):
    counts = {"b" * step + "a" * (9 - step): 2**step for step in range(10)}
    grouped = group_variants(
        occurrences(spark, counts), min_count=1, dominance=2
    ).collect()
    assert len(grouped) == 10 and {row.root for row in grouped} == {"b" * 9}


def test_handles_edge_case_rows(spark):
    long_word = "a" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "Harbour,HARBOUR7harbour " * 9),
        *[(3, "harbor")] * 5,
    ]
    rows += [
        (4, "ÉCLAIR éclair short " * 5),
        (5, f"{long_word} {long_word}a " * 5),
        (6, "seldom " * 4),
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "1 AS word", "2 AS n"
    )
    assert_rows_equal(
        group_variants(extract_words(docs_df)),
        [
            ("harbour", None, "harbour", 27, 1, None),
            ("harbor", "harbour", "harbour", 5, 1, 27),
        ]
        + [
            (word, None, word, 5, 1, None)
            for word in ("Éclair", "éclair", long_word, long_word + "a")
        ],
    )
    assert group_variants(occurrences(spark, {None: 9, "": 9})).collect() == []
    assert (
        group_variants(
            extract_words(spark.createDataFrame([], DOC_TEXT_SCHEMA))
        ).collect()
        == []
    )
