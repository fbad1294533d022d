import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fieldlake.llm import substring_dedup
from fieldlake.llm.count_min import CountMin
from fieldlake.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    DOC_TEXT_SCHEMA,
    edited,
    generate_prose,
    assert_rows_equal,
    generate_words,
)


def brute_force_dedup(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        list(zip(*(words[shift:] for shift in range(window))))
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word.decode() for i, word in enumerate(words) if i not in removed_positions
        ]
        num_spans = sum(i - 1 not in removed_positions for i in removed_positions)
        yield doc_id, len(removed_positions), sorted(
            removed_positions
        ), num_spans, kept_words


def assert_matches_reference(spark, rows, window=35, sketch=None):
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS spans", "3 AS `a.b`"
    )
    cleaned_df = remove_repeats(docs_df, window, sketch)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "key",
        "a.b",
        "spans",
        "n_removed",
        "kept_text",
    ]
    removed_positions_expr = (
        "flatten(transform(spans, it -> sequence(it.start, it.end - 1)))"
    )
    kept_words_expr = r"regexp_extract_all(coalesce(kept_text, ''), r'\S+', 0)"
    expected = list(brute_force_dedup(rows, window))
    assert_rows_equal(
        cleaned_df.selectExpr(
            "doc_id",
            "n_removed",
            removed_positions_expr,
            "size(spans)",
            kept_words_expr,
        ),
        expected,
    )
    return expected


@pytest.mark.parametrize(
    "sketch",
    [
        None,
        CountMin(shards=5, width_bits=12),
        CountMin(shards=1, depth=1, width_bits=1),
    ],
)
def test_result_is_exact_despite_sketch_false_positives(spark, sketch, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(80), 7)))
        for doc_id in range(400)
    ]
    expected = assert_matches_reference(spark, rows, 6, sketch)
    assert (
        0.2 < sum(row[1] for row in expected) / sum(len(row[4]) for row in expected) < 5
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    passage = generate_prose(rng, 60).split()
    single_window_text = generate_prose(rng, 35)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t" * 50),
        (4, "short"),
        (4, "short"),
        (5, "la " * 35),
    ]
    rows += [
        (6, "lo " * 36),
        (None, single_window_text),
        (None, single_window_text),
        (7, "\r\n".join(passage)),
    ]
    rows += [
        (8, f"{generate_prose(rng, 150_000)} {' '.join(passage[:35])} é\xa0é"),
        (9, " ".join(passage[:34])),
    ]
    rows += [(10, " ".join(passage).upper()), (11, " ".join(edited(rng, passage, 1)))]
    removed_counts = {row[0]: row[1] for row in assert_matches_reference(spark, rows)}
    assert [removed_counts[doc_id] for doc_id in (5, 6, None, 8, 9, 10)] == [
        0,
        36,
        35,
        35,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "x" * 100)], [(1, generate_prose(random.Random(1), 99))]],
)
def test_handles_input_without_duplicates(spark, rows):
    assert_matches_reference(spark, rows)


def test_preserves_whitespace_around_kept_words(spark):
    rows = [
        (1, "Title\n\nsaid  twice\nend.\n"),
        (2, "said twice"),
        (3, " as it\twas "),
        (4, None),
    ]
    cleaned_df = remove_repeats(spark.createDataFrame(rows, DOC_TEXT_SCHEMA), window=2)
    assert_rows_equal(
        cleaned_df.select("doc_id", "kept_text"),
        [(1, "Title\n\nend.\n"), (2, ""), (3, " as it\twas "), (4, None)],
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(7)
    sketch = CountMin(shards=4, width_bits=16)
    hashes = rng.integers(0, 2**64, 60_000, np.uint64)
    blocks = np.split(
        rng.permutation([*hashes, *hashes[:3000], *[hashes[0]] * 1000]), 8
    )
    sketches = pa.Table.from_batches(
        [sketch.sketch(block_id, block) for block_id, block in enumerate(blocks)]
    )
    merged = pa.concat_tables(
        sketch.merge(sketches.filter(pc.field("shard") == shard)) for shard in range(4)
    )
    candidates = {
        item
        for block_id, block in enumerate(blocks)
        for item in block[
            sketch.seems_repeated(block, merged.filter(pc.field("block") == block_id))
        ]
    }
    assert candidates >= set(hashes[:3000])
    assert 0 < len(candidates) - 3000 < 0.015 * len(hashes)


def test_sketch_shard_count_scales_with_corpus_size():
    assert [CountMin.for_items(10**power).shards for power in (0, 9, 12)] == [
        1,
        477,
        476_838,
    ]
