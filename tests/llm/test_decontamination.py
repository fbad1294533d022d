import hashlib
import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from fieldlake.llm import decontamination, queries
from fieldlake.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    DOC_TEXT_SCHEMA,
    get_executed_plan,
    generate_prose,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_ids - {None}
        )


def assert_matches_reference(spark, docs, items, window=10, gram=5):
    colliding_columns = "*", "1 AS words", "2 AS row", "3 AS window"
    result_df = find_contamination(
        spark.createDataFrame(docs, DOC_TEXT_SCHEMA).selectExpr(
            *colliding_columns, "4 AS item_id"
        ),
        spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
            *colliding_columns, "4 AS doc_id"
        ),
        window,
        gram,
    )
    positions = "flatten(transform(spans, it -> sequence(it.start, it.end - 1)))"
    expected = list(brute_force_contamination(docs, items, window))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_hit", positions, "item_ids"),
        expected,
    )
    return expected


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 2)])
def test_finds_all_matching_windows_with_small_vocabulary(spark, window, gram):
    rng = random.Random(window)
    items = [
        (i, " ".join(generate_words(rng, rng.randint(4, 30), 3))) for i in range(40)
    ]
    docs = [
        (i, " ".join(generate_words(rng, rng.randrange(60), 3))) for i in range(400)
    ]
    assert (
        50
        < sum(
            row[2] > 0
            for row in assert_matches_reference(spark, docs, items, window, gram)
        )
        < 400
    )


def test_edge_cases_match_reference(spark):
    rng = random.Random(13)
    passage = generate_prose(rng, 30).split()
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (10, " ".join(passage[5:20])),
    ]
    items += [
        (2, None),
        (3, "?!"),
        (4, "Éclair"),
        (None, "no item id"),
        (5, "la " * 12),
    ]
    docs = [(i, f"x {' '.join(passage[i % 20 :][: 9 + i // 20])} y") for i in range(40)]
    docs += [
        (50, None),
        (51, ""),
        (None, "NO_item-ID"),
        (52, "ÉCLAIR"),
        (52, "ÉCLAIR"),
        (52, "éclair"),
    ]
    docs += [
        (53, "la, " * 3000),
        (54, generate_prose(rng, 200_000) + "\n".join(passage).upper()),
    ]
    assert_matches_reference(spark, docs, items)


def test_word_arrays_are_not_copied_per_fingerprint_or_shuffled(spark, monkeypatch):
    plans, original_stage = [], decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: plans.append(get_executed_plan(df)) or original_stage(df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    queries.benchmark_contamination(session, get_sample_folder())
    assert all(re.search(r"\*\(\d+\) Generate", plan) for plan in plans)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans[1]) == [
        "_groupingexpression"
    ]
    assert not re.search("Python|Arrow", "".join(plans))


def test_instruction_shared_by_all_items_matches_once_per_document(spark):
    rng = random.Random(15)
    instruction = generate_prose(rng, 14)
    items = [(i, f"{instruction} {generate_prose(rng, 12)}") for i in range(300)]
    docs = [
        (i, f"{generate_prose(rng, 9)} {instruction} {generate_prose(rng, 9)}")
        for i in range(400)
    ]
    assert_matches_reference(spark, [*docs, *items[:5]], items)
    input_dfs = spark.createDataFrame(docs, DOC_TEXT_SCHEMA), spark.createDataFrame(
        items, ITEMS_SCHEMA
    )
    assert decontamination._match_windows(
        *decontamination._build_search_inputs(*input_dfs)
    ).count() <= 30 * len(docs)


def test_handles_empty_tables(spark):
    assert_matches_reference(spark, [(1, "some words")], [])
    assert_matches_reference(spark, [], [(1, "some words")])


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "the secret answer is here"),
        (1, "same id"),
        (None, None),
        (None, "Secret answer!"),
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "7 AS text_key"
    )
    clean_df = decontaminate(
        docs_df, spark.createDataFrame([(1, "secret answer")], ITEMS_SCHEMA)
    )
    assert_rows_equal(clean_df, [(1, "same id", 7), (None, None, 7)])


def test_sample_documents_match_reference(spark):
    docs = read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    items = read_sample_rows("benchmark", "item_id", "text", size="sf0.01")
    expected = []
    for doc_id, n_words, n_hit, _, matched_ids in brute_force_contamination(
        docs, items
    ):
        ids_hash = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(matched_ids), ids_hash, n_hit > 0))
    assert_rows_equal(
        queries.benchmark_contamination(spark, get_sample_folder("sf0.01")), expected
    )
