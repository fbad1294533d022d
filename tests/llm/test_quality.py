"""The texts written out here are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldlake.llm import queries
from fieldlake.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    NOTICE_CUES,
    assess_quality,
    clean_documents,
    first_failed_line_rule,
)
from tests.llm.corpora import (
    DOC_TEXT_SCHEMA,
    get_executed_plan,
    generate_prose,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def is_prose(line):
    def is_frequent(pattern, min_count, chars_per_match):
        return len(re.findall(pattern, line, re.ASCII)) >= max(
            min_count, len(line) / chars_per_match
        )

    normalized = " ".join(re.findall(r"\w+", line.lower(), re.ASCII))
    boilerplate_chars = sum(
        len(phrase) * f" {normalized} ".count(f" {phrase} ")
        for phrase in BOILERPLATE_PHRASES
    )
    has_notice_cue = "©" in line or any(
        f" {cue} " in f" {normalized} " for cue in NOTICE_CUES
    )
    is_notice = (
        line.lstrip().startswith("©")
        or boilerplate_chars
        and (has_notice_cue or 4 * boilerplate_chars >= len(line))
    )
    ends_sentence = [
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…")) for word in line.split()
    ]
    num_capitalised = sum(word[0].isupper() for word in line.split())
    violations = [
        normalized in NAVIGATION_PHRASES,
        is_notice and len(line) <= 300,
        is_frequent(r"\s[|>»›·•/](?!\S)", 2, 30),
        is_frequent(r" (\S+) \1 \1(?!\S)", 2, 80),
        is_frequent(r"[#*$%&|<>]", 3, 10),
        is_frequent(r"[!?][!?]+", 2, 30),
        not ends_sentence[-1] and num_capitalised >= max(5, 0.8 * len(ends_sentence)),
    ]
    return any(ends_sentence) and not any(violations)


def reference_clean_text(text):
    lines, kept_lines = text.split("\n"), []
    for i, line in enumerate(lines):
        if not line.strip() or (line not in lines[:i] and is_prose(line)):
            kept_lines.append(line)
    kept_chars, total_chars = (
        sum(len(line.strip(" ")) for line in group) for group in (kept_lines, lines)
    )
    return (
        "\n".join(kept_lines),
        not reference_metrics(text)[-1] and 1 - kept_chars / total_chars <= 0.3,
    )


def test_cleaned_sample_documents_match_reference(spark):
    rows = read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    assessed_df = assess_quality(spark.createDataFrame(rows, DOC_TEXT_SCHEMA)).select(
        "doc_id", "clean_text", "kept"
    )
    assert_rows_equal(
        assessed_df, [(doc_id, *reference_clean_text(text)) for doc_id, text in rows]
    )


def test_reports_first_failed_rule_for_each_line(spark):
    expected_rules = {
        "Home | News | Weather | About.": "menu",
        "» Read more...": "link",
        "This site uses cookies.": "notice",
        "© 2020 Valley Post.": "notice",
        "By going on to the next page of the shop you agree to the privacy policy.": "notice",
        "Valley Post Media Holdings © 2020, registered in the town. All rights reserved.": "notice",
        "The regulator fined the firm because its privacy policy had misled customers.": None,
        "Home Products Offers Cart Inc. Search Help": "labels",
        "Ana Silva Met Dr. Lee In New York.": None,
        "ชาวบ้านช่วยกันปลูกป่าริมแม่น้ำเมื่อเช้านี้ และจะกลับมาดูแลต้นไม้ทุกสัปดาห์": None,
        "หน้าแรก ข่าว กีฬา ติดต่อเรา": "no_sentence_end",
        "دریا کا پانی اتر گیا۔": None,
        "We sell boats boats boats and nets nets nets here.": "stutter",
        "It went on on on and ended.": None,
        "cheap$$$ pills### now.": "symbols",
        "WIN!! NOW!! FREE!!": "exclamations",
        "boats nets fuel prices": "no_sentence_end",
        'They said: "It costs $5 & up."\r': None,
        "A sentence ends. Another is cut": None,
        "川の水が引いた。": None,
        "No.": None,
        " \t": None,
        "The court read the terms of use aloud, "
        + "and then it read on " * 20
        + "again.": None,
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in expected_rules], "line string"
    )
    assert_rows_equal(
        lines_df.select("line", first_failed_line_rule(F.col("line"))),
        expected_rules.items(),
    )


def test_filters_lines_then_drops_documents_over_loss_threshold(spark):
    rng = random.Random(10)
    first = generate_prose(rng, 40)
    second = generate_prose(rng, 40)
    menu = " | ".join(generate_prose(rng, 40).split())
    rows = [
        (1, f"Sign in\n{first}\n\nSo.\n\n{second}\nSo."),
        (2, f"{first}\n{menu}"),
        (3, "Too short."),
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "'mine' AS kept", "NULL AS row"
    )
    assert_rows_equal(
        clean_documents(docs_df), [(1, f"{first}\n\nSo.\n\n{second}", "mine", None)]
    )
    assert get_executed_plan(clean_documents(docs_df)).count("ArrowEvalPython") == 1

    dropped_doc = assess_quality(docs_df).filter("doc_id = 2").first()
    assert (dropped_doc.line_faults, dropped_doc.base_failed, dropped_doc.kept) == (
        ["menu"],
        False,
        False,
    )
    assert dropped_doc.lost_share == pytest.approx(len(menu) / len(first + menu))


def test_handles_edge_case_rows(spark):
    rng = random.Random(11)
    chars = [
        "a",
        "b",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x85",
        "\x1c",
        "#",
        "\0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(chars, k=rng.randrange(80))))
        for doc_id in range(10, 200)
    ]
    rows += [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(25))))
        for doc_id in range(200, 300)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "!" * 1_000_000),
    ]
    rows += [(5, "\n".join(generate_prose(rng, 6) for _ in range(50_000)))]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "'x' AS n_words", "1 AS same", "2 AS same"
    )
    result_df = assess_quality(docs_df)
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter("kept AND base_failed OR kept IS NULL").count() == 0
    assert "Exchange" not in get_executed_plan(result_df)
    assert clean_documents(spark.createDataFrame([], DOC_TEXT_SCHEMA)).collect() == []


def test_sample_documents_match_reference_metrics_and_labels(spark):
    result_df = queries.document_quality(spark, get_sample_folder("sf0.01"))
    rows = read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    predictions = dict(
        result_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows("labels", "doc_id", "quality", size="sf0.01")
    correct = [
        predictions[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(correct) / len(correct) > 0.98


def test_capitalised_line_is_prose_only_with_terminal_punctuation(spark):
    terminal_suffixes = [".", "! \t\r", '?")', "…’]» ", "।", "。", "？ "]
    non_terminal_suffixes = ["", " ", ")", '. "', "。)", ".x", ",\x0b"]
    rows = [
        (f"Home Inc. Search Help Cart News{suffix}",)
        for suffix in terminal_suffixes + non_terminal_suffixes
    ]
    failed_rules_df = spark.createDataFrame(rows, "line string").select(
        first_failed_line_rule(F.col("line"))
    )
    assert [row[0] for row in failed_rules_df.collect()] == [None] * 7 + ["labels"] * 7


def test_computes_all_metrics_in_single_pass(spark):
    plan = get_executed_plan(
        assess_quality(spark.createDataFrame([(1, "a b")], DOC_TEXT_SCHEMA)).select(
            *METRIC_COLUMNS[:3]
        )
    )
    assert plan.count("_measure_all(") == 1
    assert (
        "regexp_replace(coalesce" not in plan
        and "regexp_extract_all(coalesce" not in plan
    )


def test_metrics_match_spark_regex_for_null_empty_and_invalid_utf8(spark):
    # The invalid UTF-8 sequences are synthetic test data.
    rng = random.Random(12)
    fragments = [
        b"a",
        b" ",
        b"\t",
        b"#",
        "é😀\xa0".encode(),
        b"\xed\xa0\xbd",
        b"\xed\xb0",
        b"\xff",
    ]
    fragments += [b"\x80", b"\xc3", b"\xe2\x82", b"\xf0\x9f"]
    texts = [None, b"", b" \n"]
    texts += [b"".join(rng.choices(fragments, k=9)) + b"ends." for _ in range(300)]
    docs_df = spark.createDataFrame([(raw,) for raw in texts * 2], "raw binary")
    text_col = F.coalesce("text", F.lit(""))
    rows = (
        assess_quality(docs_df.select(F.col("raw").cast("string").alias("text")))
        .select(
            *METRIC_COLUMNS[:3],
            F.regexp_count(text_col, F.lit(r"\S+")),
            F.length(F.regexp_replace(text_col, r"\s+", "")),
            F.regexp_count(text_col, F.lit("[#*$%&|<>]")),
        )
        .collect()
    )
    assert len(rows) == 2 * len(texts)
    assert [row[:3] for row in rows] == [row[3:] for row in rows]
