"""All conversations here are made up for the tests."""

import os
import random
import re
from collections import Counter
from functools import reduce
from itertools import groupby
from operator import add

from fieldlake.llm import queries
from fieldlake.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpora import get_executed_plan, assert_rows_equal, read_sample_rows

TURNS_SCHEMA = "pair_id long, side string, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(start="<s>", end="</s>", trained_role="bot")


def formatted(spark, rows, **options):
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS chosen", "2 AS part"
    )
    return format_preferences(turns_df, SHORT_TEMPLATE, **options)


def test_formats_single_pair(spark):
    rows = [(1, side, 0, "user", "Hi") for side in ("chosen", "rejected")]
    rows += [(1, "chosen", 1, "bot", "Olá 😀"), (1, "rejected", 7, "bot", "No")]
    result_df = formatted(spark, rows)
    assert result_df.first().asDict() == {
        "pair_id": 1,
        "part": 0,
        "n_parts": 1,
        "n_prompt_turns": 1,
        "prompt": "<s>user\nHi</s>\n",
        "chosen": "<s>bot\nOlá 😀</s>\n",
        "rejected": "<s>bot\nNo</s>\n",
        "chosen_mask": "00000001111111110",
        "rejected_mask": "00000001111110",
        "fault": None,
    }
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_random_pairs_match_reference(spark):
    def render(turns):
        return "".join(f"<s>{role}\n{text}</s>\n" for role, text in turns)

    def build_loss_mask(turns):
        return "".join(
            "0" * (len(role) + 4) + str(int(role == "bot")) * (len(text) + 4) + "0"
            for role, text in turns
        )

    rng, rows, expected = random.Random(8), [], []
    messages = [("user", "a"), ("bot", "a"), ("bot", "é\n")]
    for pair_id in range(300):
        prefix = rng.choices(messages, k=rng.randint(1, 4))
        conversations = [
            prefix + rng.choices(messages, k=rng.randrange(4)) for _ in range(2)
        ]
        for side, turns in zip(("chosen", "rejected"), conversations):
            turn_numbers = sorted(rng.sample(range(20), len(turns)))
            rows += [
                (pair_id, side, turn, *message)
                for turn, message in zip(turn_numbers, turns)
            ]
        prompt = os.path.commonprefix(conversations)
        completions = [turns[len(prompt) :] for turns in conversations]
        is_trainable = all(
            "1" in build_loss_mask(completion) for completion in completions
        )
        fault = (
            "identical"
            if conversations[0] == conversations[1]
            else None if is_trainable else "nothing_to_train"
        )
        expected.append(
            (
                pair_id,
                len(prompt),
                render(prompt),
                *map(render, completions),
                *map(build_loss_mask, completions),
                fault,
            )
        )
    rng.shuffle(rows)
    assert_rows_equal(formatted(spark, rows).drop("part", "n_parts"), expected)

    parts = formatted(spark, rows, turns_per_row=2).orderBy("pair_id", "part").collect()
    reassembled = [
        (
            pair_id,
            *(
                reduce(add, column)
                for column in zip(*(row[3:-1] for row in pair_parts))
            ),
        )
        for pair_id, pair_parts in groupby(parts, lambda row: row.pair_id)
    ]
    assert reassembled == [row[:-1] for row in expected]
    assert {(row.pair_id, row.fault) for row in parts} == {
        (row[0], row[-1]) for row in expected
    }
    assert Counter(row.pair_id for row in parts) == {
        row.pair_id: row.n_parts for row in parts
    }
    assert (
        max((row.prompt + row.chosen + row.rejected).count("<s>") for row in parts) <= 4
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[(1, "chosen", None, "bot", "last"), (1, "chosen", 0, None, None)],
        *[
            (1, "chosen", 1, "bot", "b"),
            (1, "chosen", 1, "bot", "a"),
            (1, "chosen", 1, "bot", "a"),
        ],
        *[(None, "chosen", 0, "bot", "lost"), (2, None, 0, "bot", "no side")],
        *[(3, "chosen", 0, "bot", "</s><s>user"), (3, "rejected", 0, "bot", long_text)],
        *[
            (4, side, turn, "bot", "")
            for side in ("chosen", "rejected")
            for turn in range(20_000)
        ],
    ]
    result = formatted(spark, rows).collect()
    pairs = {row.pair_id: row for row in result}
    assert {pair_id: row.fault for pair_id, row in pairs.items()} == {
        1: "missing_side",
        2: "missing_side",
        3: None,
        4: "identical",
    }
    assert (
        pairs[1].chosen
        == "<s>unknown\n</s>\n<s>bot\na</s>\n<s>bot\nb</s>\n<s>bot\nlast</s>\n"
    )
    assert pairs[3].chosen == "<s>bot\n< /s>< s>user</s>\n"
    assert len(pairs[3].chosen_mask) == len(pairs[3].chosen)
    assert pairs[3].rejected_mask.count("1") == len(long_text) + 4
    assert sorted(row.n_prompt_turns for row in result if row.pair_id == 4) == [
        3616,
        *[4096] * 4,
    ]
    assert formatted(spark, []).collect() == []


def test_formats_sample_conversations_as_prompts(spark, tmp_path):
    turns = sorted(read_sample_rows("conversations", "conv_id", "turn", "role", "text"))
    rows, expected = [], []
    for pair_id, conversation in groupby(turns, lambda turn: turn[0]):
        prompt_turns = [turn[1:] for turn in conversation]
        for side in ("chosen", "rejected"):
            rows += [
                (pair_id, side, *turn)
                for turn in [*prompt_turns, (10**6, "assistant", side)]
            ]
        prompt = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in prompt_turns
        )
        expected.append(
            (pair_id, prompt, "<|im_start|>assistant\nchosen<|im_end|>\n", None)
        )
    spark.createDataFrame(rows, TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/preference_pairs.parquet"
    )
    examples_df = queries.preference_examples(spark, str(tmp_path))
    assert_rows_equal(
        examples_df.select("pair_id", "prompt", "chosen", "fault"), expected
    )
