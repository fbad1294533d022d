import math
import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from fieldlake.llm import queries
from fieldlake.llm.token_counts import UnigramModel, count_tokens, score_pretokens
from fieldlake.llm.token_store import tokenizer_file
from tests.llm.corpora import (
    DOC_TEXT_SCHEMA,
    get_executed_plan,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
)

# "ab" has the same score as "a" + "b", which exercises tie-breaking.
TOY_MODEL = UnigramModel(
    {"▁": -2.0, "a": -1.0, "b": -2.0, "ab": -3.0, "ba": -2.5, "▁a": -1.5, "aéa": -4.0}
)


def enumerate_segmentations(word):
    if not word:
        yield 0.0, 0
    for length in range(1, len(word) + 1):
        if word[:length] in TOY_MODEL.pieces:
            for score, count in enumerate_segmentations(word[length:]):
                yield TOY_MODEL.pieces[word[:length]] + score, count + 1


def test_scores_match_brute_force_segmentation():
    words = [
        "".join(chars).encode()
        for n in range(1, 6)
        for chars in product("abé ", repeat=n)
    ]
    random.Random(7).shuffle(words)
    for word, n_tokens, best_score, forward_score in zip(
        words, *score_pretokens(pa.array(words), TOY_MODEL)
    ):
        segmentations = list(enumerate_segmentations(word))
        assert (best_score, n_tokens) == max(
            segmentations, key=lambda seg: (seg[0], -seg[1])
        )
        assert forward_score == pytest.approx(
            math.log(sum(math.exp(score) for score, _ in segmentations))
        )


def test_shared_prefix_is_scored_once(monkeypatch):
    root_state_counts = []
    original_step_back = TOY_MODEL.step_back

    def step_back_spy(states, bytes_before):
        root_state_counts.append(int((states == 0).sum()))
        return original_step_back(states, bytes_before)

    monkeypatch.setattr(TOY_MODEL, "step_back", step_back_spy)
    score_pretokens(pa.array([b"ababa", b"ababb", b"abab", b"b"]), TOY_MODEL)
    assert sum(root_state_counts) == len(
        {"a", "ab", "aba", "abab", "ababa", "ababb", "b"}
    )


def test_long_pretoken_scores_are_independent_of_batching():
    rng = random.Random(8)
    words = [
        "".join(rng.choices("abé", k=rng.randint(1100, 1500))).encode()
        for _ in range(100)
    ]
    for word, *batched_result in zip(
        words, *score_pretokens(pa.array(words), TOY_MODEL)
    ):
        (n_tokens,), (best_score,), (forward_score,) = score_pretokens(
            pa.array([word]), TOY_MODEL
        )
        assert batched_result == [n_tokens, best_score, pytest.approx(forward_score)]
    (n_tokens,), _, _ = score_pretokens(pa.array(["aéa".encode() * 1000]), TOY_MODEL)
    assert n_tokens == 1000


def test_count_tokens_handles_edge_cases(spark):
    long_word = "b" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a▁a  ab"),
        (3, "😀"),
        (3, "😀"),
        (4, "ab " * 400_000),
        (5, long_word),
    ]
    docs_df = spark.createDataFrame(rows, DOC_TEXT_SCHEMA).selectExpr(
        "*", "'clash' AS n_tokens"
    )
    counts_df = count_tokens(docs_df, TOY_MODEL)
    assert_rows_equal(
        counts_df.select("doc_id", "n_pretokens", "n_tokens"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 4, 5),
            (3, 1, 5),
            (3, 1, 5),
            (4, 400_001, 800_001),
        ]
        + [(5, 1, len(long_word) + 1)],
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert (
        count_tokens(spark.createDataFrame([], DOC_TEXT_SCHEMA), TOY_MODEL).collect()
        == []
    )


def test_sample_token_counts_match_tokenizers_library(spark):
    model = UnigramModel.from_sentencepiece(tokenizer_file(queries.COUNTING_VOCABULARY))
    pieces = [
        (
            (
                f"<0x{piece[0]:02X}>"
                if len(piece) == 1 and piece[0] > 127
                else piece.decode()
            ),
            score,
        )
        for piece, score in model.pieces.items()
    ]
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", -99.0), *pieces], 0, byte_fallback=True)
    )
    tokenizer.normalizer = normalizers.Prepend(" ")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(" ", "merged_with_next")
    assert_rows_equal(
        queries.token_counts(spark, get_sample_folder()).select("doc_id", "n_tokens"),
        [
            (doc_id, len(tokenizer.encode(text)))
            for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        ],
    )
