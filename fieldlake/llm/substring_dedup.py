"""Exact substring deduplication: remove passages that occur more than once anywhere in a corpus.

Grouping by every word window would shuffle many times the size of the corpus. Instead, the first
pass only counts windows in a count-min sketch, using four bytes per window (``count_min``). The
second pass groups the windows that the sketch estimates as repeated, keyed by 128 bits of the
SHA-256 of their words.

That aggregation only identifies the sketch's few false positives, which are the groups of size one.
All other candidates are duplicates, so no group is ever collected or joined back, no matter how
often its passage occurs.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from fieldlake.functions.expressions import is_true, let, alias_columns
from fieldlake.llm.batches import Batches, lengths_to_offsets, iter_rows
from fieldlake.llm.count_min import SKETCH_SCHEMA, CountMin
from fieldlake.llm.frames import (
    WORD,
    digest,
    numbers,
    integer_divide,
    stage,
    stage_and_clean_up,
    word_count,
)

WINDOW = 35
# Approximate amount of text a task holds at a time. Affects work distribution, not results.
BLOCK_BYTES = 6 << 20

# An odd constant with well-distributed bits (2^64 / golden ratio) and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# ``run`` is the run length for the first window in a run of consecutive candidates, otherwise 0.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int32(),
        "run": pa.int32(),
        "high": pa.int64(),
        "low": pa.int64(),
    }
)


def _window_hashes(
    texts: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated rolling hashes of all windows, and each text's offset into them."""
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    word_hashes = np.concatenate(hashes_per_text)
    lengths = np.array([len(hashes) for hashes in hashes_per_text])

    def powers(base: int) -> np.ndarray:
        return np.full(len(word_hashes), base, np.uint64).cumprod()

    prefix_sums = np.append(np.uint64(0), (word_hashes * powers(_HASH_BASE)).cumsum())
    window_counts = np.maximum(lengths - window + 1, 0)
    offsets = lengths_to_offsets(window_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        (lengths_to_offsets(lengths) - offsets)[:-1], window_counts
    )
    return (prefix_sums[starts + window] - prefix_sums[starts]) * powers(
        _HASH_BASE_INVERSE
    )[starts], offsets


def _sketch_blocks(sketch: CountMin, window: int, batches: Batches) -> Batches:
    for block_id, rows in groupby(iter_rows(batches), itemgetter(0)):
        hashes, _ = _window_hashes([text for _, text in rows], window)
        yield sketch.sketch(block_id, hashes)


def _window_digests(text: bytes, starts: np.ndarray, window: int) -> bytes:
    """Return the concatenated SHA-256 digests of the windows beginning at ``starts``."""
    words = text.split()
    normalised = b" ".join(words)
    word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    bounds = zip(
        word_offsets[starts].tolist(), (word_offsets[starts + window] - 1).tolist()
    )
    return b"".join([sha256(normalised[start:end]).digest() for start, end in bounds])


def _find_candidate_windows(
    sketch: CountMin, window: int, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Return the windows in a block of texts that the sketch estimates as repeated."""
    if not len(estimates):
        return _CANDIDATE_SCHEMA.empty_table()
    texts = block["text"].to_pylist()
    hashes, offsets = _window_hashes(texts, window)
    candidate_indices = np.flatnonzero(sketch.seems_repeated(hashes, estimates))
    text_indices = offsets.searchsorted(candidate_indices, "right") - 1
    starts = candidate_indices - offsets[text_indices]

    run_starts = np.flatnonzero(
        (np.diff(candidate_indices, prepend=-2) > 1) | (starts == 0)
    )
    run_lengths = np.zeros(len(candidate_indices), np.int32)
    run_lengths[run_starts] = np.diff(run_starts, append=len(candidate_indices))
    starts_per_text = zip(
        texts, np.split(starts, candidate_indices.searchsorted(offsets[1:-1]))
    )
    digests = b"".join(
        _window_digests(text, text_starts, window)
        for text, text_starts in starts_per_text
        if len(text_starts)
    )
    high, low = (
        np.frombuffer(digests, np.int64).reshape(len(candidate_indices), -1).T[:2]
    )
    return pa.table(
        [block["row"].take(text_indices), starts, run_lengths, high, low],
        _CANDIDATE_SCHEMA,
    )


def _prepare_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return the texts that may be long enough to contain a window, each with a unique ``row`` id.

    Two copies are enough to mark a text as repeated, so at most two are kept. Only the first has
    a ``key``.
    """
    texts_df = docs.select("text").where(F.octet_length("text") >= 2 * window - 1)
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2)))).alias(
        "copy"
    )
    # There is no shuffle between id assignment and the write, so task retries cannot duplicate ids.
    columns = alias_columns(
        row=F.monotonically_increasing_id(),
        key=F.when(F.col("copy") == 1, digest("text")),
        words=word_count("text"),
        bytes=F.octet_length("text"),
        text=F.col("text").cast("binary"),
    )
    return stage(
        texts_df.groupBy("text").count().select("text", copy_number).select(*columns)
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(*alias_columns(start=start, end=end))


def _covered_spans(edges: Column, window: int) -> Column:
    """Return the ``(start, end)`` word spans covered by repeated windows.

    ``edges`` are the sorted positions at which windows switch between unique and repeated.
    """

    def merge_runs(runs: Column) -> Column:
        def has_gap(prev_run: Column, next_run: Column) -> Column:
            return ~is_true(next_run["start"] < prev_run["end"] + window)

        first_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
        last_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
        return F.zip_with(
            first_runs,
            last_runs,
            lambda a, b: _span(a["start"], b["end"] + (window - 1)),
        )

    pair_indices = numbers(F.shiftright(F.size(edges), 1))
    pairs = F.transform(pair_indices, lambda i: _span(edges[2 * i], edges[2 * i + 1]))
    return let(F.filter(pairs, lambda run: run["start"] < run["end"]), merge_runs)


def _repeated_spans(docs: DataFrame, window: int, sketch: CountMin | None) -> DataFrame:
    """Return ``(key, spans)`` for each text with a repeated window, keyed by its ``digest``."""
    texts_df = _prepare_texts(docs, window)
    n_rows, n_words, n_bytes = (
        texts_df.agg(F.count("*"), F.sum("words"), F.sum("bytes")).fillna(1).first()
    )
    sketch = sketch or CountMin.for_items(n_words)
    # The groupBy left the texts in hash order, so equal row ranges have similar byte sizes.
    block_id = integer_divide("row", max(BLOCK_BYTES * n_rows // n_bytes, 1)).alias(
        "block"
    )

    sketches_df = texts_df.select(block_id, "text").mapInArrow(
        partial(_sketch_blocks, sketch, window), SKETCH_SCHEMA
    )
    estimates_df = stage(
        sketches_df.groupBy("shard").applyInArrow(
            lambda shard: sketch.merge(shard), SKETCH_SCHEMA
        )
    )
    candidates_df = stage(
        texts_df.select(block_id, "row", "text")
        .groupBy("block")
        .cogroup(estimates_df.groupBy("block"))
        .applyInArrow(
            lambda block, estimates: _find_candidate_windows(
                sketch, window, block, estimates
            ),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
    )

    false_positives_df = (
        candidates_df.groupBy("high", "low")
        .agg(
            *alias_columns(
                occurrences=F.count("*"), row=F.min("row"), start=F.min("start")
            )
        )
        .where("occurrences = 1")
        .select("row", "start", F.lit(1).alias("run"))
    )
    edges = F.collect_list(F.array("start", F.col("start") + F.col("run")))
    return (
        false_positives_df.unionByName(
            candidates_df.where("run > 0").drop("high", "low")
        )
        .groupBy("row")
        .agg(F.sort_array(F.flatten(edges)).alias("edges"))
        .join(texts_df.where("key IS NOT NULL").select("row", "key"), "row")
        .select("key", _covered_spans(F.col("edges"), window).alias("spans"))
        .where(F.size("spans") > 0)
    )


def _join_uncovered_pieces(spans: Column, pieces: Column) -> Column:
    """Concatenate the pieces that are not covered by any span."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(pieces))
    uncovered = F.zip_with(
        starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
    )
    return F.array_join(F.flatten(uncovered), "")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, sketch: CountMin | None = None
) -> DataFrame:
    """Remove repeated passages from ``text``, adding ``spans``, ``n_removed`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in
    the same text or another. The first occurrence is removed too. Words are split on ASCII
    whitespace and compared exactly. ``spans`` are the zero-based, end-exclusive ``(start, end)``
    ranges of removed words. In ``kept_text``, each remaining word keeps its trailing whitespace.
    By default ``sketch`` is sized for the corpus; its dimensions do not affect results.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate rows
    count as repeats of each other regardless of their ids. Input columns with the same name as an
    added column are replaced; all others pass through, including nulls. Empty input gives empty
    output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spans_df = stage_and_clean_up(
        docs.sparkSession, partial(_repeated_spans, docs, window, sketch)
    )
    input_df = docs.drop("spans", "n_removed", "kept_text")
    spans = spans_df["spans"]
    spans_or_empty = F.coalesce(spans, F.array())
    n_removed = F.aggregate(
        spans_or_empty, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    pieces = F.regexp_extract_all("text", F.lit(rf"{WORD}\s*"), 0)
    kept_text = F.when(spans.isNull(), F.col("text")).otherwise(
        let(pieces, partial(_join_uncovered_pieces, spans))
    )
    return input_df.join(spans_df, digest("text") == spans_df["key"], "left").select(
        input_df["*"],
        *alias_columns(
            spans=spans_or_empty, n_removed=n_removed.cast("long"), kept_text=kept_text
        ),
    )
