"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides hash their n-grams of ``gram`` words and keep the minimum hash in each window of
``window`` words. A shared window selects the same n-gram on both sides, so joining on these
fingerprints yields a seed for every shared window. Each seed is expanded to the windows containing
it, which are then matched word for word, so hash collisions cannot affect the result. Windows are
deduplicated across benchmark items, so the cost scales with documents plus items.

The corpus is scanned once and its texts are not shuffled: a fixed-size bitmap filters out almost
all fingerprints map-side, and only the remainder are joined with the benchmark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import is_true, let, alias_columns
from fieldlake.llm.frames import ascii_lower, digest, numbers, null_to_empty, stage

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The bitmap has at most 2^21 rows of two longs regardless of benchmark size, so it is broadcast.
_BITMAP_CELL_BITS = 21
_POSITION_BITS = 32


def _words() -> Column:
    return F.array_remove(
        F.split(ascii_lower(null_to_empty("text")), _SEPARATORS), ""
    ).alias("words")


def _winnow(words: Column, window: int, gram: int) -> Column:
    """Return ``(window, gram, at)`` for the leftmost minimum-hash n-gram in each window."""

    def pack_hash_and_position(position: Column) -> Column:
        gram_hash = F.xxhash64(*(words[position + offset] for offset in range(gram)))
        return F.shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(position)

    def window_minima(grams: Column) -> Column:
        if window == gram:
            return grams
        return F.transform(
            numbers(F.size(words) - (window - 1)),
            lambda start: F.least(
                *(grams[start + offset] for offset in range(window - gram + 1))
            ),
        )

    def to_gram_struct(minimum: Column) -> Column:
        position = minimum.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            *alias_columns(window=F.lit(window), gram=F.lit(gram), at=position)
        )

    grams = F.transform(numbers(F.size(words) - (gram - 1)), pack_hash_and_position)
    return F.transform(F.array_distinct(let(grams, window_minima)), to_gram_struct)


def _explode_selected_grams(texts: DataFrame, picks: Column) -> DataFrame:
    # Exploding a precomputed column uses codegen, which shares ``words`` across the output rows. An
    # expression with lambdas would be interpreted and copy ``words`` for every selected n-gram.
    with_picks = texts.withColumn("picks", picks)
    return with_picks.select(
        *texts.columns, F.posexplode_outer("picks").alias("nth", "pick")
    )


def _fingerprint_with_context() -> list[Column]:
    """Return the selected n-gram's hash and the context words of any window containing it."""
    window = F.col("pick.window")
    gram = F.col("pick.gram")
    position = F.col("pick.at")
    lookback = F.least(position, window - gram)
    return alias_columns(
        window=window,
        fingerprint=F.xxhash64(window, F.slice("words", position + 1, gram)),
        before=F.slice("words", position - lookback + 1, lookback),
        onward=F.slice("words", position + 1, window),
    )


def _expand_to_windows(picks: DataFrame) -> DataFrame:
    """Emit a row per window containing the n-gram, with text ``stretch`` and offset ``back``."""
    window = F.col("window")
    lookback = F.col("back")
    n_before = F.size("before")
    window_text = F.array_join(
        F.slice(F.concat("before", "onward"), n_before - lookback + 1, window), " "
    )
    return (
        picks.withColumn("back", F.explode(F.sequence(F.lit(0), n_before)))
        .filter(lookback + F.size("onward") >= window)
        .withColumn("stretch", window_text)
    )


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return distinct ``(fingerprint, stretch)`` rows with ``item_ids`` and its hash ``owners``."""
    words = F.col("words")
    effective_window = F.least(F.size(words), F.lit(window))
    picks = F.coalesce(
        *(
            F.when(effective_window == n, _winnow(words, n, min(n, gram)))
            for n in range(1, window + 1)
        )
    )
    return (
        benchmark.select("item_id", _words())
        .transform(_explode_selected_grams, picks)
        .filter("pick IS NOT NULL")
        .select("item_id", *_fingerprint_with_context())
        .transform(_expand_to_windows)
        .groupBy("fingerprint", "window", "stretch")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", digest(F.to_json("item_ids")))
    )


def _candidate_seeds(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return fingerprints that pass the bitmap filter, plus one ``opens`` row per document."""
    cell = F.shiftrightunsigned("fingerprint", 64 - _BITMAP_CELL_BITS).alias("cell")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("fingerprint", 64).cast("int")
    )
    bitmap = items.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    window_sizes = items.agg(F.collect_set("window")).first()[0] or [window]
    picks = F.concat(
        *(_winnow(F.col("words"), n, min(n, gram)) for n in sorted(window_sizes))
    )

    in_bitmap = is_true(F.col("bits").bitwiseAND(bit) != 0)
    seed = F.struct("window", "fingerprint", "at", "before", "onward")
    return (
        # There is no shuffle between id assignment and the write, so task retries get the same ids.
        docs.select(
            "doc_id",
            _words(),
            *alias_columns(
                row=F.monotonically_increasing_id(), text_key=digest("text")
            ),
        )
        .transform(_explode_selected_grams, picks)
        .select(
            "row",
            "doc_id",
            "text_key",
            *alias_columns(
                n_words=F.size("words").cast("long"), opens=~is_true(F.col("nth") > 0)
            ),
            "pick.at",
            *_fingerprint_with_context(),
        )
        .select("*", cell)
        .join(F.broadcast(bitmap), "cell", "left")
        .filter(F.col("opens") | in_bitmap)
        .select(
            "row",
            "doc_id",
            "text_key",
            "n_words",
            "opens",
            F.when(in_bitmap, seed).alias("seed"),
        )
    )


def _consecutive_runs(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous half-open ``(start, end)`` ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(*alias_columns(start=a, end=b + 1))
    )


def _match_windows(seeds: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Find benchmark windows in each document ``row``, as ``first`` and ``last`` word positions."""
    start = F.col("at") - F.col("back")
    return (
        seeds.filter("seed IS NOT NULL")
        .select("row", "text_key", "seed.*")
        .join(benchmark_windows.select("fingerprint"), "fingerprint", "left_semi")
        .transform(_expand_to_windows)
        .join(benchmark_windows, ["fingerprint", "window", "stretch"])
        .select(
            "row",
            "text_key",
            "owners",
            *alias_columns(first=start, last=start + F.col("window") - 1),
        )
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Collect matched word ``positions`` and ``owners`` hashes (``met``) per document ``row``."""
    span_positions = F.transform(
        F.collect_set(F.struct("first", "last")),
        lambda span: F.sequence(span["first"], span["last"]),
    )
    return matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(span_positions))).alias("positions"),
        F.sort_array(F.collect_set("owners")).alias("met"),
    )


def _item_summary_columns(item_ids: Column) -> dict[str, Column]:
    sorted_id_strings = F.sort_array(item_ids.cast("array<string>"))
    return {
        "item_ids": item_ids,
        "n_items": F.size(item_ids).cast("long"),
        "items_sha256": F.sha2(F.array_join(sorted_id_strings, ","), 256),
    }


def _resolve_matched_items(hits: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Resolve each distinct ``met`` array to its item ids, once for all documents that share it."""
    item_lookup = benchmark_windows.groupBy("owners").agg(
        F.any_value("item_ids").alias("item_ids")
    )
    merged_item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    )
    return (
        hits.select("met")
        .distinct()
        .withColumn("owners", F.explode("met"))
        .join(item_lookup, "owners")
        .groupBy("met")
        .agg(merged_item_ids.alias("item_ids"))
        .withColumns(_item_summary_columns(F.col("item_ids")))
    )


def _build_search_inputs(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Build and stage the document seeds and the benchmark windows."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be from 1 to window")
    benchmark_windows = stage(_benchmark_windows(benchmark, window, gram))
    return (
        stage(_candidate_seeds(docs, benchmark_windows, window, gram)),
        benchmark_windows,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``(doc_id, text_key, n_words, n_hit, spans, item_ids)`` per ``(doc_id, text)`` row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    matches if it is part of ``window`` consecutive words that also occur in a benchmark
    ``(item_id, text)`` row; shorter items must match in full. ``spans`` holds the contiguous
    ``(start, end)`` ranges of matched words, zero-based and end-exclusive. ``text_key`` is the
    ``digest`` of the text. The output also includes ``n_items`` and ``items_sha256`` (the hash of
    the ids, sorted as strings and comma-joined), which stay compact when ``item_ids`` would repeat
    a long list for every document.

    Null or empty text has no words, on either side. Texts are never truncated. Every document row
    produces one result, even if its id is null or duplicated. Item ids are deduplicated; an item
    with a null id still matches words but is not listed. An empty benchmark matches nothing, an
    empty ``docs`` produces no rows, and other columns are ignored.
    """
    seeds, benchmark_windows = _build_search_inputs(docs, benchmark, window, gram)
    hits = stage(_aggregate_hits(_match_windows(seeds, benchmark_windows)))
    positions = F.coalesce("positions", F.array())
    return (
        seeds.filter("opens")
        .join(
            hits.join(stage(_resolve_matched_items(hits, benchmark_windows)), "met"),
            "row",
            "left",
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            *alias_columns(
                n_hit=F.size(positions).cast("long"), spans=_consecutive_runs(positions)
            ),
            *(
                F.coalesce(name, default).alias(name)
                for name, default in _item_summary_columns(F.array()).items()
            ),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **winnow_options: int
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no match."""
    matches = _match_windows(*_build_search_inputs(docs, benchmark, **winnow_options))
    # Stage the keys so Spark can broadcast them if they are few, or else split a skewed join key.
    contaminated_keys = stage(matches.select("text_key").distinct())
    return docs.join(
        contaminated_keys,
        digest(docs["text"]) == contaminated_keys["text_key"],
        "left_anti",
    )
