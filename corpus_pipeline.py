"""Corpus pipeline: clean, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's documents and the input table directory.
Its output is staged as Parquet in the cluster's shared scratch space and read by the next stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import decontamination, jaccard_join, mixing, quality, queries
from fieldlake.llm.frames import read_table, stage_and_clean_up


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and filter out documents that fail the quality rules.

    Null and empty texts are dropped. Long texts are evaluated in full, and duplicate rows get the
    same result. ``n_chars`` is recomputed; other columns pass through, including nulls. Empty
    input produces empty output.
    """
    return _with_char_count(quality.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Non-null ids are
    preferred over null ids, and ties or duplicate rows collapse to one row. Texts without words
    are kept, and long texts are compared in full. Other columns pass through. Empty input produces
    empty output.
    """
    return jaccard_join.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share any sequence of ten consecutive words with a benchmark item.

    Matching uses only the text, so duplicate rows get the same result. Null and empty texts are
    kept. Other columns pass through. Empty input produces empty output.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the source mix, returning a row with the document's id each time it is sampled.

    Texts without words are dropped, a null source is treated as its own source, and duplicate rows
    count separately. A final partial pass may return excerpts of a text that spans several blocks.
    ``n_chars`` is recomputed; other columns pass through. Empty input produces empty output.
    """
    return _with_char_count(mixing.CorpusMix(docs, queries.MIX_CONFIG).documents())


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Tokenize each row's full text into a new token store and return the rows read back from it.

    A null or empty text is encoded as just the end token id. Null ids sort first and ties are
    broken by text; duplicate rows are all written. Other columns are ignored. Empty input produces
    an empty store.
    """
    return queries.encode_and_read_back(docs, destination)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The token store is written to ``destination``, which defaults to the shared scratch space.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        options = {"destination": destination} if stage_fn is write_token_ids else {}
        docs = stage_and_clean_up(
            spark, partial(stage_fn, spark, docs, sf_dir, **options)
        )
    return docs
