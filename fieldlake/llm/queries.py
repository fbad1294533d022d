"""Queries that run each operator on its full input table, read from ``NAME.parquet`` in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import (
    decontamination,
    html_extraction,
    quality,
    spelling,
    url_filter,
    whitening,
)
from fieldlake.llm.frames import WORD, null_to_empty, read_table
from fieldlake.llm.jaccard_join import JaccardJoin
from fieldlake.llm.mixing import CorpusMix, MixConfig
from fieldlake.llm.preferences import format_preferences
from fieldlake.llm.shingles import ShingleSimilarity
from fieldlake.llm.substring_dedup import remove_repeats
from fieldlake.llm.token_counts import UnigramModel, count_tokens
from fieldlake.llm.token_store import TokenStore, tokenizer_file
from fieldlake.llm.web_archive import WebArchive, build_response_records
from fieldlake.storage import new_scratch_path

# Crawl allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_passes=2)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels bootstrapped from the pages."""
    pages_df = read_table(spark, folder, "pages")
    model = html_extraction.train(html_extraction.bootstrap_labels(pages_df))
    return html_extraction.extract(pages_df, model).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    join = JaccardJoin(
        read_table(spark, folder, "documents"), ShingleSimilarity(words=4, percent=85)
    )
    return join.components().select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, based on ten-word windows."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        window=10,
    )
    is_contaminated = (F.col("n_hit") > 0).alias("contaminated")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", is_contaminated
    )


def preference_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Format each chosen/rejected conversation pair as one prompt and two masked completions."""
    return format_preferences(read_table(spark, folder, "preference_pairs"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using the unigram model from ``COUNTING_VOCABULARY``."""
    model = UnigramModel.from_sentencepiece(tokenizer_file(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, folder, "documents"), model)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``URL_RULES`` rule that applies to each page, along with its verdict."""
    rules_df = url_filter.create_rules_df(spark, URL_RULES)
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, folder, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document under ``MIX_CONFIG``, with source size and target."""
    usage_df = CorpusMix(read_table(spark, folder, "documents"), MIX_CONFIG).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def encode_and_read_back(docs: DataFrame, destination: str | None = None) -> DataFrame:
    """Write a token store and read its document listing back from the files."""
    destination = destination or new_scratch_path(docs.sparkSession, "tokens")
    store = TokenStore(docs.sparkSession, destination)
    store.write(docs, tokenizer_file(TOKENIZER), END_OF_DOCUMENT)
    return store.documents(with_ids=False)


def token_ids(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write a new token store and return the location and checksum of each document's token ids."""
    return encode_and_read_back(read_table(spark, folder, "documents"), destination)


def archived_pages(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write the pages to a new web archive and read back each page's record metadata."""
    archive = WebArchive(spark, destination or new_scratch_path(spark, "archive"))
    archive.write(build_response_records(read_table(spark, folder, "pages")))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word in the documents' vocabulary to its more frequent canonical spelling."""
    return spelling.group_variants(
        spelling.extract_words(read_table(spark, folder, "documents"))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return whitening.whiten(embeddings_df, whitening.fit(embeddings_df)).select(
        "vec_id", "whitened"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining words."""
    deduplicated_df = remove_repeats(read_table(spark, folder, "documents"), window=35)
    kept_words = F.regexp_extract_all(null_to_empty("kept_text"), F.lit(WORD), 0).alias(
        "kept"
    )
    return deduplicated_df.select("doc_id", "n_removed", kept_words).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
