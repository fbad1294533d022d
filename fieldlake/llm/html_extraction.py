"""Extract the main text of web pages by classifying blocks with a conditional random field.

``train`` fits the model on a bounded sample of labelled pages, and ``extract`` applies it to all
pages without a shuffle. If no labelled pages are available, ``bootstrap_labels`` generates
synthetic ones from the crawl.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.llm import crf
from fieldlake.llm.batches import Batches, iter_rows
from fieldlake.llm.frames import numbers, null_to_empty, stage
from fieldlake.llm.html_blocks import Page
from fieldlake.llm.html_features import block_features
from fieldlake.llm.html_layouts import generate_labelled_page

TRAINING_PAGES = 800
_EXAMPLE_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)
_FILLER_WORDS = ["lorem", "ipsum", "dolor", "sit", "amet"]


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` pages, ordering by hash so that the sample is deterministic."""
    html = null_to_empty(F.make_valid_utf8("html")).alias("html")
    return pages_df.orderBy(F.xxhash64("html")).limit(max_pages).select(html)


def _generate_labelled_pages(batches: Batches) -> Batches:
    for html, seeds in iter_rows(batches):
        words = [word for block in Page(html).blocks for word in block.text.split()]
        synthetic_pages = [
            generate_labelled_page(words or _FILLER_WORDS, seed) for seed in seeds
        ]
        yield pa.record_batch({"html": synthetic_pages})


def bootstrap_labels(
    pages_df: DataFrame, count: int = TRAINING_PAGES, max_source_pages: int = 100
) -> DataFrame:
    """Generate about ``count`` labelled pages from the text of up to ``max_source_pages`` pages."""
    blank_page_df = pages_df.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("html")
    )
    sample_df = stage(_sample_pages(pages_df, max_source_pages).union(blank_page_df))
    layout_indices = numbers(F.lit(-(-count // sample_df.count())))
    seeds = F.transform(layout_indices, lambda index: F.xxhash64(index, F.col("donor")))
    numbered_df = sample_df.withColumn(
        "donor", F.row_number().over(Window.orderBy("html"))
    )
    return numbered_df.select("html", seeds).mapInArrow(
        _generate_labelled_pages, "html string"
    )


def _featurize_pages(batches: Batches) -> Batches:
    for batch in batches:
        pages = [Page(html) for html in batch["html"].to_pylist()]
        features = [block_features(page) for page in pages]
        labels = [[block.marked for block in page.blocks] for page in pages]
        yield pa.record_batch([features, labels], _EXAMPLE_SCHEMA)


def train(labelled_df: DataFrame, max_pages: int = TRAINING_PAGES) -> crf.ChainModel:
    """Fit on up to ``max_pages`` rows of ``html`` that mark their main text with ``data-content``.

    Features are computed on the executors; only the sample's are collected to the driver to fit.
    """
    examples_df = _sample_pages(labelled_df, max_pages).mapInArrow(
        _featurize_pages, from_arrow_schema(_EXAMPLE_SCHEMA)
    )
    return crf.fit(list(iter_rows(examples_df.toArrow().to_batches())))


def extract_main_text(model: crf.ChainModel, html: str) -> str:
    page = Page(html)
    labels = model.decode(block_features(page))
    return "\n\n".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def extract(pages_df: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A null or empty page yields an empty string. Each page is parsed independently
    and in full, regardless of length or nesting depth, so duplicate rows are preserved and empty
    input yields empty output. Existing ``text`` and ``n_chars`` columns are replaced; all other
    columns pass through unchanged, including nulls.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(model, html.as_py()) for html in html_batch], pa.string()
        )

    text = F.arrow_udf(extract_batch, "string")(
        null_to_empty(F.make_valid_utf8("html"))
    )
    extracted_df = pages_df.drop("text", "n_chars").select("*", text.alias("text"))
    return extracted_df.select("*", F.length("text").cast("long").alias("n_chars"))
