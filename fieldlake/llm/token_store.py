"""Store a corpus as a single sequence of token ids, with random access to any token.

Directory layout::

    segments/NAME.dac  token ids of consecutive whole documents, encoded with ``direct_codes``
    index/             Parquet, one row per file: its name, the position of its first token in the
                       sequence, and the id and length of each of its documents

The index is written last and acts as the store's commit marker.
"""

import gc
import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.functions.expressions import alias_columns
from fieldlake.llm import direct_codes
from fieldlake.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_rows,
    broadcast_with_code,
    slices,
)
from fieldlake.llm.frames import integer_divide, stage, utf8_bytes
from fieldlake.llm.task_files import write_task_file
from fieldlake.llm.text_encoder import TextEncoder
from fieldlake.storage import Location
from fieldlake.task_io import open_file

SEGMENT_TEXT_BYTES = 8 << 20
# Encoding needs about ten times a text's size in memory, so a segment is encoded in slices.
_SLICE_BYTES = 2 << 20
# Positions are bucketed into pages of this many tokens so they can be equi-joined to their files.
_PAGE_TOKENS = 1 << 20


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file under the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@dataclass
class _BroadcastVocabulary:
    """Broadcast wrapper that lets each worker build one encoder and reuse it across tasks."""

    tokenizer_json: str

    @cached_property
    def encoder(self) -> TextEncoder:
        # Reference cycles in an earlier job's tasks may be keeping its encoder in memory.
        gc.collect()
        return TextEncoder(self.tokenizer_json)


def _encode_segment(
    encoder: TextEncoder, end_id: int, docs: pa.RecordBatch
) -> tuple[bytes, np.ndarray]:
    """Encode documents into a segment, returning its bytes and each document's token count."""
    chunks, lengths = [], []
    for batch in slices([docs], "text", _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        chunks.append(np.insert(ids, offsets[1:], end_id))
        lengths.append(np.diff(offsets) + 1)
        # Release this slice's memory now, or the worker would still hold it during the next slice.
        pa.default_memory_pool().release_unused()
    return direct_codes.encode(np.concatenate(chunks)), np.concatenate(lengths)


def _write_segments(
    folder: str, vocabulary: Broadcast, end_id: int, text_bytes: int, batches: Batches
) -> Batches:
    for file_index, batch in enumerate(slices(batches, "text", text_bytes)):
        segment, lengths = _encode_segment(vocabulary.value.encoder, end_id, batch)
        file_name = write_task_file(folder, file_index, ".dac", [segment])
        yield pa.record_batch(
            {
                "number": [file_index],
                "file": [file_name],
                "n_tokens": [lengths.sum()],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [lengths],
            }
        )


@contextmanager
def _open_segment(folder: str, name: str) -> Iterator[direct_codes.Segment]:
    with open_file(f"{folder}/{name}") as file:
        yield direct_codes.Segment(lambda offset, size: file.read_at(size, offset))


def _read_documents(folder: str, with_ids: bool, batches: Batches) -> Batches:
    for batch in batches:
        for file_name, start, doc_ids, lengths in zip(*batch.columns):
            with _open_segment(folder, file_name.as_py()) as segment:
                ids = segment.decode()
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    f"{file_name} does not hold the tokens that the index lists"
                )
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[lo:hi]) for lo, hi in zip(offsets, offsets[1:])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int64)
                )
            yield pa.record_batch(columns)


def _read_tokens(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        tokens = []
        for file_name, rows in groupby(
            iter_rows([batch.select(["file", "place"])]), itemgetter(0)
        ):
            if file_name is None:
                tokens += [None for _ in rows]
                continue
            with _open_segment(folder, file_name) as segment:
                tokens += [segment[offset] for _, offset in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(tokens, pa.int64())}
        )


class TokenStore:
    """A token store in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        root = Location(spark, folder).uri()
        self._segments = f"{root}/segments"
        self._index = f"{root}/index"

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str | Path,
        end_id: int,
        segment_text_bytes: int = SEGMENT_TEXT_BYTES,
    ) -> "TokenStore":
        """Tokenize and write ``(doc_id, text)`` in ascending id order, with ``end_id`` after each.

        Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. A
        long text is never split, so its segment may exceed the target size. Null ids sort first.
        Rows with duplicate ids are all written, ordered by text. Other columns are ignored, and
        empty input creates an empty store. An existing store is never overwritten.
        """
        if Location(self._spark, self._index).exists():
            raise FileExistsError(self._index)
        vocabulary = _BroadcastVocabulary(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        vocabulary_bc = broadcast_with_code(self._spark, vocabulary)
        texts_df = docs_df.select(
            "doc_id", utf8_bytes(F.make_valid_utf8("text")).alias("text")
        )
        segments_df = stage(
            # The text prefix spreads a skewed id across partitions while preserving sort order.
            texts_df.repartitionByRange("doc_id", F.substring("text", 1, 32))
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(
                    _write_segments,
                    self._segments,
                    vocabulary_bc,
                    end_id,
                    segment_text_bytes,
                ),
                f"number long, file string, n_tokens long, doc_ids array<{texts_df.dtypes[0][1]}>, "
                "lengths array<long>",
            )
            .withColumn("task", F.spark_partition_id())
        )
        # Aggregate first so the unpartitioned window only processes one row per task.
        totals_df = segments_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("task").orderBy("number")
        )
        start = F.col("before_task") + running_total - F.col("n_tokens")
        index_df = segments_df.join(
            totals_df.select("task", task_offset.alias("before_task")), "task"
        )
        index_df = index_df.select(
            "file", start.alias("start"), "n_tokens", "doc_ids", "lengths"
        )
        index_df.write.parquet(self._index)
        return self

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode the segments into ``(doc_id, start, n_tokens, ids_crc32)`` and optionally ``ids``.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        index_df = self._spark.read.parquet(self._index).select(
            "file", "start", "doc_ids", "lengths"
        )
        id_type = index_df.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
        # The index is tiny relative to the data it references, so set the parallelism explicitly.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return index_df.repartition(num_partitions, "start").mapInArrow(
            partial(_read_documents, self._segments, with_ids),
            schema + (", ids array<long>" if with_ids else ""),
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up ``(position, token_id)`` for each ``position``, using a few small reads each.

        ``token_id`` is null if the position is null or out of range.
        """
        start = F.col("start")
        position = F.col("position")
        end = start + F.col("n_tokens") - 1
        pages = F.sequence(
            integer_divide(start, _PAGE_TOKENS), integer_divide(end, _PAGE_TOKENS)
        )
        files_df = self._spark.read.parquet(self._index).withColumn(
            "page", F.explode(pages)
        )
        join_cond = (
            F.col("page") == integer_divide(position, _PAGE_TOKENS)
        ) & position.between(start, end)
        return (
            positions_df.select(position.cast("long"))
            .join(files_df, join_cond, "left")
            .select("position", "file", *alias_columns(place=position - start))
            .sortWithinPartitions("position")
            .mapInArrow(
                partial(_read_tokens, self._segments), "position long, token_id long"
            )
        )
