"""A content-addressed web archive that deduplicates payloads and stores headers separately.

Directory layout::

    responses/NAME.warc.gz  one response record per distinct payload
    revisits/NAME.warc.gz   a revisit record, without payload, for each duplicate
    headers/                Parquet: every original header, with the SHA-256 of its payload
    files/                  Parquet: manifest of committed files. Written last as the commit marker.

The files are standard WARC that other tools can replay. Original records are reconstructed byte for
byte by joining headers to payloads on a digest recomputed from the stored bytes.
"""

import base64
import hashlib
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.functions.expressions import let, alias_columns
from fieldlake.functions.ids import fingerprint, uuid5
from fieldlake.llm import warc
from fieldlake.llm.batches import Batches, iter_rows, slices
from fieldlake.llm.frames import numbers, stage, utf8_bytes
from fieldlake.llm.task_files import write_task_file
from fieldlake.storage import Location
from fieldlake.task_io import open_file

FILE_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "sha256": pa.binary(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)
_COPIED_FIELDS = (
    "warc-page-id",
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
)


def _base32_sha1(payload: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        let(F.sha1(payload), hex_to_base32),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(*key_cols: Column | str) -> Column:
    return F.concat(
        F.lit("<urn:uuid:"),
        uuid5(uuid.NAMESPACE_URL, fingerprint(*key_cols)),
        F.lit(">"),
    )


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a WARC or HTTP header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{k}: "), F.lit(v).cast("string")) for k, v in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def build_response_records(
    pages_df: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a WARC response ``(page_id, header, payload)`` for each ``(page_id, url, html)``.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``; spaces and line
    breaks in URLs are percent-encoded. Record ids are derived deterministically from the content.
    Other columns are ignored.
    """
    payload = F.col("payload")
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in " \r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length(payload),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id("page_id", "url", "sha1"),
            "WARC-Date": fetched_at,
            "WARC-Target-URI": uri,
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header) + F.length(payload),
        },
    )
    return (
        pages_df.select("page_id", "url", utf8_bytes("html").alias("payload"))
        .withColumn("sha1", _base32_sha1(payload))
        .select(
            "page_id",
            F.concat(warc_header, http_header).cast("binary").alias("header"),
            payload,
        )
    )


def _parse_files(batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for (uri,) in iter_rows(batches):
        with open_file(uri) as file:
            for fields, header, payload in warc.read_records(file):
                sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                payload_metadata = hashlib.sha256(payload).digest(), sha1, len(payload)
                rows.append(
                    (
                        *map(fields.get, _COPIED_FIELDS),
                        *payload_metadata,
                        header,
                        payload,
                    )
                )
                if (
                    batch_bytes := batch_bytes + len(header) + len(payload)
                ) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _read_warc_files(paths_df: DataFrame) -> DataFrame:
    records_df = paths_df.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record. Corrupt files raise an error.

    ``page_id``, ``record_type``, ``record_id``, ``refers_to_id`` and ``url`` come from the header
    fields. ``sha256``, ``payload_digest`` and ``payload_bytes`` are computed from the ``payload``.
    Both ``header`` and ``payload`` are preserved byte for byte.
    """
    return _read_warc_files(spark.read.format("binaryFile").load(path).select("path"))


def _write_responses(
    root: str, level: int, file_bytes: int, batches: Batches
) -> Batches:
    for file_index, batch in enumerate(slices(batches, "payload", file_bytes)):
        records = zip(batch["header"], batch["payload"])
        members = (
            warc.gzip_member(header.as_py(), body.as_py(), level)
            for header, body in records
        )
        file_name = write_task_file(
            f"{root}/responses", file_index, ".warc.gz", members
        )
        metadata = batch.select(["sha256", "page_id", "header"])
        yield metadata.append_column(
            "file", pa.repeat(f"responses/{file_name}", len(batch))
        )


def _write_revisits(
    root: str, level: int, file_bytes: int, batches: Batches
) -> Batches:
    for file_index, batch in enumerate(slices(batches, "header", file_bytes)):
        headers = (warc.revisit_header(*row) for row in iter_rows([batch]))
        members = (warc.gzip_member(header, b"", level) for header in headers)
        file_name = write_task_file(f"{root}/revisits", file_index, ".warc.gz", members)
        yield pa.record_batch({"file": [f"revisits/{file_name}"]})


class WebArchive:
    """A web archive in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder).uri()

    def write(
        self, records_df: DataFrame, gzip_level: int = 1, file_bytes: int = FILE_BYTES
    ) -> "WebArchive":
        """Create the archive from ``(page_id, header, payload)`` response records.

        Payloads are deduplicated regardless of their size or frequency. The record with the largest
        id is canonical and stores the payload; null ids sort lowest, and ties go to the greater
        header. All other records, including exact duplicates of the canonical row, become revisits.
        A null payload is treated as empty. Empty input creates an empty archive. An existing
        archive is never overwritten.
        """
        if Location(self._spark, f"{self._root}/headers").exists():
            raise FileExistsError(self._root)
        writer_args = self._root, gzip_level, file_bytes
        payload = F.coalesce("payload", F.lit(b""))
        sha256 = F.unhex(F.sha2(payload, 256))
        hashed_df = records_df.select(
            "page_id", "header", *alias_columns(payload=payload, sha256=sha256)
        )
        record_key = F.struct("page_id", "header")

        # Group by the payload bytes too, so a hash collision cannot merge different payloads.
        canonical_df = stage(
            hashed_df.groupBy("sha256", "payload")
            .agg(F.max(record_key).alias("holder"))
            .select("sha256", "holder.*", "payload")
            .mapInArrow(
                partial(_write_responses, *writer_args),
                f"sha256 binary, page_id {hashed_df.dtypes[0][1]}, header binary, file string",
            )
        )
        if not canonical_df.groupBy("sha256").count().where("count > 1").isEmpty():
            raise ValueError("Different payloads have the same SHA-256")

        is_revisit = (record_key != F.col("holder")) | (F.col("copy") > 0)
        headers_df = stage(
            hashed_df.groupBy("sha256", "page_id", "header")
            .count()
            .join(canonical_df.select("sha256", record_key.alias("holder")), "sha256")
            .withColumn("copy", F.explode(numbers("count")))
            .select(
                "page_id",
                "header",
                "sha256",
                *alias_columns(
                    revisit_id=F.when(
                        is_revisit,
                        _record_id(
                            "page_id", F.md5(F.concat("header", "sha256")), "copy"
                        ),
                    ),
                    response=F.when(is_revisit, F.col("holder.header")),
                ),
            )
        )
        headers_df.drop("response").write.parquet(f"{self._root}/headers")
        revisits_df = headers_df.select("revisit_id", "header", "response").dropna(
            subset="revisit_id"
        )
        revisit_files_df = revisits_df.mapInArrow(
            partial(_write_revisits, *writer_args), "file string"
        )
        canonical_df.select("file").distinct().union(revisit_files_df).write.parquet(
            f"{self._root}/files"
        )
        return self

    def _stored(self, folder: str) -> DataFrame:
        manifest_df = self._spark.read.parquet(f"{self._root}/files").where(
            F.col("file").startswith(folder)
        )
        # The manifest is tiny relative to the data it lists, so set the parallelism explicitly.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        uris_df = manifest_df.select(
            F.concat(F.lit(f"{self._root}/"), "file")
        ).repartition(num_partitions)
        # Hint a sort-merge join, or Spark would underestimate the records' size and broadcast them.
        return _read_warc_files(uris_df).hint("merge")

    def records(self) -> DataFrame:
        """Return the original ``(page_id, header, payload)`` with metadata from the WARC files.

        The metadata is ``payload_bytes``, ``payload_digest`` (base32 SHA-1), the stored
        ``record_type`` and, for a revisit, the referenced ``page_id`` in ``refers_to``. Payloads
        are shuffled only if selected. A missing or altered payload or revisit raises an error.
        """
        responses_df = self._stored("responses").select(
            "sha256",
            "payload",
            "payload_bytes",
            "payload_digest",
            F.struct("page_id", "record_type", "record_id").alias("response"),
        )
        revisits_df = self._stored("revisits").select(
            F.col("record_id").alias("revisit_id"),
            F.struct("record_type", "refers_to_id").alias("revisit"),
        )
        is_revisit = F.col("revisit_id").isNotNull()
        is_valid = F.col("response").isNotNull() & (
            ~is_revisit | (F.col("revisit.refers_to_id") == F.col("response.record_id"))
        )
        error_message = F.concat(
            F.lit("The archive is damaged at payload "), F.hex("sha256")
        )
        return (
            self._spark.read.parquet(f"{self._root}/headers")
            # Avoid null-key skew: responses have no revisit id and would all land in one partition.
            .withColumn("key", F.coalesce("revisit_id", F.hex("sha256")))
            .join(revisits_df.withColumnRenamed("revisit_id", "key"), "key", "left")
            .join(responses_df, "sha256", "left")
            .where(F.assert_true(is_valid, error_message).isNull())
            .select(
                "page_id",
                "header",
                "payload",
                "payload_bytes",
                "payload_digest",
                *alias_columns(
                    record_type=F.coalesce(
                        "revisit.record_type", "response.record_type"
                    ),
                    refers_to=F.when(is_revisit, F.col("response.page_id")),
                ),
            )
        )
