"""Read and write WARC archives in which each record is a separate Zstandard frame.

Tasks stream the files, so memory use is independent of archive size. Each write task attempt
creates hidden staging files with unique names. Once all tasks finish, the files they reported are
committed by renaming, so a lost executor leaves no duplicates visible to readers. Pages already in
the output folder are skipped, which makes writes idempotent and resumable.
"""

import io
import string
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckspark import folders
from deckspark.llm import warc_format
from deckspark.llm.words import slice_batches
from deckspark.plans.joins import attach, join_sparse_lookup
from deckspark.plans.staging import (
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    release,
    repartition_small_input,
)

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 2**28
SPLIT_BYTES = 2**29
DICTIONARY_BYTES = 2**15
BATCH_BYTES = 2**22
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, offset long, stored_bytes long, headers map<string, string>,"
    " payload binary, fault string"
)

_ARCHIVE_SCHEMA = "archive string, n_records long"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1.hex()}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(page['sha1'])}",
        "WARC-Refers-To": _record_id(original_id, page["sha1"]) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.serialize_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + payload * (not is_revisit)
    )


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])


def _decode_sha1(digest: Column) -> Column:
    """Decode a base32 digest header into its 20-byte SHA-1."""
    letters = string.ascii_uppercase
    encoded = substring_index(digest, ":", -1)
    digits = translate(encoded, letters + "234567", string.digits + letters[:22])
    hex_parts = (
        lpad(conv(substring(digits, pos, 8), 32, 16), 10, "0") for pos in (1, 9, 17, 25)
    )
    return unhex(concat(*hex_parts))


def _exclude_archived(df: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose ``page_id, sha1`` already has a valid record in the folder."""

    def build_join_key(page_id: Column, sha1: Column) -> Column:
        return concat_ws(":", page_id.cast("string"), F.hex(sha1)).alias("identity")

    archives = _list_archives(df.sparkSession, folder)
    if archives.isEmpty():
        return df
    valid_records = read_archives(df.sparkSession, folder, archives).where(
        col("fault").isNull()
    )
    headers = col("headers")
    archived_keys = valid_records.select(
        build_join_key(headers["page-id"], _decode_sha1(headers["warc-payload-digest"]))
    )
    keyed_df = df.select("*", build_join_key(col("page_id"), col("sha1")))
    archived_lookup = materialize_lookup(archived_keys.distinct(), 96)
    return join_sparse_lookup(
        keyed_df, archived_lookup, ["identity"], "left_anti"
    ).drop("identity")


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return one row per ``archive`` written.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload.
    Among duplicate payloads, the row with the smallest id is written as a response record and the
    rest as revisit records. Rows tied for that id are all responses, as are duplicates where every
    id is null. Other columns are ignored.

    Pages already archived in the folder with the same id and payload are skipped. An empty input
    writes no archives.
    """
    file_system, root = folders.task_storage(pages.sparkSession, folder)
    file_system.create_dir(root)
    payload = coalesce("html", lit("")).cast("binary")
    rows = repartition_small_input(pages).select(
        "page_id", "url", payload.alias("payload"), unhex(F.sha1(payload)).alias("sha1")
    )
    digest_counts = rows.groupBy("sha1").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    originals = materialize_lookup(digest_counts.where(col("n") > 1).drop("n"), 64)

    def write_staging_files(batches):
        record_chunks = (
            [_build_page_record(page, date) for page in batch.to_pylist()]
            for batch in slice_batches(batches, "payload")
        )
        for first_chunk in record_chunks:
            name = uuid.uuid4().hex + SUFFIX
            dictionary = _train_dictionary(first_chunk)
            n_records = 0
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            with file_system.open_output_stream(
                f"{root}/.{name}", compression=None
            ) as stream:
                stream.write(warc_format.build_dictionary_frame(dictionary.as_bytes()))
                for records in chain([first_chunk], record_chunks):
                    stream.write(b"".join(map(compressor.compress, records)))
                    n_records += len(records)
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name], "n_records": [n_records]})

    def commit_files(batches):
        for batch in batches:
            for name in batch["archive"].to_pylist():
                try:
                    file_system.move(f"{root}/.{name}", f"{root}/{name}")
                except OSError:
                    # An earlier attempt of this task may have already committed the file.
                    if not file_system.get_file_info(f"{root}/{name}").is_file:
                        raise
            yield batch

    new_pages = join_sparse_lookup(_exclude_archived(rows, folder), originals, ["sha1"])
    staged = materialize(new_pages.mapInArrow(write_staging_files, _ARCHIVE_SCHEMA))
    committed = materialize(staged.mapInArrow(commit_files, _ARCHIVE_SCHEMA))
    release(originals, staged)
    return committed


def _iter_record_rows(name: str, stream, start: int, end: int) -> Iterator[dict]:
    for offset, stored_bytes, content, error in warc_format.read_frames(
        stream, start, end
    ):
        headers, payload, error = (
            ({}, None, error) if error else warc_format.parse_record(content)
        )
        yield {
            "archive": name,
            "offset": offset,
            "stored_bytes": stored_bytes,
            "headers": list(headers.items()),
            "payload": payload,
            "fault": error,
        }


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    read_options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **read_options)
    prefix = folders.qualify_path(spark, folder).rstrip("/") + "/"
    return files.select(substr("path", lit(len(prefix) + 1)).alias("archive"))


def read_archives(
    spark: SparkSession,
    folder: str,
    archives: DataFrame | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read one row per record from ``archives``, defaulting to every ``.warc.zst`` in the folder.

    The result has ``RECORD_SCHEMA``. ``headers`` keys are lowercase. ``payload`` is the record
    block without HTTP headers, or null for a revisit. ``fault`` is null for a valid record, and
    otherwise ``bad_version``, ``bad_header``, ``missing_header``, ``bad_date``, ``bad_length`` or
    ``bad_digest``. Undecodable bytes also produce a row, flagged ``bad_dictionary``, ``bad_frame``
    or ``truncated``, and reading resumes at the next frame. An empty file produces no rows.

    The folder is searched recursively, and ``archive`` is the path relative to ``folder``. Files
    whose names start with ``.`` or ``_`` are uncommitted and are read only if listed explicitly.
    Files larger than ``split_bytes`` are split across tasks, each of which loads the dictionary.
    """
    file_system, root = folders.task_storage(spark, folder)
    if archives is None:
        archives = _list_archives(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def open_archive(name: str) -> io.BufferedReader:
        return io.BufferedReader(file_system.open_input_file(f"{root}/{name}"), 2**20)

    def plan_splits(batches):
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with open_archive(name) as stream:
                starts, ends = zip(*warc_format.split_frames(stream, split_bytes))
            yield pa.record_batch(
                {"archive": [name] * len(starts), "start": starts, "end": ends}
            )

    def read_splits(batches):
        buffer, buffered_bytes = [], 0
        for name, start, end in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_archive(name) as stream:
                for row in _iter_record_rows(name, stream, start, end):
                    buffer.append(row)
                    buffered_bytes += len(row["payload"] or b"") + 2**10
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    splits = archives.select("archive").mapInArrow(
        plan_splits, "archive string, start long, end long"
    )
    splits, metrics = materialize_with_metrics(splits, tasks=count("*"))
    return splits.repartition(max(metrics["tasks"], 1)).mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the records written by ``write_archives``, resolving each revisit to its response.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and ``refers_to`` is the
    response's ``page_id``. A revisit whose response is missing has ``fault`` set to ``no_original``.
    """
    headers = col("headers")
    metadata = records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("own_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        "fault",
    )
    index = materialize(metadata)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = index.where(~is_revisit).groupBy(col("record_id").alias("original_id"))
    originals = responses.agg(
        F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("bytes")
    )
    revisits = attach(index.where(is_revisit), originals, ["original_id"])
    missing_original_error = when(is_revisit & col("bytes").isNull(), "no_original")
    return revisits.unionByName(
        index.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        coalesce("own_bytes", "bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        coalesce("fault", missing_original_error).alias("fault"),
    )
