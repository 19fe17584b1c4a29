"""Write, read and deduplicate web archives (WARC files).

Only headers are shuffled to find duplicate payloads. Each file is then rewritten by a single task, which receives
the list of records to replace with revisits, so payloads are never shuffled.

Tasks write uniquely named files, and the Parquet table `manifest`, which Spark commits last, lists the valid ones.
A failed or retried task therefore only leaves orphan files that are not listed. Executors access the folders through
pyarrow, so they can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.documents import sanitise_text
from rooftree.llm.tasks import (
    Columns,
    iter_rows,
    rows_to_column_batches,
    map_batches,
    resolve_filesystem,
)
from rooftree.llm.warc_records import (
    WarcRecord,
    hex_digest,
    build_warcinfo_record,
    read_records,
    build_response_record,
    build_revisit_record,
)
from rooftree.operators.joins import join_lookup, new_records
from rooftree.runtime import written
from rooftree.sources.files import HadoopFolder

TARGET_FILE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 1000

_MANIFEST_SCHEMA = "file string, n_records long, n_revisits long, n_bytes long"
_HEADER_SCHEMA = """
    file string, record_no long, record_type string, record_id string, page_id long, url string, date string,
    refers_to_id string, payload_digest string, payload_bytes long, payload_check long
"""
_CAPTURE_TYPES = ("response", "revisit")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a response record for each row of `page_id`, `url` and `html` to `folder`, and return the manifest.

    The manifest lists each `file` with `n_records`, `n_revisits` and its compressed size `n_bytes`. Files roll over at
    `file_bytes` of uncompressed data. The folder must not already contain a manifest. No shuffle is performed.

    The payload is the untruncated HTML in UTF-8, or empty if it is null. A null or empty URL becomes `about:blank`, a
    null id is omitted, and `fetched_at` defaults to the current time. Rows are not deduplicated. Other columns are
    ignored regardless of their names. Empty input produces an empty manifest.
    """
    fetch_time = F.coalesce(
        F.lit(fetched_at).cast("timestamp"), F.lit(datetime.now(UTC))
    )
    responses_df = pages_df.select(
        sanitise_text("html").cast("binary").alias("payload"),
        F.col("page_id").cast("long"),
        sanitise_text("url").alias("url"),
        fetch_time.alias("fetched_at"),
    )
    return _write_and_commit(responses_df, partial(_write_pages, file_bytes), folder)


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Recursively read the response and revisit records of all `.warc` and `.warc.gz` files in a folder.

    If a folder has a manifest, only the listed files are read. Each record has `file`, `record_no`, `record_type`,
    `record_id`, `page_id`, `url`, `date`, `refers_to_id` and `payload_digest` (hex SHA-1). For revisits, `payload`,
    `payload_bytes` and `payload_check` (a secondary hash) are null until `resolve_revisits` populates them.
    A truncated or malformed file raises an error that includes its path.
    """
    schema = f"{_HEADER_SCHEMA}, payload binary" if payloads else _HEADER_SCHEMA
    files_df = _files(spark, folder)
    read_fn = partial(_read_captures, HadoopFolder(spark, folder).uri, payloads)
    return map_batches(
        files_df.repartitionByRange(max(files_df.count(), 1), "file"), read_fn, schema
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the response with the same digest, and add its page id as `refers_to`.

    A revisit that references a response by record id uses that response's digest. If several responses share a digest,
    the one with the highest page id is used. A revisit with no matching response keeps its nulls and has
    `is_resolved` set to false.
    """
    payload_cols = [
        name
        for name in ("payload_bytes", "payload_check", "payload")
        if name in records_df.columns
    ]
    records_df = _resolve_revisit_digests(written(records_df))
    responses_df, revisits_df = _split_by_record_type(records_df)
    revisited_df = _select_originals(records_df).where("n_records > n_responses")
    original_keys_df = written(
        revisited_df.select("original.file", "original.record_no")
    )
    lookup_df = responses_df.join(
        original_keys_df, original_keys_df.columns, "left_semi"
    ).select(
        "payload_digest",
        *payload_cols,
        F.col("page_id").alias("refers_to"),
        F.lit(True).alias("is_resolved"),
    )
    resolved_df = join_lookup(
        revisits_df.drop(*payload_cols), lookup_df, ["payload_digest"]
    ).fillna({"is_resolved": False})
    return responses_df.withColumn("is_resolved", F.lit(True)).unionByName(
        resolved_df, allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy the archives in `source` to `target`, deduplicating payloads of at least `min_bytes`.

    Among responses with the same payload, the one with the highest page id is kept as the original; null ids rank
    lowest and the latest date breaks ties. The others become revisits with new headers, and existing revisits are
    updated to reference the original too. Payloads with a SHA-1 collision are not deduplicated. Other records keep
    their order and ids; those that follow and reference a replaced record, such as its request, are updated to
    reference the revisit. Every file gets a new `warcinfo` record.

    Crawls in subfolders of `source` are deduplicated against each other. Returns the manifest of `target`, which must
    not already contain one. `source` is not modified.
    """
    headers_df = _resolve_revisit_digests(
        written(read_archives(spark, source, payloads=False))
    )
    duplicates_df = _select_originals(headers_df).where(
        f"n_records > 1 and is_one_payload and payload_bytes >= {min_bytes}"
    )
    revisits_df = join_lookup(
        headers_df,
        duplicates_df.select("payload_digest", "original"),
        ["payload_digest"],
        "inner",
    )
    revisits_df = revisits_df.where(
        "file != original.file or record_no != original.record_no"
    )
    files_df = _files(spark, source)
    plan_df = revisits_df.select(
        "file", "record_no", "original.record_id", "original.url", "original.date"
    )
    # Add a marker row per file. Its null `record_no` sorts it before that file's revisit rows.
    plan_df = plan_df.unionByName(files_df, allowMissingColumns=True).repartition(
        max(files_df.count(), 1), "file"
    )
    rewrite_fn = partial(_rewrite_files, HadoopFolder(spark, source).uri, file_bytes)
    return _write_and_commit(
        plan_df.sortWithinPartitions("file", "record_no"), rewrite_fn, target
    )


def _split_by_record_type(records_df: DataFrame) -> list[DataFrame]:
    return [
        records_df.where(F.col("record_type") == record_type)
        for record_type in _CAPTURE_TYPES
    ]


def _resolve_revisit_digests(records_df: DataFrame) -> DataFrame:
    """Give each revisit the digest of its referenced response, as its own may be missing or use another algorithm."""
    responses_df, revisits_df = _split_by_record_type(records_df)
    if revisits_df.isEmpty():
        return records_df
    digests_df = responses_df.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("payload_digest").alias("named")
    )
    resolved_df = join_lookup(revisits_df, digests_df.dropna(), ["refers_to_id"])
    resolved_df = resolved_df.withColumn(
        "payload_digest", F.coalesce("named", "payload_digest")
    ).drop("named")
    return responses_df.unionByName(written(resolved_df))


def _select_originals(records_df: DataFrame) -> DataFrame:
    """Select the `original` response per digest. Map-side aggregation emits one row per task and digest, avoiding skew."""
    is_response = F.col("record_type") == "response"
    header = F.struct("page_id", "date", "url", "record_id", "file", "record_no")
    return records_df.groupBy("payload_digest").agg(
        F.max(F.when(is_response, header)).alias("original"),
        F.max("payload_bytes").alias("payload_bytes"),
        (F.min("payload_check") == F.max("payload_check")).alias("is_one_payload"),
        F.count("*").alias("n_records"),
        F.count_if(is_response).alias("n_responses"),
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive `file` as a path relative to `folder`, using manifests where they exist."""
    root = HadoopFolder(spark, folder)
    if "manifest" in root:
        return (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{folder}/manifest")
            .select("file")
        )

    manifests_df = spark.read.load(
        folder,
        "parquet",
        _MANIFEST_SCHEMA,
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
    )
    manifest_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    archive_dir = F.regexp_extract(manifest_path, "(.*/)manifest/[^/]+$", 1)
    listed_df = manifests_df.where(archive_dir != "").select(
        F.concat(archive_dir, "file").alias("path"), archive_dir.alias("home")
    )
    all_files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    no_manifest_df = new_records(
        all_files_df.select("path", F.regexp_extract("path", ".*/", 0).alias("home")),
        listed_df,
        ["home"],
    )
    return written(
        listed_df.union(no_manifest_df).select(
            F.substr("path", F.lit(len(root.uri.rstrip("/")) + 2)).alias("file")
        )
    )


def _write_and_commit(
    df: DataFrame, write_fn: partial[Iterator[dict[str, Any]]], folder: str
) -> DataFrame:
    """Write each partition to `folder` with `write_fn`, then commit and return the manifest."""
    spark = df.sparkSession
    output_folder = HadoopFolder(spark, folder)
    if "manifest" in output_folder:
        raise FileExistsError(f"{folder} already holds archives")
    write_partition = partial(write_fn, output_folder.uri)
    map_batches(
        df,
        lambda batches: rows_to_column_batches(write_partition(batches)),
        _MANIFEST_SCHEMA,
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_files(
    uri: str, file_bytes: int, records: Iterator[WarcRecord]
) -> Iterator[dict[str, Any]]:
    """Write records to files that roll over at `file_bytes`, and yield a manifest row for each file."""
    fs, folder = resolve_filesystem(uri)
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        warcinfo = build_warcinfo_record(file_name)
        n_records = n_revisits = uncompressed_bytes = 0
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
        ) as sink:
            sink.write(warcinfo.compressed())
            for record in chain([first_record], records):
                sink.write(record.compressed(warcinfo.get("WARC-Record-ID")))
                n_records += 1
                n_revisits += record.get("WARC-Type") == "revisit"
                uncompressed_bytes += len(record.block)
                if max(uncompressed_bytes, sink.tell()) >= file_bytes:
                    break
            manifest_row = {
                "file": file_name,
                "n_records": n_records,
                "n_revisits": n_revisits,
                "n_bytes": sink.tell(),
            }
        yield manifest_row


def _write_pages(
    file_bytes: int, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    return _write_files(
        uri, file_bytes, (build_response_record(**page) for page in iter_rows(batches))
    )


def _read_file_records(uri: str, file_name: str) -> Iterator[WarcRecord]:
    fs, folder = resolve_filesystem(uri)
    with fs.open_input_stream(f"{folder}/{file_name}") as source:
        try:
            yield from read_records(io.BufferedReader(source, 1 << 20))
        except (OSError, ValueError) as error:
            error.add_note(f"In the archive {uri}/{file_name}")
            raise


def _read_captures(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (
        {"file": entry["file"], "record_no": record_no}
        | _record_to_row(record, payloads)
        for entry in iter_rows(batches)
        for record_no, record in enumerate(_read_file_records(uri, entry["file"]))
        if record.get("WARC-Type") in _CAPTURE_TYPES
    )
    return rows_to_column_batches(rows, 32 if payloads else 4096)


def _record_to_row(record: WarcRecord, include_payload: bool) -> dict[str, Any]:
    row = {
        "record_type": record.get("WARC-Type"),
        "record_id": record.get("WARC-Record-ID"),
        "page_id": record.page_id,
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
        "refers_to_id": record.get("WARC-Refers-To"),
    }
    if row["record_type"] == "revisit":
        null_fields = dict.fromkeys(["payload", "payload_bytes", "payload_check"])
        return (
            row
            | null_fields
            | {"payload_digest": hex_digest(record.get("WARC-Payload-Digest"))}
        )
    _, payload = record.split()
    return row | {
        "payload": payload if include_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload_check": int.from_bytes(
            hashlib.sha256(payload).digest()[:8], signed=True
        ),
    }


def _rewrite_files(
    source: str, file_bytes: int, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    for file_name, plan_rows in groupby(iter_rows(batches), itemgetter("file")):
        next(plan_rows)
        yield from _write_files(
            target,
            file_bytes,
            _replace_with_revisits(_read_file_records(source, file_name), plan_rows),
        )


def _replace_with_revisits(
    records: Iterator[WarcRecord], plan_rows: Iterator[dict[str, Any]]
) -> Iterator[WarcRecord]:
    """Drop `warcinfo` and replace the records in `plan_rows`, which must be sorted by `record_no`, with revisits."""
    next_replacement = next(plan_rows, None)
    last_id_mapping = {}
    for record_no, record in enumerate(records):
        if next_replacement and next_replacement["record_no"] == record_no:
            revisit = build_revisit_record(
                record,
                next_replacement["record_id"],
                next_replacement["url"],
                next_replacement["date"],
            )
            next_replacement = next(plan_rows, None)
            last_id_mapping = {
                record.get("WARC-Record-ID"): revisit.get("WARC-Record-ID")
            }
            yield revisit
        elif record.get("WARC-Type") in _CAPTURE_TYPES:
            yield record
        elif record.get("WARC-Type") != "warcinfo":
            yield record.relinked(last_id_mapping)
