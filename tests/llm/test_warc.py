"""Test WARC round trips and validate the files with a minimal parser that shares no code with the library."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rooftree.llm.queries import warc_round_trip
from rooftree.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from rooftree.llm.warc_records import hex_digest
from rooftree.sources.data_folder import get_table_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_sentence,
    read_sample_table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a WARC record boundary.
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n" * 30
)
EDGE_CASE_PAGES = [
    *(
        (index, f"https://example.org/{index}", html)
        for index, html in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((100 + index, None, "é" * 500) for index in range(60)),
    (200, "https://example.org/a b\r\nWARC-Type: revisit", FAKE_WARC_HEADERS),
    (-200, "", FAKE_WARC_HEADERS),
    (300, "https://example.org/ü", "x" * 999),
    (301, "https://example.org/%C3", "x" * 999),
    (400, "https://example.org/long", random_sentence(1, 300_000)),
]


def expected_archived_pages(pages):
    """Yield the expected rows of `warc_round_trip`. Page ids must be unique."""
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in payloads.items():
        refers_to = (
            max_id_by_payload[payload]
            if len(payload) >= 1000 and max_id_by_payload[payload] != page_id
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, refers_to


def parsed(path):
    """Yield the header fields and content block of each record in a gzipped WARC file."""
    data = gzip.decompress(path.read_bytes())
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and data[length : length + 4] == b"\r\n\r\n"
        )
        yield fields, data[:length]
        data = data[length + 4 :]


def base32_sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("archives with spaces")
    pages = [*EDGE_CASE_PAGES, (None, None, "é" * 500), (200, *EDGE_CASE_PAGES[-5][1:])]
    write_archives(
        with_conflicting_columns(frame(spark, pages, PAGES_SCHEMA)),
        str(base_dir / "raw"),
        file_bytes=20_000,
    )
    deduplicate_archives(spark, str(base_dir / "raw"), str(base_dir / "distinct"))
    return pages, base_dir / "raw", base_dir / "distinct"


def test_restores_all_payloads_from_deduplicated_archives(spark, folders):
    pages, _, deduplicated_dir = folders
    restored_df = resolve_revisits(read_archives(spark, str(deduplicated_dir)))
    assert_rows_equal(
        restored_df.select("page_id", "payload"),
        [(page[0], (page[2] or "").encode()) for page in pages],
    )
    assert_rows_equal(
        restored_df.where("record_type = 'revisit'").groupBy("refers_to").count(),
        [(159, 60), (200, 2)],
    )
    urls_df = (
        restored_df.where("page_id in (-200, 200, 300, 301)")
        .select(F.substring_index("url", "/", -1))
        .distinct()
    )
    assert_rows_equal(
        urls_df,
        [("about:blank",), ("a%20b%0D%0AWARC-Type:%20revisit",), ("%C3%BC",), ("%C3",)],
    )


def test_files_are_valid_and_revisits_reference_their_response(folders):
    pages, raw_dir, deduplicated_dir = folders
    assert len(list(raw_dir.glob("*.warc.gz"))) > 4
    records_by_id = {}
    for path in deduplicated_dir.glob("*.warc.gz"):
        (warcinfo, _), *captures = parsed(path)
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == (
            "warcinfo",
            path.name,
        )
        for fields, block in captures:
            assert fields["WARC-Warcinfo-ID"] == warcinfo["WARC-Record-ID"]
            assert fields["WARC-Block-Digest"] == base32_sha1(block)
            assert re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", fields["WARC-Date"]
            )
            records_by_id[fields["WARC-Record-ID"]] = (
                fields,
                block.split(b"\r\n\r\n", 1)[1],
            )
    assert len(records_by_id) == len(pages)
    for fields, payload in records_by_id.values():
        response_fields, response_payload = records_by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ]
        assert response_fields["WARC-Type"] == "response" and fields[
            "WARC-Payload-Digest"
        ] == base32_sha1(response_payload)
        if fields["WARC-Type"] == "revisit":
            assert (payload, fields["WARC-Refers-To-Target-URI"]) == (
                b"",
                response_fields["WARC-Target-URI"],
            )


def test_ignores_orphan_files_and_does_not_overwrite_archives(spark, folders):
    pages, raw_dir, deduplicated_dir = folders
    (raw_dir / "unlisted.warc.gz").write_bytes(
        next(raw_dir.glob("*.warc.gz")).read_bytes()[:300]
    )
    assert read_archives(spark, str(raw_dir), payloads=False).count() == len(pages)
    with pytest.raises(FileExistsError):
        deduplicate_archives(spark, str(raw_dir), str(deduplicated_dir))


def make_third_party_record(record_type, record_number, block, *extra_headers):
    """Build a synthetic third-party record with WARC version 1.0, lower-case header names and a folded header."""
    lines = [
        f"warc-type: {record_type}",
        f"warc-record-id: <urn:x:{record_number}>",
        f"warc-date: 2020-01-0{record_number}T00:00:00Z",
    ]
    lines += [
        f"warc-target-uri:\r\n http://example.org/{record_number}",
        "content-type: application/http",
        *extra_headers,
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_updates_third_party_revisits_to_reference_retained_response(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = bytes(range(256)) * 5
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    early_records = [
        make_third_party_record("response", 1, http_header + body),
        make_third_party_record("request", 2, b"GET / HTTP/1.1\r\n\r\n"),
        make_third_party_record(
            "revisit",
            3,
            http_header,
            f"warc-payload-digest: {base32_sha1(body)}",
            "warc-refers-to: <urn:x:1>",
        ),
        make_third_party_record(
            "revisit",
            4,
            http_header,
            f"warc-payload-digest: {base32_sha1(b'elsewhere')}",
        ),
    ]
    (source_dir / "early.warc").write_bytes(b"".join(early_records))
    (source_dir / "late 100%.warc.gz").write_bytes(
        gzip.compress(make_third_party_record("response", 5, http_header + body))
    )

    manifest_df = deduplicate_archives(spark, str(source_dir), str(tmp_path / "target"))
    assert_rows_equal(manifest_df.select("n_records", "n_revisits"), [(4, 3), (1, 0)])
    output_headers = [
        fields
        for path in (tmp_path / "target").glob("*.gz")
        for fields, _ in parsed(path)
    ]
    assert [
        fields["WARC-Refers-To"]
        for fields in output_headers
        if "WARC-Profile" in fields
    ] == ["<urn:x:5>"] * 2
    restored_df = resolve_revisits(read_archives(spark, str(tmp_path / "target")))
    expected = [
        ("1", body, True),
        ("3", body, True),
        ("4", None, False),
        ("5", body, True),
    ]
    assert_rows_equal(
        restored_df.select(F.right("url", F.lit(1)), "payload", "is_resolved"), expected
    )


def test_resolves_revisits_without_sha1_by_record_id(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = b"x" * 1000
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    not_modified_profile = "http://netpreserve.org/warc/1.0/revisit/server-not-modified"
    sha256_header = f"warc-payload-digest: sha256:{hashlib.sha256(body).hexdigest()}"
    records = [
        make_third_party_record("response", 1, http_header + body),
        make_third_party_record(
            "metadata", 2, b"via: seed", "warc-concurrent-to: <urn:x:1>"
        ),
        make_third_party_record(
            "revisit", 3, http_header, sha256_header, "warc-refers-to: <urn:x:1>"
        ),
        make_third_party_record(
            "revisit",
            4,
            b"",
            f"warc-profile: {not_modified_profile}",
            "warc-refers-to: <urn:x:1>",
        ),
        make_third_party_record("revisit", 5, b"", "warc-refers-to: <urn:x:elsewhere>"),
        make_third_party_record("response", 6, http_header + body),
    ]
    (source_dir / "crawl.warc").write_bytes(b"".join(records))

    deduplicate_archives(spark, str(source_dir), str(tmp_path / "target"))
    [path] = (tmp_path / "target").glob("*.gz")
    _, first, metadata, third, fourth, _, _ = (fields for fields, _ in parsed(path))
    assert metadata["warc-concurrent-to"] == first["WARC-Record-ID"]
    assert {fields["WARC-Refers-To"] for fields in (first, third, fourth)} == {
        "<urn:x:6>"
    }
    assert fourth["WARC-Profile"] == not_modified_profile
    for archive_dir in (source_dir, tmp_path / "target"):
        restored_df = resolve_revisits(read_archives(spark, str(archive_dir))).select(
            F.right("url", F.lit(1)), "payload"
        )
        assert_rows_equal(
            restored_df,
            [("1", body), ("3", body), ("4", body), ("5", None), ("6", body)],
        )


def test_deduplicates_crawls_across_subdirectories(spark, tmp_path):
    html, crawls_dir = "x" * 1000, tmp_path / "crawls"
    for page_id, day in enumerate(["day=1", "day 2+3%"]):
        write_archives(
            frame(spark, [(page_id, None, html)], PAGES_SCHEMA), str(crawls_dir / day)
        )
    (crawls_dir / "day 2+3%" / "unlisted.warc.gz").write_bytes(
        b"made-up remains of a failed task"
    )
    (crawls_dir / "segments" / "7").mkdir(parents=True)
    third_party_record = make_third_party_record(
        "response", 1, b"HTTP/1.1 200 OK\r\n\r\n" + html.encode()
    )
    (crawls_dir / "segments" / "7" / "a.warc").write_bytes(third_party_record)

    deduplicate_archives(spark, str(crawls_dir), str(tmp_path / "target"))
    restored_df = resolve_revisits(read_archives(spark, str(tmp_path / "target")))
    assert_rows_equal(
        restored_df.select("page_id", "refers_to"), [(0, 1), (1, None), (None, 1)]
    )


def test_preserves_payloads_and_copies_nonstandard_headers_verbatim(spark, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    records = [
        make_third_party_record(
            "response",
            1,
            b"HTTP/1.0 200 OK\nServer: old\n\none\r\n\r\n",
            "WARC-Page-ID: 5f0c-made-up",
        ),
        make_third_party_record(
            "response", 2, b"HTTP/1.1 200 OK\r\n\r\ntwo\n\n", f"WARC-Page-ID: {2**63}"
        ),
    ]
    content = (
        b"".join(records)
        .replace(b"application/http", b"Application/HTTP")
        .replace(b"org/2", b"org/caf\xe9")
    )
    (source_dir / "odd.warc").write_bytes(content)

    deduplicate_archives(spark, str(source_dir), str(tmp_path / "target"))
    [path] = (tmp_path / "target").glob("*.gz")
    assert b"org/caf\xe9\r\n" in gzip.decompress(path.read_bytes())
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "target")).select(
            "page_id", "url", "payload"
        ),
        [
            (None, "http://example.org/1", b"one\r\n\r\n"),
            (None, "http://example.org/caf\ufffd", b"two\n\n"),
        ],
    )


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        make_third_party_record("response", 1, b"HTTP/1.1 200 OK\r\n\r\nsome text")[:-9]
    )
    with pytest.raises(PySparkException, match="short.warc"):
        read_archives(spark, str(tmp_path)).collect()


def test_hex_digest_accepts_base32_and_hex_sha1():
    digest = hashlib.sha1(b"x").hexdigest()
    assert hex_digest(base32_sha1(b"x")) == hex_digest(f"SHA-1:{digest}") == digest
    assert [
        hex_digest(label) for label in (None, "sha1:", "sha1:é", f"md5:{digest}")
    ] == [None] * 4


def test_dates_are_utc_regardless_of_session_time_zone(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    # The second timestamp falls in this zone's ambiguous hour at the end of daylight saving time.
    timestamps = [
        datetime(2024, 7, 1, 23, 30, tzinfo=UTC),
        datetime(2024, 4, 6, 14, 30, tzinfo=UTC),
    ]
    pages_df = frame(
        spark,
        [(1, "u", "h", timestamp) for timestamp in timestamps],
        f"{PAGES_SCHEMA}, fetched timestamp",
    )
    write_archives(pages_df, str(tmp_path), F.col("fetched"))
    dates_df = read_archives(spark, str(tmp_path)).select("date")
    assert_rows_equal(dates_df, [("2024-07-01T23:30:00Z",), ("2024-04-06T14:30:00Z",)])


@pytest.mark.parametrize("more", [[], EDGE_CASE_PAGES], ids=["empty", "odd"])
def test_warc_round_trip_matches_reference(spark, small_dir, tmp_path, more):
    samples = [
        (1000 + row["page_id"], row["url"], row["html"])
        for row in read_sample_table(small_dir, "pages").to_pylist()
    ]
    pages = more and [
        *more,
        *samples,
        *((-page_id, url, html) for page_id, url, html in samples[::3]),
    ]
    frame(spark, pages, PAGES_SCHEMA).write.parquet(
        get_table_path(str(tmp_path), "pages")
    )
    assert_rows_equal(
        warc_round_trip(spark, str(tmp_path)), expected_archived_pages(pages)
    )
