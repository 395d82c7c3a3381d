"""Test that WARC archives follow the frame specification and round-trip. All pages are synthetic."""

import struct
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO

import pytest
import zstandard

from tablewright.llm import queries
from tablewright.llm.warc import ArchiveLayout, fetch_pages, read_warc, write_warc
from tablewright.llm.warc_format import read_records, serialise
from tests.llm.support import assert_same_rows, generate_text, with_clashing_columns
from tests.support import assert_matches_sql, create_dataframe

SCHEMA = "page_id bigint, url string, html string"
COLUMNS = [
    "page_id",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "payload",
]


def test_revisits_and_edge_case_rows_round_trip(spark, tmp_path, either_layout):
    large = "é" * 500
    small = "x" * 999
    repeated = generate_text(0, 400)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    cases = [
        (1, large, 5),
        (5, large, None),
        (5, large, None),
        (None, large, 5),
        (-3, large, 5),
    ]
    cases += [
        (6, small, None),
        (7, small, None),
        (8, None, None),
        (9, "", None),
        (9, fake_header, None),
    ]
    cases += [(None, "y" * 1000, None)] * 2 + [(10, generate_text(1, 300_000), None)]
    cases += [(100 + n, repeated, 150) for n in range(50)] + [(150, repeated, None)]
    urls = [
        None,
        "",
        "http://é.example/a b\r\nWARC-Type: x",
        "http://a.example/?q=%20#top",
    ]
    rows = [(page_id, urls[i % 4], html) for i, (page_id, html, _) in enumerate(cases)]
    pages = with_clashing_columns(
        create_dataframe(spark, SCHEMA, rows), "payload", "content", "original"
    )
    write_warc(pages, tmp_path / "an archive")

    actual = read_warc(spark, tmp_path / "an archive").collect()
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                sha1(payload).hexdigest(),
                stored_payload,
            )
        )
    assert_same_rows([[row[name] for name in COLUMNS] for row in actual], expected)
    escaped_url = "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x"
    assert {row.url for row in actual} == {"about:blank", escaped_url, urls[3]}
    files = (tmp_path / "an archive").glob("*.warc.zst")
    headers = [
        record.fields for f in files for record in read_records(BytesIO(f.read_bytes()))
    ]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } < response_ids


def test_writes_one_dictionary_per_file_and_one_frame_per_record(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", generate_text(0, 200) + generate_text(n, 20))
        for n in range(600)
    ]
    layout = ArchiveLayout(training_bytes=200_000, file_bytes=80_000)
    timestamp = datetime(2024, 5, 1, tzinfo=UTC)
    index = write_warc(
        create_dataframe(spark, SCHEMA, rows).coalesce(1), tmp_path, timestamp, layout
    ).collect()
    assert sorted(entry.page_id for entry in index) == list(range(600))
    assert len({entry.file for entry in index}) > 1

    size_without_dictionary = 0
    for page_id, file_name, offset, length in index:
        content = (tmp_path / file_name).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        record_frame = content[offset : offset + length]
        parameters = zstandard.get_frame_parameters(record_frame)
        assert (
            parameters.has_checksum and parameters.dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(record_frame)
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T00:00:00Z" in record
        )
        assert record.endswith(rows[page_id][2].encode() + b"\r\n\r\n")
        assert next(read_records(BytesIO(content), offset)).fields["page-id"] == str(
            page_id
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        sum(f.stat().st_size for f in tmp_path.glob("*.zst"))
        < 0.5 * size_without_dictionary
    )


def test_fetch_resolves_revisits_and_reads_only_required_records(
    spark, tmp_path, either_layout
):
    repeated = generate_text(0, 400)
    other = generate_text(1, 400)
    rows = [(n, None, repeated) for n in range(40)] + [
        (39, None, other),
        (20, None, other),
    ]
    rows += [
        (50, None, None),
        (51, None, "small"),
        (52, None, generate_text(2, 400)),
        (None, None, repeated),
    ]
    ids = [*range(30), 50, 51]
    for page_id, file_name, offset, length in write_warc(
        create_dataframe(spark, SCHEMA, rows), tmp_path
    ).collect():
        if page_id not in (*ids, 39):
            # Deliberately corrupt the records that the fetch should not read.
            with open(tmp_path / file_name, "r+b") as file:
                file.seek(offset)
                file.write(bytes(length))

    requested = create_dataframe(
        spark, "page_id int", [(n,) for n in [*ids, 0, None, 999]]
    )
    result = fetch_pages(
        with_clashing_columns(requested, "file", "offset", "payload"), tmp_path
    )
    assert result.dtypes == read_warc(spark, tmp_path).dtypes
    expected = [(n, (html or "").encode()) for n, _, html in rows if n in ids]
    assert_same_rows(result.select("page_id", "payload").collect(), expected)


def test_detects_corrupt_records(spark, tmp_path):
    # Both records are deliberately corrupt: one is truncated, the other fails its digest check.
    fields = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": f"sha1:{sha1(b'a').hexdigest()}",
    }
    record = serialise(fields, b"HTTP/1.1 200 OK\r\n\r\nb")
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(BytesIO(zstandard.compress(record[:-5]))))
    (tmp_path / "foreign.warc.zst").write_bytes(zstandard.compress(record))
    with pytest.raises(Exception, match="damaged"):
        read_warc(spark, tmp_path).collect()


def test_empty_table_and_existing_archive(spark, tmp_path):
    assert write_warc(create_dataframe(spark, SCHEMA, []), tmp_path).isEmpty()
    assert read_warc(spark, tmp_path).isEmpty()
    assert fetch_pages(
        create_dataframe(spark, "page_id bigint", [(1,)]), tmp_path
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_dataframe(spark, SCHEMA, []), tmp_path)


def test_report_matches_sql(spark, medium_dir):
    report = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(report, queries.ARCHIVED_PAGES_SQL, medium_dir)
