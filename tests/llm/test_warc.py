"""Tests for WARC reading and writing. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorewright.llm.warc import (
    INDEX_SUFFIX,
    find_archives,
    normalise_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import table
from tests.support import sorted_tuples


def record(block, headers=b"WARC-Type: resource\r\n"):
    return b"WARC/1.0\r\n%scontent-length:%d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def pages(spark, rows):
    return table(
        spark,
        "page_id long, url string, html string",
        rows,
        "payload content original page",
    )


def test_normalisation_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        record(
            b"", b"WARC-Type: warcinfo\r\nNote: folded\r\n\tline\r\nNote: again\r\n"
        ),
        record(record(b"a record inside a payload")),
        record(random.Random(1).randbytes(3_000_000)),
        record(
            b"HTTP/1.0 200 OK\n\nbody\r\n\r\nrest",
            b"Content-Type: application/http\r\n",
        ),
    ]
    warc_bytes = b"".join(records)
    sources = {
        "a b/x": gzip.compress(warc_bytes),
        "c/x": gzip.compress(warc_bytes[:50])
        + gzip.compress(warc_bytes[50:] + b"\r\n"),
    }
    for name, data in {**sources, "c/50% empty": gzip.compress(b"")}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)

    archives_df = find_archives(spark, f"{tmp_path}/in/*")
    output_dir = f"{tmp_path}/out put"
    manifest_df = normalise_archives(
        archives_df.union(archives_df).union(table(spark, "uri string", [(None,)])),
        output_dir,
    )
    assert sorted_tuples(manifest_df, "records") == [(0,), (4,), (4,)]
    for path in (output_paths := list(Path(output_dir).glob("*-x.warc.gz"))):
        data, index = path.read_bytes(), map(
            json.loads, Path(f"{path}{INDEX_SUFFIX}").read_text().splitlines()
        )
        assert list(gzip_members(data)) == records
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records

    index = read_index(spark, output_dir).filter(
        F.col("archive") == output_paths[1].name
    )
    rows = (
        read_records(index.filter("length < 1000"), output_dir, range_bytes=1000)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [
        b"",
        record(b"a record inside a payload"),
        b"body\r\n\r\nrest",
    ]
    assert rows[0].headers["note"] == "folded line, again"


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    cases = [
        (None, "http://example.org/", "same", 7),
        (
            1,
            "http://example.org/\r\nWARC-Type: forged é",
            "ü\r\n\r\nWARC/1.1\r\n",
            None,
        ),
        (2, None, None, 3),
        (3, "", "", None),
        (4, "http://example.org/", "same", 7),
        (4, "http://example.org/", "same", 7),
        (5, "http://example.org/", "long " * 500_000, None),
        (7, None, "same", None),
        (7, None, "same", None),
        *((page_id, None, f"page {page_id}", None) for page_id in range(10, 40)),
    ]
    archives_df = write_archives(
        pages(spark, [case[:3] for case in cases]), f"{tmp_path}/raw", file_bytes=2000
    )
    assert {
        len(list(gzip_members(file.read_bytes())))
        for file in tmp_path.glob("raw/*.warc.gz")
    } == {1}
    assert 1 < archives_df.count() < len(cases)
    normalise_archives(archives_df, output_dir := f"{tmp_path}/out")
    records_df = resolve_revisits(
        read_records(read_index(spark, output_dir), output_dir)
    )

    def build_expected_row(page_id, url, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            "revisit" if original_id else "response",
            len(payload),
            digest,
            f"sha1:{digest}",
            original_id,
        )

    columns = (
        "int(headers['page-id'])",
        "headers['warc-type']",
        "payload_bytes",
        "payload_sha1",
    )
    actual_df = records_df.selectExpr(
        *columns, "headers['warc-payload-digest']", "int(original.headers['page-id'])"
    )
    assert sorted_tuples(actual_df) == [build_expected_row(*case) for case in cases]
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC-Type: response"),
        warc_bytes.count(b"WARC-Type: revisit"),
    ) == (3, 1)


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(record(b"abc" * 99))[:-12],
        gzip.compress(record(b"abc")[:-6]),
        b"text",
    ],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, data
):
    (tmp_path / "bad.warc.gz").write_bytes(data)
    with pytest.raises(Exception, match="bad.warc.gz is not a sound gzip archive"):
        normalise_archives(find_archives(spark, str(tmp_path)), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*.gz*"))


def test_empty_input_produces_no_records(spark, tmp_path):
    normalise_archives(
        write_archives(pages(spark, []), f"{tmp_path}/raw"),
        output_dir := f"{tmp_path}/out",
    )
    assert (
        resolve_revisits(
            read_records(read_index(spark, output_dir), output_dir)
        ).count()
        == 0
    )
