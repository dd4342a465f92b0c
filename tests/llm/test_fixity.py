"""Tests for WARC archives and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import random
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, lit

from cargolink.llm import warc
from cargolink.llm.fixity import ROOT_LEVEL, audit_replicas, build_merkle_trees
from tests.builders import make_df
from tests.comparison import sort_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def make_record(page_id, payload):
    header = f"WARC/1.0\r\nWARC-Target-URI: page:{page_id}\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


RECORDS = [
    make_record(page_id, random.Random(page_id).randbytes(9000))
    for page_id in range(150)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
UNCOMPRESSED_ARCHIVE = b"".join(RECORDS)
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS[:3]]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_archives_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "archive string, content binary", rows)
    )


def test_pages_round_trip_through_gzip_archives(spark, tmp_path):
    pages = [(1, "a\r\nb", "é😀 WARC/1.1\r\n\r\n"), (2, None, None)]
    pages += [(3, "c", "x" * (17 << 20)), (4, "d", "")]
    pages_df = make_df(
        spark, "position long, url string, html string", [*pages, pages[3]]
    )
    member = warc.build_resource_record(
        *map(col, pages_df.columns), "2025-01-01T00:00:00Z"
    )
    replica_dir = str(tmp_path / "replica")
    warc.write_archives(
        pages_df.withColumns({"archive": lit("one"), "member": member}), replica_dir
    )

    (part_file,) = tmp_path.glob("replica/*/part-*")
    archive_bytes = part_file.read_bytes()
    records = (
        warc.hash_records(warc.read_archives(spark, replica_dir))
        .orderBy("offset")
        .collect()
    )
    assert [(r.archive, r.target_uri) for r in records] == [
        ("one", uri) for uri in ("ab", None, *"cdd")
    ]
    assert all(r.readable for r in records) and sum(r.length for r in records) == len(
        archive_bytes
    )
    for record, (_, _, html) in zip(records, pages):
        content = gzip.decompress(
            archive_bytes[record.offset : record.offset + record.length]
        )
        assert content.partition(b"\r\n\r\n")[2] == (html or "").encode() + b"\r\n\r\n"


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*GZIP_MEMBERS, GZIP_MEMBERS[0][:12], b"junk"]))
    | st.lists(
        st.sampled_from([*RECORDS[:3], RECORDS[0][:99], b"WARC/1.1\r\n", b"junk"])
    )
)
def test_extents_cover_every_byte_once_and_include_all_complete_records(parts):
    content = b"".join(parts)
    extents = list(warc.iter_extents(memoryview(content)))
    assert b"".join(content[start:end] for start, end, _ in extents) == content
    readable_records = [content[start:end] for start, end, fields in extents if fields]
    assert readable_records == [part for part in parts if len(part) > 99]


def test_bit_flip_changes_one_merkle_node_per_level(spark):
    archives_df = make_archives_df(
        spark,
        [
            ("good", UNCOMPRESSED_ARCHIVE),
            ("bad", flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[140] + 500)),
        ],
    )
    records_df = warc.hash_records(archives_df).withColumns(
        {"replica": col("archive"), "archive": lit("")}
    )
    nodes = (
        build_merkle_trees(records_df)
        .groupBy("level", "node")
        .agg(count_distinct("hash"))
        .collect()
    )
    assert sorted(level for level, _, hash_count in nodes if hash_count > 1) == list(
        range(ROOT_LEVEL + 1)
    )
    assert len(nodes) > 20


def test_audit_reports_replica_and_offset_for_each_corruption_type(spark):
    gzip_archive = b"".join(GZIP_MEMBERS)
    short_archive = UNCOMPRESSED_ARCHIVE[: OFFSETS[2]]
    baseline = {
        "altered": UNCOMPRESSED_ARCHIVE,
        "zipped": gzip_archive,
        "cut": short_archive,
        "grown": short_archive,
        "lost": RECORDS[0],
    }
    baseline |= {"intact": short_archive, None: short_archive, "empty": b""}
    corruptions = {
        "first": {
            "altered": flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[140] + 500),
            "lost": None,
        },
        "second": {
            "zipped": flip_bit(gzip_archive, len(GZIP_MEMBERS[0]) + 99),
            "cut": RECORDS[0],
        },
        "third": {"grown": UNCOMPRESSED_ARCHIVE[: OFFSETS[3]]},
    }
    replicas = {
        name: make_archives_df(spark, [*(baseline | overrides).items()] * 2)
        for name, overrides in corruptions.items()
    }
    report_df = audit_replicas(replicas).select(
        "archive", "replica", "finding", "offset", "target_uri"
    )
    assert collect_rows(report_df) == sort_rows(
        [
            ("", None, "intact", None, None),
            ("intact", None, "intact", None, None),
            ("altered", "first", "altered", OFFSETS[140], "page:140"),
            ("lost", "first", "missing", 0, "page:0"),
            ("zipped", "second", "unreadable", len(GZIP_MEMBERS[0]), "page:1"),
            ("cut", "second", "missing", OFFSETS[1], "page:1"),
            ("grown", "third", "extra", OFFSETS[2], "page:2"),
        ]
    )


def test_replicas_without_archives_have_no_findings(spark):
    assert (
        audit_replicas(dict.fromkeys("ab", make_archives_df(spark, []))).collect() == []
    )
