"""Tests for WARC files and fixity audits, using simulated replica corruption."""

import gzip
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from coursewatch.llm import fixity
from coursewatch.llm.fixity import MerkleTrees, audit_replicas
from coursewatch.llm.warc import WarcArchive, index_files
from coursewatch.storage.folders import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows_equal, table

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES = [
    *(
        (100 + n, f"https://example.org/{n}", f"<p>{generate_text(n % 7, n)}</p>")
        for n in range(1200)
    ),
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
    (9, "https://example.org/é\r\nContent-Length: 0", "\r\n\r\nWARC/1.1\r\n"),
]


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(["file", "offset", "content"], lit(1))
    pages_df = table(spark, "page_id long, url string, html string", rows)
    return pages_df.withColumns(conflicting_columns).coalesce(1)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return WarcArchive(Folder(spark, str(tmp_path_factory.mktemp("archive"))))


@pytest.fixture(scope="module")
def index(spark, archive):
    return archive.write(pages(spark, PAGES), CAPTURED_AT, file_bytes=90_000)


@pytest.fixture
def replica(archive, index, tmp_path):
    return shutil.copytree(archive.files_path, tmp_path / "replica")


def test_each_indexed_byte_range_is_one_complete_record(archive, index):
    stored_pages, record_ids = [], set()
    for entry in index.orderBy("file", "number").collect():
        gzip_member = Path(archive.files_path, entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"], len(lines)) == (
            "WARC/1.1",
            "2024-05-06T07:08:09Z",
            7,
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        stored_pages.append((entry.page_id, entry.url, body[:-4].decode()))
        record_ids.add(fields["WARC-Record-ID"])
    assert stored_pages == [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert len(record_ids) == len(PAGES)


def test_index_rebuilt_from_files_matches_written_index(archive, index):
    rebuilt_df = index_files(archive.folder / "warc")
    assert_rows_equal(rebuilt_df.drop("url"), index.drop("url", "page_id"))
    assert rebuilt_df.where("url = 'https://example.org/7'").count() == 1


def test_audit_locates_each_corruption_type(
    archive, index, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(fixity, "STRIPE_BYTES", 20_000)
    records_pdf = index.orderBy("file", "number").toPandas()
    (
        (altered_file, altered_pdf),
        (truncated_file, truncated_pdf),
        (extended_file, extended_pdf),
        (missing_file, missing_pdf),
        *_,
    ) = records_pdf.groupby("file")
    replica_dir = shutil.copytree(
        archive.files_path, tmp_path / "r", ignore=shutil.ignore_patterns(missing_file)
    )
    content = bytearray((replica_dir / altered_file).read_bytes())
    for position in (0, altered_pdf.offset.iloc[256] - 1, altered_pdf.offset.iloc[256]):
        content[position] ^= 1
    (replica_dir / altered_file).write_bytes(content)
    (replica_dir / truncated_file).write_bytes(
        (replica_dir / truncated_file).read_bytes()[: truncated_pdf.offset.iloc[-2] + 5]
    )
    (replica_dir / extended_file).write_bytes(
        (replica_dir / extended_file).read_bytes() + b"more"
    )

    audit_df = audit_replicas(index, archive.files_path, str(replica_dir), output)
    assert_rows_equal(audit_df.select("primary_state").distinct(), [("intact",)])
    assert_rows_equal(
        audit_df.select("file", "number", "replica_state"),
        [
            *((altered_file, number, "altered") for number in (0, 255, 256)),
            *(
                (truncated_file, number, "truncated")
                for number in truncated_pdf.number[-2:]
            ),
            (extended_file, len(extended_pdf), "extended"),
            *((missing_file, number, "missing") for number in missing_pdf.number),
        ],
    )


def test_merkle_diff_skips_subtrees_when_roots_match(archive, index, replica, output):
    primary_trees = MerkleTrees.build(index, archive.files_path, output / "ours")
    replica_trees = MerkleTrees.build(
        index.unionByName(index), str(replica), output / "theirs"
    )
    assert_rows_equal(primary_trees.roots(), replica_trees.roots())
    assert len(primary_trees.levels) == 4

    corrupted_levels = [
        level.withColumn("digest", lit(b"")) for level in replica_trees.levels[:-1]
    ]
    assert primary_trees.differences(
        MerkleTrees([*corrupted_levels, replica_trees.levels[-1]])
    ).isEmpty()


def test_empty_archive_passes_audit(spark, output):
    archive = WarcArchive(output / "archive")
    index = archive.write(pages(spark, []), CAPTURED_AT)
    assert audit_replicas(
        index, archive.files_path, archive.files_path, output / "trees"
    ).isEmpty()
