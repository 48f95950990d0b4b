"""Tests for token file round trips and on-disk layout."""

import numpy as np
import pyarrow as pa
import pytest

from coursewatch.llm.token_files import TokenFileLayout, SequenceFile, TokenFiles
from coursewatch.llm.tokenizer import resolve_tokenizer_path
from coursewatch.storage.folders import Folder
from tests.llm.brute_force import encode_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import MULTI_PARTITION_CONF, settings

NAME, END_ID = "word_bpe_49k.json", 2
LAYOUT = TokenFileLayout(
    sequence_length=24, batch_sequences=5, file_tokens=500, pad_id=1
)
ROWS = [*EDGE_CASE_ROWS, *((700 - n, generate_text(n % 9, seed=n)) for n in range(600))]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("tokens") / "with space"))
    with settings(spark, MULTI_PARTITION_CONF):
        return TokenFiles(folder).write(
            documents(spark, ROWS), resolve_tokenizer_path(NAME), END_ID, LAYOUT
        )


def test_documents_round_trip_in_doc_id_order(files):
    rows = sorted(files.documents().collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert [row.doc_id for row in rows] == [None] * 2 + sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    actual = [(str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual) == sorted(
        (str(doc_id), encode_token_ids(NAME, text, END_ID)) for doc_id, text in ROWS
    )


def test_files_store_fixed_length_sequences_with_zero_copy_reads(files):
    entry = files.manifest().orderBy("n_tokens").tail(1)[0]
    baseline_bytes = pa.total_allocated_bytes()
    sequence_file = SequenceFile((files.folder / "sequences").path, entry.file)
    token_ids, mask = sequence_file[len(sequence_file) - 1]
    assert pa.total_allocated_bytes() <= baseline_bytes and not token_ids.flags.owndata
    assert sequence_file.table.schema.field("input_ids").type == pa.list_(
        pa.uint16(), 24
    )
    assert {len(batch) for batch in sequence_file.table.to_batches()[:-1]} == {5}

    padding = -entry.n_tokens % 24
    assert mask.to_pylist() == [True] * (24 - padding) + [False] * padding
    assert token_ids[23 - padding :].tolist() == [END_ID] + [1] * padding
    assert (
        files.sequence(entry.first_sequence + 7)[0].tolist()
        == sequence_file[7][0].tolist()
    )
    with pytest.raises(IndexError):
        files.sequence(10**9)


def test_empty_input_writes_no_token_files(spark, output):
    files = TokenFiles(output).write(
        documents(spark, []), resolve_tokenizer_path(NAME), END_ID
    )
    assert files.manifest().isEmpty() and files.documents().isEmpty()
