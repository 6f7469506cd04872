"""Round-trip tests for writing and reading token files."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from vaultmart.llm.queries import token_file_index
from vaultmart.llm.sequence_file import SequenceLayout, SequenceFile
from vaultmart.llm.token_files import read_manifest, read_token_files, write_token_files
from vaultmart.llm.tokenizing import load_tokenizer, read_tokenizer_json

LAYOUT = SequenceLayout(sequence_length=7, batch_sequences=3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    '""" the end id is also a token',
    generate_text(1, 3000),
    *map(str, range(40)),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(read_tokenizer_json(None))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_file_index_matches_tokenizer_on_sample_data(
    spark, as_if_large, small_data, ids_of
):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_data, "documents", "doc_id", "text"))
    )
    encoded = [np.array(ids_of(text), "<u4") for text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(doc_ids, offsets, map(len, encoded), map(crc32, encoded)))
    assert collect_sorted_rows(token_file_index(spark, small_data)) == expected


def test_edge_case_and_duplicate_rows_round_trip_in_order(
    spark, as_if_large, tmp_path, ids_of
):
    rows = [(None, "no id"), *enumerate(TEXTS), (99, "twice"), (99, "twice")]
    output_dir = str(tmp_path / "token files é")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)), output_dir, 1, layout=LAYOUT
    )
    actual = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "doc_id", "ids"
    )
    offsets = accumulate((len(ids_of(text)) for _, text in rows), initial=0)
    assert [
        (*metadata, np.frombuffer(ids, "<u4").tolist()) for *metadata, ids in actual
    ] == [
        (offset, doc_id, ids_of(text)) for offset, (doc_id, text) in zip(offsets, rows)
    ]


def test_sequences_have_fixed_length_and_reads_are_zero_copy(
    spark, as_if_large, tmp_path, ids_of
):
    write_token_files(
        documents(spark, enumerate(TEXTS)), str(tmp_path), 1, layout=LAYOUT
    )
    entries = read_manifest(spark, str(tmp_path)).orderBy("file_no").collect()
    token_ids = []
    assert len(entries) > 1
    for entry in entries:
        table = pa.ipc.open_stream(tmp_path / entry.name).read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 7)
        assert (entry.first_token, entry.n_sequences) == (
            len(token_ids),
            table.num_rows,
        )
        with SequenceFile(str(tmp_path / entry.name), entry.batch_offsets) as file:
            allocated_before = pa.total_allocated_bytes()
            reversed_sequences = [
                file.sequence(index) for index in reversed(range(entry.n_sequences))
            ]
            assert pa.total_allocated_bytes() <= allocated_before
        for ids, mask in reversed(reversed_sequences):
            assert len(ids) == len(mask) == 7 and not ids.flags.owndata
            token_ids += ids[mask.to_pylist()].tolist()
    assert token_ids == [token for text in TEXTS for token in ids_of(text)]


def test_orphan_files_are_ignored_and_manifest_is_not_overwritten(spark, tmp_path):
    docs_df = documents(spark, [(1, "a")])
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(b"half a file")
    write_token_files(docs_df, str(tmp_path), end_id=70_000)
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, str(tmp_path), end_id=1)
    [(ids,)] = collect_sorted_rows(read_token_files(spark, str(tmp_path)), "ids")
    assert np.frombuffer(ids, "<u4")[1:].tolist() == [70_000]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.arrows"))
