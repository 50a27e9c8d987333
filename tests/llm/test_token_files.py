"""Token files store all token IDs in document order and include the metadata needed for predicate pushdown."""

import zlib

import numpy as np
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.queries import token_file_checksums
from tillhouse.llm.token_files import read_tokens, write_tokens

ROWS = [
    *((2 * index, random_text(index, 20)) for index in range(12_000)),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    write_tokens(
        documents(spark, ROWS),
        str(output_dir),
        end_id=50_256,
        stripe_bytes=64 << 10,
        index_stride=1000,
    )
    return output_dir


def test_round_trip_preserves_tokens_and_document_order(spark, dataset, tokenizer):
    rows = sorted(read_tokens(spark, str(dataset)).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50_256]) for doc_id, text in ROWS
    ]
    assert row_multiset((row.doc_id, row.ids) for row in rows) == row_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [len(row.ids) for row in rows]
    ).tolist()


def test_files_have_stripes_run_length_encoding_indexes_and_bloom_filters(
    spark, dataset
):
    path = max((dataset / "tokens").glob("*.orc"), key=lambda file: file.stat().st_size)
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )


def test_doc_id_filter_is_pushed_down(spark, dataset, capsys):
    tokens_df = read_tokens(spark, str(dataset), doc_ids=[14, 15, 2000])
    assert sorted(row.doc_id for row in tokens_df.collect()) == [14, 2000]
    tokens_df.explain("formatted")
    assert "In(doc_id" in capsys.readouterr().out


def test_empty_dataset_can_be_read_but_not_overwritten(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path))


def test_checksums_match_reference_on_sample_data(spark, small, tokenizer):
    expected, offset = [], 0
    for row in pq.read_table(small / "documents.parquet").sort_by("doc_id").to_pylist():
        token_ids = np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert row_multiset(token_file_checksums(spark, small)) == row_multiset(expected)
