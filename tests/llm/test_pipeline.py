"""Each pipeline stage removes exactly the test data it targets. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.sources.literals import literal_table

QUESTION = random_text(7777, 14)


def write_inputs(spark, input_dir, rows, labels, benchmark_items):
    documents(spark, rows).selectExpr("*", "0L AS n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    literal_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    literal_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_writes_expected_output(spark, tmp_path, tokenizer):
    clean = [(doc_id, random_text(doc_id, 120)) for doc_id in range(120)]
    toxic = [(doc_id, random_text(doc_id, 120) + " dolt") for doc_id in range(200, 240)]
    low_quality = [
        (doc_id, random_text(doc_id, 120).replace(" ", "### "))
        for doc_id in range(300, 340)
    ]
    duplicates = [(400, clean[3][1]), (401, clean[4][1] + " more")]
    contaminated_row = (500, f"{random_text(500, 60)} {QUESTION}")
    pii_row = (600, f"{random_text(600, 60)} jroe@example.com")
    labeled_groups = ((clean, 1, 0), (toxic, 1, 1), (low_quality, 0, 0))
    labels = [
        (doc_id, quality, is_toxic)
        for rows, quality, is_toxic in labeled_groups
        for doc_id, _ in rows[5:]
    ]
    write_inputs(
        spark,
        tmp_path,
        [
            *clean,
            *toxic,
            *low_quality,
            *duplicates,
            contaminated_row,
            pii_row,
            *edge_case_rows(),
        ],
        labels,
        [(1, QUESTION)],
    )

    tokenized_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    edge_cases = [row for row in edge_case_rows() if (row[1] or "").strip()]
    expected_final = [
        *clean,
        (600, f"{random_text(600, 60)} [EMAIL]"),
        *set(edge_cases),
    ]
    expected_intermediate = [
        [*clean, *duplicates, contaminated_row, pii_row, *edge_cases],
        [*clean, contaminated_row, pii_row, *set(edge_cases)],
        [*clean, pii_row, *set(edge_cases)],
    ]
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, [*expected_intermediate, expected_final]
    ):
        output_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            output_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert row_multiset(output_df, "doc_id", "text") == row_multiset(expected), name
    assert output_df.where("n_chars != length(text) OR spans != 'mine'").count() == 0
    assert row_multiset(tokenized_df, "doc_id", "ids") == row_multiset(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_final
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    write_inputs(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect()
        == []
    )
