"""The ordinal model grades held-out documents correctly and keeps its cumulative probabilities monotonic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import GOOD, POOR, TOXIC, OrdinalModel, grades_from_labels
from tillhouse.llm.text_features import extract_hashed_features
from tillhouse.sources.literals import literal_table


def create_ratings_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, grade int")


def test_classifies_held_out_sample_documents(spark, large):
    docs_df = read_table(spark, large, "documents")
    grades_df = grades_from_labels(read_table(spark, large, "labels"))
    model = OrdinalModel.fit(docs_df, grades_df.where("doc_id % 3 != 0"))
    held_out_df = model.grade(docs_df.join(grades_df.where("doc_id % 3 = 0"), "doc_id"))
    keep_rates = dict(
        held_out_df.selectExpr("grade", "int(keep) AS keep")
        .groupBy("grade")
        .avg("keep")
        .collect()
    )
    assert (
        keep_rates[GOOD] > 0.99 and keep_rates[POOR] < 0.02 and keep_rates[TOXIC] < 0.05
    )


def test_fits_five_grades_with_increasing_thresholds(spark):
    # Synthetic texts whose grade is the number of quality keywords they contain.
    quality_keywords = ["clear", "sourced", "complete", "current"]
    rows = [
        (n, " ".join([random_text(n, 20), *np.roll(quality_keywords, n // 5)[: n % 5]]))
        for n in range(600)
    ]
    ratings = [(n, n % 5) for n in range(500)] + [
        (0, 4),
        (1, None),
        (None, 2),
        (2, 17),
        (7777, 0),
    ]
    model = OrdinalModel.fit(
        documents(spark, [*rows, *edge_case_rows()]),
        create_ratings_df(spark, ratings),
        grades=5,
    )
    assert (np.diff(model.thresholds) > 0).all()
    for row in model.grade(documents(spark, rows[500:]), least_grade=3).collect():
        assert row.expected_grade == pytest.approx(row.doc_id % 5, abs=0.3)
        assert row.keep == (row.doc_id % 5 >= 3) == (row.tail_probability >= 0.5)


def test_model_without_ratings_drops_only_blank_texts(spark):
    docs_df = documents(spark, edge_case_rows())
    model = OrdinalModel.fit(docs_df, create_ratings_df(spark, []))
    assert model.select(docs_df).columns == docs_df.columns
    assert row_multiset(model.select(docs_df), "doc_id", "text") == row_multiset(
        row for row in edge_case_rows() if (row[1] or "").strip()
    )
    assert model.grade(docs_df).where("expected_grade > 1.5").count() == len(
        edge_case_rows()
    )
    assert model.grade(documents(spark, [])).collect() == []


def test_derives_grades_from_quality_and_toxicity_labels(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    grades_df = grades_from_labels(
        literal_table(spark, labels, "doc_id long, quality int, toxic int")
    )
    assert [row.grade for row in grades_df.collect()] == [
        GOOD,
        POOR,
        TOXIC,
        TOXIC,
        None,
        None,
    ]


def test_features_cover_full_text_and_are_independent_of_batching():
    def extract_feature_sets(*texts):
        values, sizes = extract_hashed_features(Texts.of(pa.array(texts)))
        return [
            set(doc_features.tolist())
            for doc_features in np.split(values, np.cumsum(sizes))[:-1]
        ]

    texts = ["ab", "", "Cd! e", random_text(1, 100_000) + " last"]
    assert extract_feature_sets(*texts) == [
        extract_feature_sets(text)[0] for text in texts
    ]
    assert extract_feature_sets("last")[0] <= extract_feature_sets(texts[-1])[0]
