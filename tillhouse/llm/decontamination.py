"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.inverted_index import DOC_KEY_EXPR, TERMS_EXPR, PositionalIndex
from tillhouse.llm.workspace import Workspace, broadcast_if_small
from tillhouse.operators.joins import join_dimension


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Index the documents and search them for every ``window``-word n-gram in each benchmark item's ``text``.

    Returns ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words covered by any match) and ``item_ids`` (matching
    items, sorted as strings) for each input row. An item shorter than ``window`` is treated as a single n-gram.

    Documents and items with null or empty text have no words and match nothing. Long texts are not truncated.
    Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. Item ids are deduplicated, and a
    null ``item_id`` is reported as an empty string. Other columns are ignored. An empty benchmark produces no
    matches, and empty ``docs`` produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        return detect_contamination_from_index(
            PositionalIndex.build(docs, workspace.new_folder()), benchmark, window
        )


def detect_contamination_from_index(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run :func:`detect_contamination` on a stored index, avoiding a corpus rescan for each new benchmark."""
    with Workspace(benchmark.sparkSession) as workspace:
        ngrams = workspace.keep(_benchmark_ngrams(benchmark, window))
        matches = workspace.keep(
            index.matches(ngrams.select("phrase", "terms").distinct(), workspace)
        )
        matched_positions = matches.selectExpr(
            "doc_key", "explode(sequence(start, start + n_words - 1)) AS position"
        )
        hit_counts = matched_positions.groupBy("doc_key").agg(
            expr("count(DISTINCT position) AS n_hit")
        )
        items_by_phrase = ngrams.groupBy("phrase").agg(
            expr("collect_set(item_id) AS item_ids")
        )
        matched_phrases = join_dimension(
            matches.select("doc_key", "phrase").distinct(), items_by_phrase, "phrase"
        )
        matched_items = matched_phrases.selectExpr(
            "doc_key", "explode(item_ids) AS item_id"
        )
        items_by_doc = matched_items.groupBy("doc_key").agg(
            expr("sort_array(collect_set(item_id)) AS item_ids")
        )
        report = index.documents
        for stats in (index.lengths(), hit_counts, items_by_doc):
            report = report.join(stats, "doc_key", "left")
        filled = report.fillna(0, ["n_words", "n_hit"])
        return workspace.result(
            filled.withColumn("item_ids", expr("coalesce(item_ids, array())"))
        )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination`, preserving all columns."""
    contaminated = (
        detect_contamination(docs, benchmark, window)
        .where("n_hit > 0")
        .select("doc_key")
    )
    keyed_docs = docs.selectExpr("struct(*) AS whole", f"{DOC_KEY_EXPR} AS doc_key")
    return keyed_docs.join(
        broadcast_if_small(contaminated, contaminated.count()), "doc_key", "anti"
    ).select("whole.*")


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and a ``phrase`` hash per n-gram, so shared n-grams are searched only once."""
    if window < 1:
        raise ValueError("A window needs a word at least")
    items = benchmark.selectExpr(
        "coalesce(CAST(item_id AS string), '') AS item_id", f"{TERMS_EXPR} AS terms"
    )
    ngrams_expr = f"transform(sequence(1, greatest(size(terms) - {window - 1}, 1)), first -> slice(terms, first, {window}))"
    ngrams = items.where("size(terms) > 0").selectExpr(
        "item_id", f"explode({ngrams_expr}) AS terms"
    )
    return ngrams.selectExpr(
        "*", "unhex(md5(CAST(terms AS string))) AS phrase"
    ).distinct()
