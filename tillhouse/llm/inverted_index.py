"""A positional inverted index with phrase and proximity search, using only Spark SQL functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A *term* is the 64-bit
hash of a word. As in search engines, the index is partitioned by document: each task writes its own postings as one
segment. Building it requires no shuffle, and even the most frequent word is distributed as evenly as the corpus. A
search fetches the posting lists for all its terms with a join, so segments need not be sorted and tasks can stream
postings to disk instead of buffering them. When a search has to shuffle by word or by phrase, skewed keys are
salted.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillhouse.llm.corpus import TEXT_EXPR
from tillhouse.llm.workspace import Workspace, is_broadcastable, join_lookup_table
from tillhouse.operators.joins import join_dimension

# Rows with the same id and text are treated as one document.
DOC_KEY_EXPR = (
    f"unhex(md5(concat_ws(':', coalesce(CAST(doc_id AS string), ''), {TEXT_EXPR})))"
)

_WORDS_EXPR = rf"regexp_extract_all({TEXT_EXPR}, r'[a-zA-Z0-9\x80-\x{{10FFFF}}]+', 0)"
# `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
_TERM_HASH_EXPR = f"""xxhash64(IF(octet_length(word) = length(word), lower(word),
                        translate(word, '{string.ascii_uppercase}', '{string.ascii_lowercase}')))"""
TERMS_EXPR = f"transform({_WORDS_EXPR}, word -> {_TERM_HASH_EXPR})"

# Number of a phrase's rarest terms to intersect over the whole corpus. The rest are checked only in candidate documents.
LEADING_TERMS = 3

_POSTINGS_SCHEMA = "term long, doc_key binary, position int"


@dataclass(frozen=True)
class PositionalIndex:
    """``postings`` has ``term``, ``doc_key`` and ``position``; ``documents`` has ``doc_key`` and ``doc_id`` per row."""

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word and write to ``path``, which must not already contain an index. Null text has no words."""
        words = docs.selectExpr(f"{DOC_KEY_EXPR} AS doc_key", "text").selectExpr(
            "doc_key", f"posexplode({_WORDS_EXPR}) AS (position, word)"
        )
        postings = words.selectExpr(f"{_TERM_HASH_EXPR} AS term", "doc_key", "position")
        postings.write.parquet(f"{path}/postings", compression="zstd")
        documents = docs.selectExpr(
            f"{DOC_KEY_EXPR} AS doc_key", "CAST(doc_id AS long) AS doc_id"
        )
        documents.write.parquet(f"{path}/documents")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        documents = spark.read.schema("doc_key binary, doc_id long").parquet(
            f"{path}/documents"
        )
        return cls(
            spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings"), documents
        )

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` per ``doc_key``, omitting documents with no words."""
        return self.postings.groupBy("doc_key").agg(
            expr("max(position) + 1L AS n_words")
        )

    def search(self, queries: DataFrame, slack: int = 0) -> DataFrame:
        """Find each query's ``text``, returning ``query_id``, ``doc_id``, ``start`` (word offset) and ``n_words``.

        Each word may be up to ``slack`` positions from its expected position, relative to the phrase's rarest
        word. A query with no words matches nothing.
        """
        phrases = queries.selectExpr("query_id AS phrase", f"{TERMS_EXPR} AS terms")
        with Workspace(queries.sparkSession) as workspace:
            matches = self.matches(phrases.distinct(), workspace, slack).join(
                self.documents.distinct(), "doc_key"
            )
            return workspace.result(
                matches.selectExpr("phrase AS query_id", "doc_id", "start", "n_words")
            )

    def matches(
        self, phrases: DataFrame, workspace: Workspace, slack: int = 0
    ) -> DataFrame:
        """Return ``phrase``, ``doc_key``, ``start`` and ``n_words`` for each occurrence of a phrase's ``terms``."""
        phrases = workspace.keep(
            phrases.selectExpr(
                "phrase", "terms", "monotonically_increasing_id() AS number"
            )
        )
        plan = workspace.keep(self._rarest_first(phrases))

        def filter_postings(postings: DataFrame, step_filter: str) -> DataFrame:
            return _join_with_auto_broadcast(
                postings, plan.where(step_filter).select("term").distinct(), "semi"
            )

        def verify_candidates(
            candidates: DataFrame, postings: DataFrame, step_filter: str
        ) -> DataFrame:
            """Keep the candidates in which every selected term occurs at its expected position."""
            term_positions = (
                postings if slack == 0 else _expand_posting_positions(postings, slack)
            )
            required_terms = _join_with_auto_broadcast(
                candidates, plan.where(step_filter).select("number", "term", "offset")
            )
            expected = required_terms.selectExpr("*", "start + offset AS position")
            missing = expected.join(
                term_positions, ["doc_key", "position", "term"], "anti"
            )
            return workspace.keep(
                candidates.join(missing, ["number", "doc_key", "start"], "anti")
            )

        leading_filter = f"step BETWEEN 2 AND {LEADING_TERMS}"
        remaining_filter = f"step > {LEADING_TERMS}"
        rare_postings = workspace.keep(
            filter_postings(self.postings, f"step <= {LEADING_TERMS}")
        )
        anchors = _join_with_auto_broadcast(
            rare_postings, plan.where("step = 1").select("term", "number", "offset")
        )
        initial_candidates = anchors.selectExpr(
            "number", "doc_key", "position - offset AS start"
        )
        pruned_candidates = verify_candidates(
            initial_candidates,
            filter_postings(rare_postings, leading_filter),
            leading_filter,
        )

        candidate_postings = _join_with_auto_broadcast(
            self.postings,
            workspace.keep(pruned_candidates.select("doc_key").distinct()),
            "semi",
        )
        verified = verify_candidates(
            pruned_candidates,
            filter_postings(candidate_postings, remaining_filter),
            remaining_filter,
        ).distinct()
        phrase_matches = join_dimension(
            verified,
            phrases.selectExpr("number", "phrase", "size(terms) AS n_words"),
            "number",
        )
        return phrase_matches.select("phrase", "doc_key", "start", "n_words")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ``step`` (rank by ascending corpus frequency)."""
        terms = phrases.selectExpr("number", "posexplode(terms) AS (offset, term)")
        vocabulary = terms.select("term").distinct()
        postings = self.postings
        # If the terms are too many to broadcast, counting all terms shuffles less data than filtering first.
        if is_broadcastable(vocabulary.count()):
            postings = postings.join(broadcast(vocabulary), "term", "semi")
        frequencies = postings.groupBy("term").agg(expr("count(*) AS frequency"))
        step_expr = "row_number() OVER (PARTITION BY number ORDER BY frequency NULLS FIRST, offset) AS step"
        return terms.join(frequencies, "term", "left").selectExpr(
            "number", "term", "offset", step_expr
        )


def _join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting based on its own row count: a million phrases may have few distinct terms."""
    return join_lookup_table(df, lookup_df, lookup_df.count(), how)


def _expand_posting_positions(postings: DataFrame, slack: int) -> DataFrame:
    positions_expr = (
        f"explode(sequence(position - {slack}, position + {slack})) AS position"
    )
    return postings.selectExpr("term", "doc_key", positions_expr)
