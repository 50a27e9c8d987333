"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

Exact duplicates are removed first. Shingle frequencies are computed over the corpus, and each text is indexed by its
prefix signatures (:class:`tillhouse.llm.shingles.PrefixScheme`). Texts that share a signature are candidates.

Candidate pairs are never materialized, since their number is quadratic in the size of a near-duplicate cluster.
Instead, each text is assigned a pivot (``home``): the text with the most common shingles among those it shares a
signature with. Texts with the same pivot are split into blocks (``cell``) of bounded size, which are verified one or
two at a time:

1. Each block is verified together with its pivot. This alone connects most near-duplicate clusters.
2. Two blocks are verified together if they share a signature, unless all their texts are already known to be
   connected to the same pivot.

Shingles are compared by 64-bit hashes. For two 1,000-word texts, the collision probability is about 1 in 10^13.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, struct, to_json

from tillhouse.llm.arrays import Texts, to_list_array
from tillhouse.llm.components import connected_components, find_local_roots
from tillhouse.llm.corpus import DIGEST_EXPR
from tillhouse.llm.frequencies import DistinctTexts, FrequencyLookup
from tillhouse.llm.shingles import PrefixScheme, Shingles
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.joins import join_dimension, salted_join

CELL_BYTES = 1 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle. A null text, or one without words, has an empty set and matches nothing, not even its exact
    duplicates. Long texts are not truncated, and the threshold is inclusive. Rows with null or duplicate ids are
    processed normally, other columns are ignored, and empty input produces empty output.

    ``class_limits`` (the frequencies above which shingles are combined into pairs and triples) and ``cell_texts``
    are tuning parameters and do not affect the results.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)
    cell_texts: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        doc_digests = docs.selectExpr(
            "CAST(doc_id AS long) AS doc_id", f"{DIGEST_EXPR} AS digest"
        )
        return join_dimension(doc_digests, self._classes(docs), "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, component_id) AS component_id",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id (nulls last) in each connected component, preserving all columns.

        Rows with the same id and text are always deduplicated, even if the text has no words.
        """
        canonical_keys = (
            self._classes(docs)
            .where("leads")
            .selectExpr("struct(first_id AS id, digest) AS key", "leads")
        )
        keyed_docs = docs.selectExpr(
            "struct(*) AS whole",
            f"struct(CAST(doc_id AS long) AS id, {DIGEST_EXPR} AS digest) AS key",
        )
        unique_docs = keyed_docs.groupBy("key").agg(
            min_by("whole", to_json(col("whole").dropFields("text"))).alias("whole")
        )
        flagged_docs = unique_docs.join(canonical_keys, "key", "left")
        return flagged_docs.where(
            r"leads OR coalesce(whole.text, '') NOT RLIKE r'\S'"
        ).select("whole.*")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching distinct texts, using their minimum ids.

        Unlike :meth:`components`, the output can be quadratic in the size of a near-duplicate cluster.
        """
        with Workspace(docs.sparkSession) as workspace:
            texts = DistinctTexts.of(docs, workspace)
            edges = self._search(texts, self._index(texts), every_link=True).distinct()
            for side in "ab":
                edges = edges.join(
                    texts.rows.selectExpr(
                        f"text_no AS {side}", f"first_id AS {side}_id"
                    ),
                    side,
                )
            sorted_ids_expr = "array_sort(array(a_id, b_id))"
            return workspace.result(
                edges.selectExpr(
                    f"{sorted_ids_expr}[0] AS left_id",
                    f"{sorted_ids_expr}[1] AS right_id",
                    "similarity",
                )
            )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's shingle count, component id, and whether it is the canonical text (``leads``)."""
        with Workspace(docs.sparkSession) as workspace:
            texts = DistinctTexts.of(docs, workspace)
            index = self._index(texts)
            roots = connected_components(
                self._search(texts, index, every_link=False), workspace
            )
            members = workspace.keep(
                texts.rows.join(index, "text_no")
                .join(roots.withColumnRenamed("node", "text_no"), "text_no", "left")
                .selectExpr(
                    "digest",
                    "first_id",
                    "n_shingles",
                    "coalesce(root, text_no) AS root",
                )
            )
            canonical_texts = members.groupBy("root").agg(
                expr("min(struct(first_id IS NULL, first_id, digest)) AS leader")
            )
            return workspace.result(
                join_dimension(members, canonical_texts, "root").selectExpr(
                    "* EXCEPT (root, leader)",
                    "leader.first_id AS component_id",
                    "leader.digest = digest AS leads",
                )
            )

    def _index(self, texts: DistinctTexts) -> DataFrame:
        """Compute each text's shingle count, signatures and mean inverse shingle frequency (``oddity``).

        Only texts with signatures can become candidates. Those rows retain their ``text``, so verification never
        has to join against the full corpus.
        """
        scheme = PrefixScheme(self._exact_threshold, self.class_limits)
        width = self.width

        def compute_signatures(
            batch: pa.Table, lookup_frequencies: FrequencyLookup
        ) -> pa.Table:
            shingles = Shingles.of(Texts.of(batch["text"]), width)
            frequencies = lookup_frequencies(shingles.hashes)
            rarity = np.bincount(
                shingles.owners, 1 / frequencies, len(batch)
            ) / np.maximum(shingles.sizes, 1)
            signatures, signature_counts = scheme.signatures(shingles, frequencies)
            candidate_texts = pc.if_else(signature_counts > 0, batch["text"], None)
            columns = [
                batch["text_no"],
                shingles.sizes,
                rarity,
                to_list_array(signatures.view(np.int64), signature_counts),
                candidate_texts,
            ]
            return pa.table(
                columns, ["text_no", "n_shingles", "oddity", "signatures", "text"]
            )

        schema = "text_no long, n_shingles long, oddity double, signatures array<long>, text string"
        return texts.work.keep(
            texts.with_frequencies(
                lambda batch: Shingles.of(batch, width).hashes,
                compute_signatures,
                schema,
            )
        )

    def _search(
        self, texts: DistinctTexts, index: DataFrame, every_link: bool
    ) -> DataFrame:
        """Find verified edges (``a``, ``b``): all if ``every_link``, otherwise enough to preserve connectivity."""
        # Pack rarity and a hash tiebreaker into one long, so taking the minimum avoids a sort-based aggregate.
        rank_expr = "shiftleft(CAST(oddity * 65535 AS long), 47) + shiftrightunsigned(xxhash64(text_no), 17) AS merit"
        postings = index.selectExpr(
            "text_no", rank_expr, "explode(signatures) AS signature"
        )
        signature_pivots = postings.groupBy("signature").agg(
            expr("min_by(text_no, merit) AS leader"),
            expr("min(merit) AS best"),
            expr("count(*) AS texts"),
        )
        shared_postings = texts.work.keep(
            join_dimension(
                postings.drop("merit"),
                signature_pivots.where("texts > 1").drop("texts"),
                "signature",
            )
        )
        text_pivots = shared_postings.groupBy("text_no").agg(
            expr("min_by(leader, best) AS home")
        )
        text_pivots = texts.work.keep(
            text_pivots.join(texts.rows.select("text_no", "weight"), "text_no")
        )

        blocks = self._cells(text_pivots, "home")
        block_pivots = blocks.selectExpr("cell", "home AS text_no").distinct()
        candidates = (
            blocks.select("cell", "text_no")
            .unionByName(block_pivots)
            .selectExpr("cell", "cell AS other", "text_no")
        )
        intra_block_edges = texts.work.keep(
            self._verify(candidates, index, every_link=False)
        )

        # A block's pivot is the root of its component. Reassign blocks by whether a text is connected to it (`settled`).
        connected = intra_block_edges.selectExpr(
            "a AS home", "b AS text_no", "true AS reached"
        )
        flagged_texts = text_pivots.join(
            connected, ["text_no", "home"], "left"
        ).withColumn(
            "settled",
            expr("false" if every_link else "coalesce(reached, text_no = home)"),
        )
        block_postings = shared_postings.join(
            self._cells(flagged_texts, "home", "settled").select("text_no", "cell"),
            "text_no",
        )
        posting_lists = texts.work.keep(
            block_postings.groupBy("signature", "cell").agg(
                expr("collect_list(text_no) AS members")
            )
        )
        block_pair_edges = self._verify(
            _build_candidate_groups(posting_lists), index, every_link
        )
        return (
            block_pair_edges
            if every_link
            else block_pair_edges.unionByName(intra_block_edges)
        )

    def _cells(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Add the block key ``cell``: a struct of ``group_cols`` and the text's hash bucket within its group."""
        num_buckets_expr = f"ceil(sum(greatest(weight / {CELL_BYTES}, 1 / {self.cell_texts}))) AS parts"
        members = members.withColumn("family", struct(*group_cols))
        with_bucket_counts = join_dimension(
            members,
            members.groupBy("family").agg(expr(num_buckets_expr)),
            "family",
            spread_by="text_no",
        )
        return with_bucket_counts.withColumn(
            "cell",
            expr(
                f"struct({', '.join(group_cols)}, pmod(xxhash64(text_no), parts) AS part)"
            ),
        )

    def _verify(
        self, candidates: DataFrame, index: DataFrame, every_link: bool
    ) -> DataFrame:
        """Compute exact similarities per candidate group. Return all matching edges, or a star graph per component."""
        width = self.width
        threshold = self._exact_threshold

        def verify_group(group: pa.Table) -> pa.Table:
            group = group.sort_by([("is_home", "descending"), ("text_no", "ascending")])
            text_ids = group["text_no"].to_numpy()
            shingles = Shingles.of(Texts.of(group["text"]), width)
            intersection = shingles.overlaps()
            union = shingles.sizes[:, None] + shingles.sizes - intersection
            left, right = np.nonzero(
                np.triu(
                    intersection * threshold.denominator >= union * threshold.numerator,
                    1,
                )
            )
            if every_link:
                a, b = np.sort([text_ids[left], text_ids[right]], axis=0)
            else:
                roots = find_local_roots(len(text_ids), left, right)
                right = np.flatnonzero(text_ids[roots] != text_ids)
                left = roots[right]
                a, b = text_ids[left], text_ids[right]
            return pa.table(
                {
                    "a": a,
                    "b": b,
                    "similarity": intersection[left, right] / union[left, right],
                }
            )

        candidate_texts = candidates.join(
            index.where("text IS NOT NULL"), "text_no"
        ).selectExpr(
            "concat(string(cell), string(other)) AS meeting",
            "text_no",
            "text_no = cell.home AS is_home",
            "text",
        )
        return candidate_texts.groupBy("meeting").applyInArrow(
            verify_group, "a long, b long, similarity double"
        )


def _build_candidate_groups(posting_lists: DataFrame) -> DataFrame:
    """For each pair of blocks that may yield a new edge, return the texts that share a signature across the pair.

    ``posting_lists`` holds the ``members`` of each ``signature`` and ``cell``. A large cluster's signatures appear in
    all of its blocks, so both joins are salted to handle the skew.
    """
    # Blocks already connected to the same pivot need no comparison. Excluding each signature's most common such pivot
    # from one side keeps the join linear in the cluster size, which filtering after the join would not.
    dominant_pivots = (
        posting_lists.where("cell.settled")
        .groupBy("signature")
        .agg(expr("mode(cell.home, true) AS usual"))
    )
    with_dominant_pivot = join_dimension(
        posting_lists, dominant_pivots, "signature", "left", spread_by="cell"
    )
    pruned_postings = with_dominant_pivot.where(
        "NOT (cell.settled AND cell.home <=> usual)"
    )
    other_postings = posting_lists.selectExpr(
        "signature", "cell AS other", "members AS other_members"
    )
    return (
        salted_join(other_postings, pruned_postings, "signature", spread_by="other")
        .where("NOT (cell.settled AND other.settled AND cell.home = other.home)")
        .where("cell != other OR size(members) > 1")
        .groupBy(
            expr("least(cell, other) AS cell"), expr("greatest(cell, other) AS other")
        )
        .agg(
            expr(
                "array_distinct(flatten(collect_set(sort_array(concat(members, other_members))))) AS members"
            )
        )
        .selectExpr("cell", "other", "explode(members) AS text_no")
    )
