"""Queries that run each operator on a full table in a folder and reduce large outputs to counts and digests.

The results are small enough to store for every run, and matching digests mean two runs produced identical output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    chat,
    decontamination,
    pii,
    repeats,
    sharding,
    token_files,
    top_k,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.pii.patterns import PII_KINDS
from tillhouse.llm.quality import OrdinalModel, grades_from_labels
from tillhouse.sources.scratch import transient_folder


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    decoded = bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.token_ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_checksums(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC, and read back each document's offset, token count and checksum."""
    output_dir = transient_folder(spark)
    token_files.write_tokens(
        read_table(spark, folder, "documents"), output_dir, tokenizer
    )
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32(bpe.token_ids_to_bytes("ids")).alias("ids_crc32"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-masked text parsed back from the output.

    SHA-256 has no partial aggregation, so the last step, unlike the formatting, collects a conversation into one row.
    """
    template = chat.ChatTemplate()
    formatted = F.col("formatted")
    segments = chat.format_conversations(turns, template).withColumn(
        "turns", template.parse(formatted)
    )
    lines = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    loss_text = chat.extract_loss_text(formatted, F.col("loss_spans"))
    part = F.struct("segment", "piece", lines.alias("lines"), loss_text.alias("loss"))
    conversations = segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "CAST(length(array_join(parts.loss, '')) AS long) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_escaped",
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents. Return counts and a digest of each remaining text."""
    return repeats.remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, folder, "documents")
    )


def ordinal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxic/poor/good ordinal model on ``labels`` and predict whether each document is good."""
    docs = read_table(spark, folder, "documents")
    model = OrdinalModel.fit(
        docs, grades_from_labels(read_table(spark, folder, "labels"))
    )
    return model.grade(docs).select(
        "doc_id", "keep", "tail_probability", "expected_grade", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans, including the model's."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_table(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.train_tagger(docs)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {PII_KINDS})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def balanced_shards(
    spark: SparkSession, folder: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicate texts."""
    return sharding.shard_documents(
        read_table(spark, folder, "documents"), num_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = top_k.quantize(read_table(spark, folder, "embeddings"))
    return top_k.top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)
