"""Store token ids as ORC files in document order, so a trainer can read them by stripe or by document.

ORC stores the ids with its integer run-length encoding. Stripes are small enough to be read in parallel, and the
row index and a Bloom filter on ``doc_id`` let a lookup skip files, stripes and row groups by metadata alone.

A dataset is a folder with two ORC tables. ``tokens`` has one file per range partition (``part``), and each row
stores its token offset within that partition. ``parts`` holds the start offset of each partition. It is written
last, so the partial output of a failed job can't be read by mistake.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.llm.arrays import to_list_array, sizes_to_offsets
from tillhouse.llm.corpus import select_id_and_text, configure_arrow_batches
from tillhouse.llm.vocabulary import Vocabulary, broadcast_vocabulary
from tillhouse.llm.workspace import broadcast_if_small, dropping_shuffles

_TOKENS_SCHEMA = (
    "doc_id long, part int, part_offset long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each row, append ``end_id``, and write a dataset to ``folder``, which must not already contain one.

    Documents are sorted by ``doc_id`` ascending, nulls first. Rows with duplicate ids are all written, in a
    deterministic order based on their text. Null or empty text produces only ``end_id``, and text is never
    truncated. Other columns are ignored, and empty input produces an empty dataset. The row index has one entry
    per ``index_stride`` documents; ORC requires a stride of at least 1000.
    """
    spark = docs.sparkSession
    configure_arrow_batches(spark)
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            encoded = Vocabulary.of(vocab_broadcast).encode(batch["text"])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id)
            offsets = tokens_written + sizes_to_offsets(sizes + 1)
            tokens_written = offsets[-1]
            columns = {
                "part_offset": offsets[:-1],
                "n_tokens": sizes + 1,
                "ids": to_list_array(ids, sizes + 1),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"], **columns}
            )

    # Sort before tokenizing: text is smaller than its token ids and cheaper to sample for range partitioning.
    sorted_docs = (
        select_id_and_text(docs)
        .selectExpr("*", "xxhash64(text) AS variant")
        .repartitionByRange("doc_id", "variant")
        .sortWithinPartitions("doc_id", "variant", "text")
        .selectExpr("doc_id", "spark_partition_id() AS part", "text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.create.index": "true",
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with dropping_shuffles(spark):
        sorted_docs.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
            **orc_options
        ).orc(f"{folder}/tokens")

    # The unpartitioned window is safe here: it only processes one row per shuffle partition.
    sizes = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{folder}/tokens")
        .groupBy("part")
        .agg(expr("sum(n_tokens) AS size"))
    )
    sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    ).write.orc(f"{folder}/parts")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, optionally only for ``doc_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses metadata to skip non-matching data.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    if doc_ids is not None:
        tokens = tokens.where(col("doc_id").isin(list(doc_ids)))
    parts = spark.read.schema(_PARTS_SCHEMA).orc(f"{folder}/parts")
    joined = tokens.join(broadcast_if_small(parts, parts.count()), "part")
    return joined.selectExpr(
        "doc_id", "part_start + part_offset AS start", "n_tokens", "ids"
    )
