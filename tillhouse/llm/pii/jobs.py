"""Training the tagger, and running it over every document. Documents are independent, so nothing is shuffled."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import TEXT_EXPR, configure_arrow_batches
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.pii.patterns import Span
from tillhouse.llm.pii.tagger import Tagger

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def train_tagger(
    docs: DataFrame, examples: int = 400, max_example_bytes: int = 2000
) -> Tagger:
    """Fit the random field by weak supervision (:mod:`tillhouse.llm.pii.examples`).

    The sample is bounded: at most ``examples`` texts of up to ``max_example_bytes``, chosen by hash. If there are
    none, a few built-in sentences serve. With annotated texts at hand, use :meth:`Tagger.fit` instead.
    """
    short = docs.selectExpr(f"{TEXT_EXPR} AS text").where(
        f"octet_length(text) BETWEEN 1 AND {max_example_bytes}"
    )
    # Thinning by hash first keeps what the tasks offer from growing with their number.
    offered = short.where(
        f"xxhash64(text) % {docs.count() // (8 * examples) + 1} = 0"
    ).distinct()
    sample = offered.orderBy(expr("xxhash64(text)")).limit(examples)
    return Tagger.fit(
        list(
            generate_synthetic_examples(
                [row.text for row in sample.collect()], examples
            )
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``spans`` in every row: each ``kind``, ``start`` and exclusive ``end`` in code points.

    They are ordered by start and then kind. The kinds ``email``, ``ip``, ``card`` and ``phone`` come from the patterns
    and may overlap each other; ``name`` and the kinds ending in ``_like`` come from the random field. A null or empty
    text has no spans, and a long one is taken whole. Rows are judged by their text alone, so nulls elsewhere,
    repeats and other columns make no difference, and no rows give no rows.
    """
    configure_arrow_batches(docs.sparkSession)

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.spans(Texts.of(texts)), _SPANS_ARROW_TYPE)

    return docs.withColumn("spans", spans(expr(TEXT_EXPR)))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace what :func:`find_personal_data` finds in ``text`` by markers such as ``[EMAIL]``.

    Overlapping spans become the marker of the first. A null text stays null, and all else stays as it is.
    """
    configure_arrow_batches(docs.sparkSession)

    @arrow_udf("string")
    def changed(texts: pa.Array) -> pa.Array:
        found = zip(texts, tagger.spans(Texts.of(texts)))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in found
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(changed(expr(TEXT_EXPR)), col("text")))


def _mask_spans(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind.removesuffix('_like').upper()}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])
