"""Document-to-document pipeline steps that wrap the text operators and preserve all columns, regardless of name."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.jaccard_join import SimilarityConfig, jaccard_components
from platbook.llm.quality import CompressionBands, quality_signals
from platbook.llm.repeats import MIN_REPEAT_BYTES, MIN_REPEAT_WORDS, repeated_spans
from platbook.llm.spans import remove_spans
from platbook.llm.stages import text_key, join_results
from platbook.llm.toxicity import THRESHOLD, ClassifierChain
from platbook.storage.scratch import materialize


def drop_toxic(
    docs: DataFrame,
    classifier: ClassifierChain,
    category: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows whose probability of ``category`` is below the threshold. Each row is scored on its text alone."""
    return docs.filter(classifier.probabilities("text")[category] < threshold)


def drop_low_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Keep rows that pass the quality rules. Only each row's text is evaluated, so null and empty texts are dropped."""
    return docs.filter(quality_signals("text", bands)["kept"])


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates, ordering null ids last.

    Rows with the same id and text are deduplicated to one. Texts without words match nothing, so they are kept.
    """
    representatives = materialize(
        jaccard_components(docs, similarity)
        .filter("key = keeper")
        .groupBy("key")
        .count()
    )
    joined, row_count = join_results(docs, representatives, "count")
    deduped = joined.filter(row_count == 1)
    if not representatives.filter("count > 1").isEmpty():
        key_col = f"key_{uuid4().hex}"
        deduped = deduped.union(
            joined.filter(row_count > 1)
            .withColumn(key_col, text_key())
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return deduped.select(docs["*"])


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    min_words: int | None = MIN_REPEAT_WORDS,
) -> DataFrame:
    """Remove long repeated spans from each text at character boundaries, and update ``n_chars`` if present.

    A span qualifies at ``min_bytes`` bytes or ``min_words`` words. If ``min_words`` is None, only bytes count.

    Rows left with only whitespace are dropped. Rows without repeated spans, including those with null or empty
    text, are unchanged.
    """
    joined, spans = join_results(
        docs, repeated_spans(docs, min_bytes, min_words=min_words), "spans"
    )
    remaining_text = remove_spans("text", spans, whole_characters=True)["kept"].cast(
        "string"
    )
    cleaned = joined.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(remaining_text)
    )
    cleaned = cleaned.filter(spans.isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(spans.isNull(), F.col("n_chars")).otherwise(n_chars)
        )
    return cleaned.drop(spans)
