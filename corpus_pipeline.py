"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the
input schema, including extra columns. See the function each stage calls for how it handles null, empty, long and
duplicate rows. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platbook.llm import corpus
from platbook.llm.packing import pack_texts
from platbook.llm.stages import stored_step
from platbook.llm.tables import (
    TOXIC,
    fit_labelled_bands,
    fit_labelled_chain,
    read_table,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents in ``sf_dir`` and drop the ``docs`` it classifies as toxic."""
    return corpus.drop_toxic(
        docs, fit_labelled_chain(read_table(spark, sf_dir, "documents"), sf_dir), TOXIC
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or incompressible documents, using thresholds fitted to ``docs``."""
    return corpus.drop_low_quality(docs, fit_labelled_bands(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return corpus.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every span of 50 words or 400 bytes that still occurs more than once, and drop documents left empty."""
    return corpus.remove_repeated_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, each with no duplicate source or text. Return one row per document chunk."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@stored_step
def _apply_stage(
    docs: DataFrame,
    stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    sf_dir: str,
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)
