"""Read the text tables in a data directory and fit models on their labels."""

from pyspark.sql import DataFrame, SparkSession

from platbook.llm.quality import CompressionBands, fit_bands
from platbook.llm.toxicity import ClassifierChain, fit_chain

JUNK, TOXIC = "junk", "toxic"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def fit_labelled_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labels in ``data_dir``, predicting junk first and then toxicity."""
    labels = read_table(docs.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", f"1 - quality AS {JUNK}", TOXIC
    )
    return fit_chain(docs, labels, (JUNK, TOXIC))


def fit_labelled_bands(docs: DataFrame, data_dir: str) -> CompressionBands:
    """Fit compression bands to ``docs``, calibrated to retain the documents labelled as clean in ``data_dir``."""
    labelled_docs, labels = (
        read_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    return fit_bands(
        docs, labelled_docs, clean_ids=labels.filter("quality = 1").select("doc_id")
    )
