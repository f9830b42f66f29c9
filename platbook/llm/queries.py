"""Queries that apply each text operator to the full ``documents`` or ``pages`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.llm import warc
from platbook.llm.bpe import decode_tokens, encode_documents
from platbook.llm.jaccard_join import jaccard_components
from platbook.llm.packing import pack_separating_near_duplicates
from platbook.llm.passages import remove_passages
from platbook.llm.quality import evaluate_quality
from platbook.llm.repeats import MIN_REPEAT_WORDS, remove_repeats
from platbook.llm.spans import count_covered_bytes
from platbook.llm.tables import fit_labelled_bands, fit_labelled_chain, read_table
from platbook.llm.toxicity import score_toxicity
from platbook.llm.vocabulary import Vocabulary
from platbook.storage.scratch import scratch_folder


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its connected component's minimum id, at 75% Jaccard similarity of 5-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its word, symbol and repeat counts and its compression ratio."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_labelled_bands(docs, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for junk and then toxicity, using a classifier chain trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_labelled_chain(docs, data_dir))
    return scores.select("doc_id", "is_toxic", "p_toxic", "p_junk")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, with no repeated source and no exact or near duplicates in a sequence."""
    return pack_separating_near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and return digests of both results."""
    vocabulary = Vocabulary.load()
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_tokens("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def fuzzy_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words with a near duplicate in an earlier document, and report removal metrics."""
    return remove_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_shared",
        count_covered_bytes(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "source_ids",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def exact_repeat_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and report removal metrics and a digest of the rest.

    The last two columns measure repeated passages of at least 50 words, whether or not they were removed.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        count_covered_bytes(F.col("passages")).alias("n_passage_bytes"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and list the pages read back."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_pages(warc.read_archives(spark, archive_dir))
