"""Threshold-scaled sketches of texts (FracMinHash; Irber and others, 2022), in built-in functions only.

A sketch holds every shingle hash that lies in the lowest ``1 / scale`` of the hash space. It grows with its text,
unlike a MinHash signature, and a shingle is kept in all texts or in none. So the share of one sketch that lies in
another estimates how much of the one text the other contains, however unequal they are, and the sketch of several
texts is the union of theirs.

A text of only a few times ``scale`` words may have an empty sketch, which says nothing about it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.stages import text_key
from platbook.operators.skew import splittable_join

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The ascending, distinct hashes that are kept of a whole text's word shingles.

    Case counts, and the kind and amount of white space do not. A text of fewer words than a shingle has all of
    them as its one shingle. A null text or one without words has an empty sketch.
    """

    def kept_hashes(words: Column) -> Column:
        def shingle_hash(first: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, first + place) for place in range(shingle_words))
            )

        firsts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0,
            downsample_sketch(F.transform(firsts, shingle_hash), scale),
        )

    # Passing the words through a lambda has them split once, not once per shingle.
    hashes = F.transform(
        F.array(F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")), kept_hashes
    )[0]
    return F.coalesce(
        F.sort_array(F.array_distinct(hashes)), F.array().cast("array<bigint>")
    )


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Thin a sketch to what a larger ``scale`` would have kept, so that sketches of different scales compare."""
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    highest = F.lit(-(2**63) + 2**64 // scale - 1)
    return F.filter(hashes, lambda value: value <= highest)


def merge(first: Column | str, second: Column | str) -> Column:
    """The sketch of the shingles of two texts together."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of one text's shingles that another holds. An empty sketch lies only in an empty one."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)),
        (F.size(whole) == 0).cast("double"),
    )


def containment_with_fallback(
    part: Column | str, whole: Column | str, equal_texts: Column
) -> Column:
    """The :func:`containment`, except that two empty sketches, which say nothing, are alike only for equal texts."""
    return F.when(F.size(part) > 0, containment(part, whole)).otherwise(
        equal_texts.cast("double")
    )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts; 1 if both sketches are empty."""
    shared = F.size(F.array_intersect(first, second))
    either = F.size(F.array_union(first, second))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Each row's ``doc_id`` and :func:`sketch`. Rows with null ids and repeated rows are sketched like any."""
    return docs.select("doc_id", sketch("text", scale, shingle_words).alias("sketch"))


def merge_sketches_by(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the ``sketch`` column by some keys, into one row per ``hash``, as a group's sketch has no bound."""
    return sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()


def compute_corpus_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """For each distinct document, its ``n_hashes`` and the share ``containment`` of them that ``corpus`` holds.

    The share is null for an empty sketch. Both frames have a ``doc_id`` and a ``text``, and may be of any size.
    """
    known = merge_sketches_by(sketch_documents(corpus, scale)).withColumn(
        "known", F.lit(True)
    )
    hashes = docs.select(
        text_key().alias("key"), F.explode_outer(sketch("text", scale)).alias("hash")
    ).distinct()
    counts = splittable_join(hashes, known, ["hash"], "left").groupBy("key")
    shares = counts.agg(
        F.count("hash").alias("n_hashes"), F.count("known").alias("n_known")
    )
    return shares.selectExpr(
        "key.doc_id", "n_hashes", "try_divide(n_known, n_hashes) AS containment"
    )
