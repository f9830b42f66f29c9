"""Quality filtering based on compression ratio bands.

Prose has a predictable compression ratio for its length. Text that compresses much better is repetitive; text that
compresses much worse is keys, encoded files or noise. Each text is checked against the band for its length, and so is
each of its fixed-size chunks, which catches junk that would average out over the whole text.

Symbol spam and menu lists compress only slightly better than prose, by less than the variation between corpora.
The lower limits that separate them from prose are therefore fitted per corpus.
"""

from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import is_run_start, is_singleton
from platbook.llm.batches import as_bytes, map_batches, map_column
from platbook.llm.words import TokenizedTexts

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_TEXTS_PER_LENGTH = 20
FLOOR_STDDEVS = 3.0

_LENGTH_BUCKETS_PER_DOUBLING = 2
_STDDEVS_PER_IQR = 1.349
_SYMBOLS = b"#*$%&|<>"
_SIGNALS_TYPE = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, reason: string, compression_ratio: double, odd_chunk_share: double>"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratios (compressed size / raw size) for prose.

    Each entry of ``limits`` is a length in bytes with its minimum and maximum ratio. Limits are interpolated over
    log length and held constant outside the listed range. The defaults suit alphabetic scripts. A text also fails
    if more than ``max_odd_share`` of its bytes are in outlier chunks, meaning chunks outside their own band.

    Each entry of ``floors`` is a length with a stricter minimum ratio for whole texts; see :func:`fit_bands`. Floors
    are constant below the first length, and decrease in proportion to the lower ``limits`` above the last.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (32, 0.60, 1.40),
        (128, 0.52, 1.10),
        (512, 0.40, 0.88),
        (2_048, 0.32, 0.72),
        (8_192, 0.26, 0.66),
        (32_768, 0.22, 0.62),
        (1_048_576, 0.16, 0.60),
    )
    chunk_bytes: int = 2_048
    max_odd_share: float = 0.3
    level: int = 3
    floors: tuple[tuple[int, float], ...] = ()

    def judge(self, texts: list[bytes]) -> list[tuple[str | None, float | None, float]]:
        """Return each text's rejection reason (if any), compression ratio and fraction of bytes in outlier chunks."""
        compress = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        ).compress

        def measure(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            lengths = np.array([len(part) for part in parts], float).clip(min=1)
            ratios = np.array([len(compress(part)) for part in parts]) / lengths
            return lengths, ratios, self._side(lengths, ratios)

        lengths, ratios, sides = measure(texts)
        # Skip single-chunk texts (already measured) and tails below the first length in limits (too short to assess).
        chunks = [
            (text_index, text[start : start + self.chunk_bytes])
            for text_index, text in enumerate(texts)
            if len(text) > self.chunk_bytes
            for start in range(0, len(text) - self.limits[0][0] + 1, self.chunk_bytes)
        ]
        chunk_lengths, _, chunk_sides = measure([chunk for _, chunk in chunks])
        text_indices = np.array([text_index for text_index, _ in chunks], int)
        outlier_fractions = (
            np.bincount(text_indices, chunk_lengths * (chunk_sides != 0), len(texts))
            / lengths
        )
        failures = [
            (sides < 0) | (ratios < self.floor(lengths)),
            sides > 0,
            outlier_fractions > self.max_odd_share,
        ]
        reasons = np.select(
            failures, ["repetitive", "incompressible", "odd_chunks"], ""
        )
        return [
            (reason or None, ratio, outlier_fraction) if text else (None, None, 0.0)
            for text, reason, ratio, outlier_fraction in zip(
                texts, reasons.tolist(), ratios.tolist(), outlier_fractions.tolist()
            )
        ]

    def _side(self, lengths: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Return -1 for ratios below the band, 0 within it and 1 above it."""
        knots, min_ratios, max_ratios = np.array(self.limits).T
        low, high = (
            np.interp(np.log(lengths), np.log(knots), limit)
            for limit in (min_ratios, max_ratios)
        )
        return (ratios > high).astype(int) - (ratios < low)

    def floor(self, lengths: np.ndarray) -> np.ndarray:
        """Return the fitted minimum ratio for each length, or 0 if ``floors`` is empty."""
        if not self.floors:
            return np.zeros(len(lengths))
        (knots, min_ratios, _), (floor_knots, floors) = (
            np.array(self.limits).T,
            np.array(self.floors).T,
        )
        low, fitted_low = (
            np.interp(np.log(sizes), np.log(knots), min_ratios)
            for sizes in (lengths, floor_knots)
        )
        scaled = low * np.interp(
            np.log(lengths), np.log(floor_knots), floors / fitted_low
        )
        return np.where(lengths < floor_knots[0], floors[0], scaled)


def fit_bands(
    docs: DataFrame,
    clean_docs: DataFrame | None = None,
    bands: CompressionBands = CompressionBands(),
    clean_ids: DataFrame | None = None,
) -> CompressionBands:
    """Return ``bands`` with floors fitted to the texts that pass them and the base rules, most of which must be prose.

    Each length bucket's floor is three standard deviations below its median ratio. To be robust to junk, the standard
    deviation is estimated from the IQR of the residuals from the median curve, over that bucket and its two
    neighbours. Texts are deduplicated by their minimum word trigram hash so that copies do not bias the fit. Buckets
    with fewer than 20 texts get no floor of their own, so a very small corpus gets no floors.

    Three standard deviations should reject one clean text in 740. If the false positive rate on ``clean_docs`` is
    higher, all floors are scaled down until it is not. ``clean_ids`` restricts ``clean_docs`` to the listed ``doc_id``
    values. That filter is applied after measurement to avoid shuffling text.
    """
    # A histogram of rounded lengths and ratios has bounded size and does not depend on the partitioning.
    histogram = (
        _measure_compression(docs, bands)
        .groupBy(
            F.round(F.log2("length") * _LENGTH_BUCKETS_PER_DOUBLING).alias("class"),
            "family",
        )
        .agg(F.min(F.struct("length", "ratio")).alias("one"))
        .groupBy("class", F.round(F.log2("one.length"), 1), F.round("one.ratio", 3))
        .count()
    )
    fitted = replace(
        bands,
        floors=_fit_floors(
            *np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
        ),
    )
    if clean_docs is None or not fitted.floors:
        return fitted
    margin = F.expr("least(floor(1000 * try_divide(ratio, floor)), 1000) / 1000")
    if clean_ids is None:
        clean_metrics = _measure_compression(clean_docs, fitted)
    else:
        clean_metrics = _measure_compression(clean_docs, fitted, "doc_id").join(
            clean_ids, "doc_id", "left_semi"
        )
    if not (margin_counts := clean_metrics.groupBy(margin).count().collect()):
        return fitted
    margins, counts = np.array(margin_counts, float).T
    scale = float(
        np.quantile(
            margins,
            NormalDist().cdf(-FLOOR_STDDEVS),
            weights=counts,
            method="inverted_cdf",
        )
    )
    return replace(
        fitted, floors=tuple((length, scale * floor) for length, floor in fitted.floors)
    )


def _measure_compression(
    docs: DataFrame, bands: CompressionBands, *passthrough_cols: str
) -> DataFrame:
    """Return ``length``, ``ratio``, ``family`` and ``floor`` for each text that passes all rules, ignoring floors."""
    check_bands = replace(bands, floors=()).judge

    def measure_batch(batch: pa.RecordBatch) -> tuple:
        texts = as_bytes(batch["text"])
        words = TokenizedTexts(texts)
        base_reasons = map(
            _base_rejection_reason,
            words.counts.tolist(),
            map(_count_repeated_words, words.grams_by_text(REPEAT_WINDOW)),
        )
        results = zip(texts, base_reasons, check_bands(texts), words.grams_by_text(3))
        rows = [
            (index, len(text), ratio, int(trigrams.view(np.int64).min()))
            for index, (
                text,
                base_reason,
                (band_reason, ratio, _),
                trigrams,
            ) in enumerate(results)
            if not (base_reason or band_reason)
        ]
        indices, lengths, ratios, min_hashes = (
            [row[column] for row in rows] for column in range(4)
        )
        passthrough_arrays = (
            batch[name].take(np.array(indices, int)) for name in passthrough_cols
        )
        return (
            lengths,
            ratios,
            min_hashes,
            bands.floor(np.array(lengths, float)),
            *passthrough_arrays,
        )

    schema = "length long, ratio double, family long, floor double"
    schema += "".join(
        f", {name} {docs.schema[name].dataType.simpleString()}"
        for name in passthrough_cols
    )
    return map_batches(docs.select("text", *passthrough_cols), measure_batch, schema)


def _fit_floors(
    buckets: np.ndarray, log_lengths: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> tuple:
    def quantile(values: np.ndarray, mask: np.ndarray, q: float) -> float:
        return float(
            np.quantile(values[mask], q, weights=counts[mask], method="inverted_cdf")
        )

    valid_buckets = [
        bucket
        for bucket in np.unique(buckets)
        if counts[buckets == bucket].sum() >= MIN_TEXTS_PER_LENGTH
    ]
    if not valid_buckets:
        return ()
    knots, medians = (
        [quantile(values, buckets == bucket, 0.5) for bucket in valid_buckets]
        for values in (log_lengths, ratios)
    )
    residuals = ratios - np.interp(log_lengths, knots, medians)
    floors = []
    for bucket, knot, median in zip(valid_buckets, knots, medians):
        lower, upper = (
            quantile(residuals, abs(buckets - bucket) <= 1, q) for q in (0.25, 0.75)
        )
        floors.append(
            (
                round(2**knot),
                median - FLOOR_STDDEVS * (upper - lower) / _STDDEVS_PER_IQR,
            )
        )
    return tuple(floors)


def quality_signals(
    text: Column | str, bands: CompressionBands = CompressionBands()
) -> Column:
    """Return a struct of a text's quality metrics and filter result, computed per row without a shuffle.

    - ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the count of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in an 8-gram that occurs more than once in the text, including its first occurrence.
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated.
    - ``kept``: passes the base rules and the ``bands``. Otherwise ``reason`` is ``too_short``, ``repeated_words``,
      ``repetitive``, ``incompressible`` or ``odd_chunks``.
    - ``compression_ratio`` and ``odd_chunk_share``: the metrics checked against the bands.

    A null or empty text has zero counts and a null ratio, and is rejected as too short. Long texts are not truncated.
    """

    def compute_batch_signals(column: pa.Array) -> list[tuple]:
        texts = as_bytes(column)
        words = TokenizedTexts(texts)
        word_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        word_bytes = (
            word_bytes[words.firsts + words.counts] - word_bytes[words.firsts]
        ).tolist()
        char_counts = pc.utf8_length(column).fill_null(0).to_pylist()
        repeat_counts = map(_count_repeated_words, words.grams_by_text(REPEAT_WINDOW))
        return list(
            map(
                _compute_signals,
                texts,
                char_counts,
                word_bytes,
                words.counts.tolist(),
                repeat_counts,
                bands.judge(texts),
            )
        )

    return map_column(compute_batch_signals, text, _SIGNALS_TYPE)


def evaluate_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return ``doc_id`` and :func:`quality_signals` for every row, including duplicates and rows with null ids."""
    return docs.select(
        "doc_id", quality_signals("text", bands).alias("signals")
    ).select("doc_id", "signals.*")


def _compute_signals(
    text: bytes,
    n_chars: int,
    word_bytes: int,
    n_words: int,
    n_repeated: int,
    band_result: tuple,
) -> tuple:
    lines = [line for line in text.split(b"\n") if line.strip()]
    base_reason = _base_rejection_reason(n_words, n_repeated)
    band_reason, ratio, outlier_fraction = band_result
    reason = base_reason or band_reason
    word_chars = n_chars - (len(text) - word_bytes)
    counts = (
        n_words,
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated,
        base_reason is not None,
        reason is None,
        reason,
        ratio,
        outlier_fraction,
    )


def _base_rejection_reason(n_words: int, n_repeated: int) -> str | None:
    too_repetitive = 100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    return (
        "too_short"
        if n_words < MIN_WORDS
        else "repeated_words" if too_repetitive else None
    )


def _count_repeated_words(windows: np.ndarray) -> int:
    if is_run_start(np.sort(windows)).all():
        return 0
    order = np.argsort(windows)
    starts = np.sort(order[~is_singleton(windows[order])])
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
