"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.operators.frames import create_literal_df
from tests.support import collect_sorted_rows

type Row = tuple[int | None, str | None]

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
_WORDS = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 3))
    for seed in range(1_500)
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """key spans count n_tokens cluster_id component_id digest leader group seed position found kept removed
    n_bytes ids p signals sketch match directory file payload keeper""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, averaging about twelve per line."""
    rng = random.Random(seed)
    return "".join(
        word + rng.choice(" " * 11 + "\n") for word in rng.choices(_WORDS, k=num_words)
    ).rstrip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [rng.choice(_WORDS)], [words[index], rng.choice(_WORDS)]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build edge cases: null and duplicate ids, duplicate rows, and null, empty, blank, tiny, repetitive or long texts."""
    duplicate_text = generate_text(901, 120)
    long_text = generate_text(902, 60_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "É é a\x00b 😀 \x1c"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(903, 90)),
        (None, duplicate_text),
        (None, generate_text(904, 100)),
        (None, None),
        (-9008, "la " * 700),
        (9009, "x" * 3_000),
        (9010, long_text),
        (9011, long_text + " end"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that collide with the operators' own."""
    df = create_literal_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def load_supplied_rows(spark: SparkSession, data_dir: str) -> list[Row]:
    return collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
