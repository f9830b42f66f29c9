"""License detection using only built-in functions: TF-IDF cosine similarity to templates, then directory inheritance.

A notice can appear anywhere in a file, so the full text is searched. Each line, paragraph and run of paragraphs that
contains a keyword becomes a sparse TF-IDF vector, as does the full text of a license file. To find notices embedded
in other text, a template-length window is also vectorized wherever a template's first two words occur. The vectors
are joined to the templates on term. IDF is computed over the licenses rather than the corpus, so a file's result does
not depend on which other files are scanned with it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platbook.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from platbook.operators.frames import create_literal_df
from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

MIN_COSINE = 0.8
MAX_TEMPLATE_CHARACTERS = 10_000_000
LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.][^/]*)?$"

# Most notices include names and years, so out-of-vocabulary terms get the minimum IDF, like terms in every template.
_UNKNOWN_IDF = 1.0
_MAX_RUN_LENGTH = 4
_WORD_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\d]*+"
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file from its ``doc_id``, ``/``-separated ``path`` and ``text``.

    Returns each row's ``doc_id``, ``path`` and ``license``, the ``cosine`` similarity of the match, the
    ``license_path`` of the declaring file, and the ``origin``: ``notice`` or ``license_file`` if the file declares
    its own license, or ``inherited`` from the nearest ancestor directory with a recognized license file. The last
    four columns are null if no license is found.

    If a file has several notices, or a directory several license files, a grant takes precedence over "all rights
    reserved". Ties are broken by the longer match, then by the name that sorts last. A null or empty text can only
    inherit a license, and a null path takes no part in inheritance. Null ids and duplicate rows are scanned normally.

    ``templates`` contains (license id, text) pairs. Each text must contain one of the keywords in ``cues``.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("the templates are too large to be sent to every executor")
    if invalid_templates := [
        text for _, text in templates if not any(keyword in text for keyword in cues)
    ]:
        raise ValueError(f"no cue leads to the template {invalid_templates[0]!r}")

    files = files.select("doc_id", "path", "text").withColumns(
        {
            "is_license_file": F.coalesce(
                F.col("path").rlike(LICENSE_FILE), F.lit(False)
            ),
            "directory": F.regexp_replace("path", "[^/]*$", ""),
            "file": F.struct("doc_id", F.xxhash64("path", "text").alias("variant")),
        }
    )
    matches = materialize(
        _find_best_matches(
            _extract_candidate_passages(files, templates, cues), templates, min_cosine
        )
    )
    file_matches = materialize(
        files.drop("text").join(matches, "file", "left").drop("file")
    )

    direct_match = F.when(
        F.col("match").isNotNull(),
        F.struct("match", F.col("path").alias("license_path")),
    )
    resolved = splittable_join(
        file_matches, _nearest_license_files(file_matches), ["directory"], "left"
    )
    origin_expr = """CASE WHEN match IS NOT NULL THEN if(is_license_file, 'license_file', 'notice')
        WHEN nearest IS NOT NULL THEN 'inherited' END AS origin"""
    return resolved.withColumn("found", F.coalesce(direct_match, "nearest")).selectExpr(
        "doc_id",
        "path",
        "found.match.license",
        "found.match.cosine",
        "found.license_path",
        origin_expr,
    )


def _extract_candidate_passages(
    files: DataFrame, templates: Sequence[tuple[str, str]], cues: Sequence[str]
) -> DataFrame:
    """Return one row per ``file`` and distinct ``passage`` that could be a license notice."""

    def contains_keyword(text: Column) -> Column:
        condition = F.lit(False)
        for variant in dict.fromkeys([*cues, *(keyword.upper() for keyword in cues)]):
            condition |= text.contains(variant)
        return condition

    def build_paragraph_runs(size: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("paragraphs") - size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice("paragraphs", start, size), "\n")
        )

    lines = F.filter(F.split("text", "\n"), contains_keyword)
    full_text = F.when(F.col("is_license_file"), F.array("text")).otherwise(F.array())
    candidates = F.concat(
        lines,
        full_text,
        _extract_template_windows(templates),
        *(build_paragraph_runs(size) for size in range(1, _MAX_RUN_LENGTH + 1)),
    )
    return (
        files.filter(contains_keyword(F.col("text")))
        .withColumn(
            "paragraphs",
            F.filter(F.split("text", _BLANK_LINE_PATTERN), contains_keyword),
        )
        .select("file", F.explode(F.array_distinct(candidates)).alias("passage"))
    )


def _extract_template_windows(templates: Sequence[tuple[str, str]]) -> Column:
    """Extract the word windows of ``text`` that have the same first two words and word count as a template."""
    lengths_by_prefix: dict[str, set[int]] = {}
    for _, template_text in templates:
        if words := re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", template_text.lower()):
            prefix = re.sub(
                "licen[cs]e",
                "licen[cs]e",
                _WORD_SEPARATOR_PATTERN.join(map(re.escape, words[:2])),
            )
            lengths_by_prefix.setdefault(prefix, set()).add(len(words))

    def extract_windows(prefix: str, lengths: list[int]) -> Column:
        def slice_to_lengths(words: Column) -> Column:
            return F.transform(
                F.lit(lengths),
                lambda length: F.array_join(F.slice(words, 1, length), " "),
            )

        pattern = rf"(?iu)(?<!\p{{L}})(?={prefix})(?=((?:(?:{_WORD_PATTERN}){_WORD_SEPARATOR_PATTERN}){{1,{lengths[-1]}}}+))"
        longest_windows = F.regexp_extract_all("text", F.lit(pattern), 1)
        words = F.transform(
            longest_windows,
            lambda window: F.regexp_extract_all(window, F.lit(_WORD_PATTERN), 0),
        )
        return F.flatten(F.transform(words, slice_to_lengths))

    return F.concat(
        F.array(),
        *(
            extract_windows(prefix, sorted(lengths))
            for prefix, lengths in lengths_by_prefix.items()
        ),
    )


def _find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each ``file``. Passages are deduplicated across files before scoring."""
    passages = materialize(passages.withColumn("id", F.unhex(F.md5("passage"))))
    inverted_index = _build_inverted_index(passages.sparkSession, templates)
    terms = _term_frequencies(passages.select("id", "passage").distinct(), "passage")
    vectors = terms.join(F.broadcast(inverted_index), "term", "left").select(
        "id",
        "postings",
        (F.col("tf") * F.coalesce("idf", F.lit(_UNKNOWN_IDF))).alias("own_weight"),
    )
    # Cosine similarity is at most the in-vocabulary norm divided by the full norm. This bound prunes most prose.
    passage_window = Window.partitionBy("id")
    squared_weight = F.col("own_weight") ** 2
    norm_columns = {
        "own_norm": F.sqrt(F.sum(squared_weight).over(passage_window)),
        "known_norm": F.sqrt(
            F.sum(F.when(F.col("postings").isNotNull(), squared_weight)).over(
                passage_window
            )
        ),
    }
    similarities = (
        vectors.withColumns(norm_columns)
        .filter(F.col("known_norm") >= (min_cosine - 1e-6) * F.col("own_norm"))
        .select("id", "own_weight", "own_norm", F.inline("postings"))
        .groupBy("id", "template", "license", "norm")
        .agg(
            F.round(F.sum(F.expr("own_weight * weight / (own_norm * norm)")), 6).alias(
                "cosine"
            )
        )
        .filter(F.col("cosine") >= min_cosine)
    )
    best_templates = similarities.groupBy("id").agg(
        F.max(F.struct("cosine", "license", "norm")).alias("best")
    )
    match = F.struct(
        (F.col("best.license") != ALL_RIGHTS_RESERVED).alias("grants"),
        F.round(F.col("best.cosine") ** 4 * F.col("best.norm"), 6).alias("evidence"),
        "best.license",
        "best.cosine",
    )
    return (
        splittable_join(passages.drop("passage"), best_templates, ["id"])
        .groupBy("file")
        .agg(F.max(match).alias("match"))
    )


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template ``term`` with its ``idf`` and ``postings``, the list of its weights per template."""
    n_licenses = len({license_id for license_id, _ in templates})
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, rows, "template int, license string, wording string"
    ).coalesce(1)
    document_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weighted_terms = (
        _term_frequencies(templates_df, "wording")
        .withColumn("idf", 1 + F.log((1 + n_licenses) / (1 + document_frequency)))
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn(
            "norm",
            F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template"))),
        )
    )
    postings = F.collect_list(F.struct("template", "license", "weight", "norm")).alias(
        "postings"
    )
    return weighted_terms.groupBy("term", "idf").agg(postings)


def _term_frequencies(df: DataFrame, text_column: str) -> DataFrame:
    """Compute the log-scaled ``tf`` of each ``term``, grouped by the other columns. ``3.0`` is normalized to ``3``."""
    normalized = F.replace(F.lower(text_column), F.lit("licence"), F.lit("license"))
    terms = F.regexp_extract_all(
        normalized, F.lit(r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"), 1
    )
    exploded = df.withColumn("term", F.explode(terms)).drop(text_column)
    return exploded.groupBy(*exploded.columns).agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _nearest_license_files(file_matches: DataFrame) -> DataFrame:
    """Find the ``nearest`` recognized license file in each ``directory`` or its ancestors."""
    directory_licenses = (
        file_matches.filter("is_license_file AND match IS NOT NULL")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.max(F.struct("match", F.col("path").alias("license_path"))).alias(
                "declared"
            )
        )
    )
    ancestors = (
        file_matches.select("directory")
        .distinct()
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))),
        )
        .withColumn(
            "ancestor",
            F.expr("if(depth = 0, '', substring_index(directory, '/', depth) || '/')"),
        )
    )
    candidates = splittable_join(ancestors, directory_licenses, ["ancestor"])
    return candidates.groupBy("directory").agg(
        F.max_by("declared", "depth").alias("nearest")
    )
