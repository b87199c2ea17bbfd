"""Licence text detection by diagonal voting. Documents are processed entirely in the JVM.

Document word k-grams are joined to template k-grams on their hash. A hit at word ``p`` of the text
and word ``t`` of a template votes for the diagonal ``p - t``. An exact match puts all its votes on
one diagonal; each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.llm.frames import row_key, get_unused_column_name, text_or_empty
from threadpulse.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from threadpulse.operators.dictionaries import create_literal_table

NGRAM_SIZE = 3

# Maximum gap between consecutive diagonals in the same span.
MAX_DRIFT = 6

# A fuzzy match requires both a minimum fraction and a minimum number of matched words.
MIN_SCORE = 0.6
MIN_MATCHED_WORDS = 10

# Words are runs of ASCII letters, digits and non-ASCII characters. A single translate call
# lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALIZATION_TABLE = (
    ascii_uppercase + _SEPARATORS,
    ascii_lowercase + " " * len(_SEPARATORS),
)

_SPAN_FIELDS = ("first_word", "last_word", "template", "label", "score")


def _extract_ngrams(
    df: DataFrame, text: Column, k: int, *keep_cols: str | Column
) -> DataFrame:
    """Explode text into k-grams with position (``place``), words (``gram``) and ``hash``.

    Also adds the text's ``n_words``. Every input row produces at least one output row.
    """
    words = F.array_remove(F.split(F.translate(text, *_NORMALIZATION_TABLE), " "), "")
    n_grams = F.greatest(F.col("n_words") - k + 1, F.lit(0))
    shifted = [
        F.slice("words", shift + 1, n_grams).alias(f"word{shift}") for shift in range(k)
    ]
    return (
        df.select(*keep_cols, words.alias("words"))
        .withColumn("n_words", F.size("words"))
        .select("*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "gram"))
        .withColumn("hash", F.xxhash64("gram"))
        .drop("words")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Return each template's k-grams with the template index, word count and label."""
    translation_table = str.maketrans(*_NORMALIZATION_TABLE)
    for template in templates:
        if len(template.text.translate(translation_table).encode().split()) < k:
            raise ValueError(f"the template {template.text!r} has fewer than {k} words")
    rows = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    rows = create_literal_table(spark, rows, "template int, label string, text string")
    return _extract_ngrams(
        rows, F.col("text"), k, "template", "label"
    ).withColumnsRenamed(
        {
            "n_words": "template_words",
            "place": "template_place",
            "gram": "template_gram",
        }
    )


def _count_aligned_words(hits: Column, k: int) -> Column:
    """Count the words covered by hits whose positions increase in both the text and the template."""

    def extend_alignment(acc: Column, hit: Column) -> Column:
        deltas = (hit[name] - acc[name] for name in ("place", "template_place"))
        n_new_words = F.least(*deltas, F.lit(k))
        extended = hit.withField("n_words", acc["n_words"] + n_new_words)
        return F.when(n_new_words > 0, extended).otherwise(acc)

    initial = F.struct(F.lit(-k), F.lit(-k), F.lit(0))
    initial = initial.cast("struct<place: int, template_place: int, n_words: int>")
    return F.aggregate(F.sort_array(hits), initial, extend_alignment)["n_words"]


def _find_candidate_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], k: int, min_score: float
) -> DataFrame:
    """Return candidate spans with their document's ``key`` and ``n_words``, and ``is_verified``."""
    # Safe to broadcast: the templates are an in-memory list that does not grow with the corpus.
    template_grams = F.broadcast(
        _build_template_ngrams(docs.sparkSession, templates, k)
    )
    group_cols = ("key", "n_words", "template", "template_words", "label")
    diagonals = (
        _extract_ngrams(docs, text_or_empty(), k, row_key().alias("key"))
        .join(template_grams, "hash", "left")
        # Keep each document's first row even without a hit, to preserve its word count.
        .filter(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
        .repartition("key")
        .groupBy(
            *group_cols, (F.col("place") - F.col("template_place")).alias("diagonal")
        )
        .agg(
            F.collect_set(
                F.when(
                    F.col("gram") == F.col("template_gram"),
                    F.struct("place", "template_place"),
                )
            ).alias("hits")
        )
        .withColumn("is_whole", F.size("hits") == F.col("template_words") - k + 1)
    )

    # A fully matched diagonal forms its own span, so adjacent exact matches are counted separately.
    by_diagonal = Window.partitionBy("key", "template", "is_whole").orderBy("diagonal")
    is_within_drift = (
        F.col("diagonal") - F.lag("diagonal").over(by_diagonal) <= MAX_DRIFT
    )
    first_word = F.array_min("hits.place")
    last_word = F.array_max("hits.place") + k - 1
    alignment_length = F.greatest("template_words", last_word - first_word + 1)
    is_fuzzy_match = (F.col("score") >= min_score) & (
        F.col("n_matched") >= MIN_MATCHED_WORDS
    )
    return (
        diagonals.withColumn(
            "opens", F.when(is_within_drift & ~F.col("is_whole"), 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(by_diagonal))
        .groupBy(*group_cols, "is_whole", "span")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        .withColumn("n_matched", _count_aligned_words(F.col("hits"), k))
        .withColumn("score", F.col("n_matched") / alignment_length)
        .withColumn("is_verified", F.col("is_whole") | is_fuzzy_match)
        .withColumns(
            {"first_word": first_word.cast("long"), "last_word": last_word.cast("long")}
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    ngram_size: int = NGRAM_SIZE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matched spans in the full text sorted by position.

    Each span has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index, a
    ``label``, and a ``score`` that is 1 for an exact match. Matching ignores ASCII case and
    punctuation. Null or empty text has no words or spans; duplicate rows get the same spans.
    """
    span = F.when(F.col("is_verified"), F.struct(*_SPAN_FIELDS))
    key_col = get_unused_column_name(docs, "key")
    matches = (
        _find_candidate_spans(docs, templates, ngram_size, min_score)
        .groupBy(
            F.col("key").alias(key_col), F.col("n_words").cast("long").alias("n_words")
        )
        .agg(F.sort_array(F.collect_list(span)).alias("licenses"))
    )
    return (
        docs.drop("n_words", "licenses")
        .withColumn(key_col, row_key())
        .join(matches, key_col)
        .drop(key_col)
    )
