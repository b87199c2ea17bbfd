"""Report queries that run each corpus operator with production settings on a directory of tables.

The reports contain digests instead of texts and token ids. Where a query can be expressed in SQL,
it is followed by its DuckDB equivalent.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import (
    bpe,
    exact_dedup,
    packing,
    resampling,
    sharding,
    token_counts,
)
from threadpulse.llm.frames import materialize, text_or_empty
from threadpulse.llm.jaccard_join import JaccardJoin
from threadpulse.llm.license_templates import BASE_PHRASES
from threadpulse.llm.licenses import scan_licenses
from threadpulse.llm.neighbours import LearnedIndex
from threadpulse.llm.substring_dedup import remove_duplicate_substrings
from threadpulse.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 2048
N_SHARDS = 24

# A duplicate passage is removed if it reaches either threshold. Common phrases fall below both.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250

_LOWER_CASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which row is retained."""
    marked_docs = exact_dedup.mark_duplicates(_read_texts(spark, sf_dir))
    return marked_docs.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, co-locating duplicates."""
    docs = _read_texts(spark, sf_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "text",
    )
    sharded_docs = sharding.assign_shards(docs, N_SHARDS)
    return sharded_docs.drop("text").withColumn("grown_shard", F.lit(None).cast("int"))


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, and flag whether it is kept."""
    docs = _read_texts(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels")
    selection = resampling.resample_by_quality(docs, labels, columns=["doc_id"])
    return selection.withColumnRenamed("selected", "kept")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count.

    Documents are linked if the Jaccard similarity of their 4-word shingles is at least 0.85.
    """
    join = JaccardJoin(_read_texts(spark, sf_dir), n_words=4, threshold=0.85)
    return join.components_and_link_counts()


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(
        ' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along
    ) AS shingle
    FROM words WINDOW along AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (row_no) GROUP BY row_no, doc_id
), postings AS (
    SELECT row_no, size, shingle FROM shingles JOIN sets USING (row_no)
), links AS MATERIALIZED (
    SELECT a.row_no AS a, b.row_no AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS other FROM sets
    UNION
    SELECT links.b, other FROM reached JOIN links ON links.a = reached.row_no
), partners AS (
    SELECT a AS row_no, count(*) AS n FROM links WHERE a <> b GROUP BY a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, coalesce(n, 0) AS n_links
FROM sets JOIN reached USING (row_no) LEFT JOIN partners USING (row_no)
GROUP BY row_no, doc_id, size, n
"""


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the chunks with token ids and checksums."""
    chunks = packing.pack_documents(
        docs, Vocabulary(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "size_class", "ids"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the position of each document chunk in the 4096-token training sequences."""
    return build_training_chunks(_read_texts(spark, sf_dir)).drop("ids")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 2048-token context."""
    return token_counts.count_tokens(
        _read_texts(spark, sf_dir), Vocabulary(TOKENIZER_FILE)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary(TOKENIZER_FILE)
    encoded_docs = bpe.encode(_read_texts(spark, sf_dir), vocabulary).drop("text")
    return bpe.decode(encoded_docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return LearnedIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base phrase positions, detected licences and highest match score."""

    def join_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    matches = F.col("licenses")
    base_matches = F.filter(matches, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 400 bytes.

    Fifty words of prose are usually shorter than that, so the last two columns use a stricter
    rule: remove duplicates that reach ``PASSAGE_WORDS`` or ``PASSAGE_BYTES``, on character
    boundaries. ``n_passage_bytes`` counts the bytes this removes and ``text`` is the remainder.
    ``kept_sha256`` is the digest of the result under the 400-byte rule, not of ``text``.
    """
    docs = _read_texts(spark, sf_dir)
    docs = remove_duplicate_substrings(
        docs, PASSAGE_BYTES, whole_characters=True, min_words=PASSAGE_WORDS
    )
    remainder_if_changed = F.when(F.size("spans") > 0, F.col("kept"))
    docs = materialize(
        docs.select("doc_id", "text", remainder_if_changed.alias("rest")), "passages"
    )

    # Every 400-byte duplicate also matches the stricter rule, so unchanged documents contain none.
    is_unchanged = F.col("rest").isNull()
    deduped_docs = remove_duplicate_substrings(
        docs.filter(~is_unchanged), min_bytes=400
    )
    deduped_docs = deduped_docs.unionByName(
        docs.filter(is_unchanged), allowMissingColumns=True
    )

    text_bytes = text_or_empty().cast("binary")
    remainder = F.coalesce("kept", text_bytes)
    strict_remainder = F.coalesce("rest", text_bytes)
    n_bytes = F.octet_length(text_bytes).cast("long")
    return deduped_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length(remainder)).alias("n_removed"),
        F.coalesce(F.array_size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(remainder, 256).alias("kept_sha256"),
        (n_bytes - F.octet_length(strict_remainder)).alias("n_passage_bytes"),
        strict_remainder.cast("string").alias("text"),
    )
