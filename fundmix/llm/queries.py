"""Queries that run each corpus operator on a data directory with its standard parameters.

Each query takes ``(spark, data_dir)`` and returns a compact result for every row, with digests in place of long
outputs, so that runs or versions are cheap to compare. A ``..._SQL`` constant is a DuckDB reference implementation
that defines the expected output of its query.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmix.llm import bpe
from fundmix.llm.decontamination import find_contamination
from fundmix.llm.exact_dedup import DigestIndex
from fundmix.llm.languages import identify_languages, train_language_model
from fundmix.llm.main_text import extract_main_text, train_block_labeller
from fundmix.llm.minhash import MinHashConfig
from fundmix.llm.near_dedup import find_near_duplicates
from fundmix.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from fundmix.llm.secret_scan import BASE_RULES, find_secrets
from fundmix.llm.tables import read_table, read_texts
from fundmix.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from fundmix.llm.url_filter import SiteRule, classify_urls
from fundmix.storage.scratch import new_scratch_path

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's count per base kind, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256)
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of passwords, keys and tokens in each document."""
    return _build_span_report(
        find_secrets(read_texts(spark, data_dir)),
        "secrets",
        [rule.kind for rule in BASE_RULES],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a block labeller trained on a sample of the pages."""
    labeller = train_block_labeller(read_table(spark, data_dir, "pages"))
    return extract_main_text(read_texts(spark, data_dir, "pages"), labeller).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of addresses, card numbers, phone numbers and account identifiers in each document."""
    findings = find_personal_data(read_texts(spark, data_dir))
    return _build_span_report(
        findings, "personal_data", [recogniser.kind for recogniser in BASE_RECOGNISERS]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and why, using ``SITE_RULES`` and falling back to the URL's terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    reasons = "vocabulary_verdict", F.array_join(
        F.concat("strict_terms", "soft_terms"), ","
    ).alias("terms")
    return classified.select("page_id", "host", "path", "rule", "verdict", *reasons)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was ``held_out`` from training."""
    scored = score_toxicity(
        read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (word bigram Jaccard similarity >= 0.8) and whether it is kept."""
    groups = find_near_duplicates(
        read_texts(spark, data_dir), MinHashConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))]) AS pair
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (pair) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and digests of the ids (as little-endian 32-bit integers) and the decoded text.

    The vocabulary is loaded from ``TOKENIZER_FILE`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary = bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    lexicon = bpe.build_lexicon(
        documents, vocabulary, new_scratch_path(documents.sparkSession, "lexicon")
    )
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded = bpe.encode_and_decode(documents, lexicon).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
    return encoded.withColumns(digests).drop("packed_ids", "decoded")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_texts(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language mixture. One of four folds is ``held_out`` from training."""
    documents = read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    proportions = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["proportion"]),
    )
    mixture = F.array_join(proportions, ",").alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the documents to a new digest index and return, for each, the id kept from its group of exact duplicates."""
    with DigestIndex(spark, new_scratch_path(spark, "digests")) as index:
        decisions = index.add(read_texts(spark, data_dir), "documents")
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM hashed WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    item_columns = n_items.alias("n_items"), digest.alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS MATERIALIZED (
    SELECT row, is_item, id, size, place,
        list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row, is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM worded)
), windows AS (
    SELECT DISTINCT id::varchar AS item, ahead AS run FROM places WHERE is_item AND len(ahead) = least(size, 10)
), runs AS (
    SELECT row, place, unnest([ahead[:width] FOR width IN widths]) AS run
    FROM places, (SELECT list(DISTINCT len(run)) AS widths FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row, item, unnest(range(place, place + len(run))) AS word FROM runs JOIN windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row) WHERE NOT is_item GROUP BY row, id
"""
