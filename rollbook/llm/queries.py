"""Queries that run each operator over its full input table with production settings.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). The results are reports, with digests in place of the operators' output texts and ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.alignment import LINK_SCORE_COLUMNS, Aligner
from rollbook.llm.archive import archive_pages, export_archive, build_page_index
from rollbook.llm.classifier import GRADE_COLUMNS, grade_documents, train_classifier
from rollbook.llm.columns import normalize_whitespace
from rollbook.llm.jaccard import near_duplicate_classes
from rollbook.llm.mixing import MIX_COLUMNS, assign_cyclic_weights, plan_mix
from rollbook.llm.packing import SEQUENCE_LENGTH, tokenize_and_split, pack
from rollbook.llm.quality_rules import flag_outliers, add_text_statistics
from rollbook.llm.substrings import remove_duplicate_substrings
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.top_k import quantize, top_inner_products
from rollbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from rollbook.llm.warc import read_warc
from rollbook.sources.scratch import ScratchFolder, materialize

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Explicit site rules, as (verdict, host, path prefix).
SITES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
# Blocked when no site rule matches: gambling, drug or pornography hostnames, bare IP
# addresses, and form or download pages.
BLOCKED_URL_PATTERNS = [
    *[
        f"*{keyword}**"
        for keyword in ("casino", "poker", "betting", "viagra", "porn", "xxx")
    ],
    *[f"*[.-]{keyword}[.-]**" for keyword in ("bet", "bets", "pills", "loans")],
    "[0-9]*.[0-9]*.[0-9]*.[0-9]**",
    *[f"**/{page}" for page in ("login", "signup", "cart", "checkout")],
    *[f"*/**.{suffix}" for suffix in ("exe", "zip", "iso", "apk")],
]

JUNK, TOXIC, CLEAN = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map labels to ordinal grades: junk < well-formed but toxic < clean, or null if unknown."""
    grade_sql = f"""CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 AND toxic = 1 THEN {TOXIC}
                     WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade"""
    return labels.selectExpr("doc_id", grade_sql)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return flag_outliers(add_text_statistics(docs).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and report each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return pack(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and report removals per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, window=20).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalize_whitespace('text')}, 256) AS kept_sha256",
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive, export it as WARC files and index those files."""
    scratch_dir = ScratchFolder(spark, "crawl")
    archive_pages(read_table(spark, data_dir, "pages"), f"{scratch_dir.path}/archive")
    export_archive(spark, f"{scratch_dir.path}/archive", f"{scratch_dir.path}/warc")
    index_df = build_page_index(read_warc(spark, f"{scratch_dir.path}/warc"))
    scratch_dir.discard()
    return index_df.drop("url")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, assign_cyclic_weights(docs), share=1.0, max_epochs=3).select(
        "doc_id", *MIX_COLUMNS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_LENGTH} AS over_limit",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, width=4, threshold=0.85)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is at least 80% likely to be clean."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_classifier(
        docs, labels_to_grades(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, min_grade=CLEAN).select(
        "doc_id", *GRADE_COLUMNS
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by the longest matching site ``rule``, or else by a blocklist ``pattern``."""
    site_rules = build_site_rules(SITES)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    classified_df = classify_urls(
        pages, [*site_rules, *build_wildcard_rules(BLOCK, BLOCKED_URL_PATTERNS)]
    )
    return classified_df.drop("url").withColumns(
        {
            "rule": F.when(is_site_rule, F.col("rule")),
            "pattern": F.when(~is_site_rule, F.col("rule")),
        }
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document and score how typical the links are."""
    aligner = Aligner(
        spark, *(tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned_df = materialize(aligner.align(docs).drop("text"), "alignment")
    hashed_df = aligned_df.withColumn("groups_sha256", aligner.groups_sha256())
    return aligner.score_links(hashed_df, aligner.count_links(aligned_df)).select(
        "doc_id", "n_a", "n_b", "n_groups", *LINK_SCORE_COLUMNS, "groups_sha256"
    )
