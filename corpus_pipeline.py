"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Every stage processes texts without truncation and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.jaccard import drop_near_duplicates
from rollbook.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rollbook.llm.packing import tokenize_and_split, number_duplicate_ids, pack
from rollbook.llm.quality_rules import drop_outliers
from rollbook.llm.queries import PACKING_TOKENIZER, read_table, tokenizer_file
from rollbook.llm.substrings import remove_duplicate_substrings
from rollbook.sources.scratch import ScratchFolder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source is treated as a regular
    grouping value, and duplicate rows are either all kept or all dropped.
    """
    return drop_outliers(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8. Rows
    with the same id are deduplicated. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word substring, and drop documents left empty.

    Texts that were already null or empty pass through unchanged. A duplicate row counts as a later
    occurrence, and rows with a null id are ordered last.
    """
    deduplicated = remove_duplicate_substrings(
        _pack_other_columns(docs, "doc_id", "text"), window=20
    )
    return _unpack_with_updated_text(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2 and 3, preserving the total word count.

    A document sampled in several epochs appears once per epoch, with its original id. Documents
    with no words are never sampled.
    """
    mix_plan = plan_mix(
        _pack_other_columns(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs),
    )
    return _unpack_with_updated_text(apply_mix(mix_plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split it into chunks, and pack the chunks into 2048-token sequences.

    The output is keyed by ``doc_id``, ``copy`` and ``piece``. Rows with the same id, including
    null, are numbered from 0, longest first. A null or empty text yields only the end token.
    """
    chunks = tokenize_and_split(
        number_duplicate_ids(docs), tokenizer_file(PACKING_TOKENIZER), keep=["copy"]
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids"))).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with scratch_scope():
            docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _pack_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the others in ``rest`` so operators cannot overwrite them."""
    rest = F.col("doc").withField("text", F.lit("")).alias("rest")
    return pack_into_struct(docs).select(*[f"doc.{column}" for column in columns], rest)


def _unpack_with_updated_text(df: DataFrame) -> DataFrame:
    doc = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in df.schema["rest"].dataType.names:
        doc = doc.withField(
            "n_chars", F.coalesce(F.length("text").cast("bigint"), "rest.n_chars")
        )
    return df.select(doc.alias("doc")).select("doc.*")
