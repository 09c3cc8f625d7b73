"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents``
and drop any others. Every result is written as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas.llm import bpe
from wellatlas.llm.jaccard import JaccardJoin
from wellatlas.llm.line_dedup import dedup_lines
from wellatlas.llm.quality import filter_quality
from wellatlas.llm.queries import WORD_TOKENIZER, mix_for_training
from wellatlas.llm.tables import WORD_PATTERN, read_corpus_table
from wellatlas.storage import output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules. Null and empty texts always fail."""
    return filter_quality(docs.select(COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop rows left with no words as a result.

    ``n_chars`` is recomputed for modified rows. Rows that had no words to begin with are unchanged.
    """
    is_modified = F.col("n_removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    deduped_df = dedup_lines(docs.select(COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, plus all rows with no words."""
    return JaccardJoin(
        docs.select(COLUMNS), shingle_words=5, threshold=0.8
    ).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Each row appears at most twice; rows with no words are dropped."""
    return mix_for_training(docs.select(COLUMNS)).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text yields no tokens."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), WORD_TOKENIZER
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<output_dir>/<name>``."""
    output_path = output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
