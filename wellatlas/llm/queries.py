"""Queries that run each corpus operator with production settings on a full table in ``data_dir``.

Large outputs are summarized as counts and SHA-256 digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas.llm import (
    bpe,
    extraction,
    mixing,
    quality,
    search,
    secret_scan,
    token_counts,
)
from wellatlas.llm.jaccard import JaccardJoin
from wellatlas.llm.line_dedup import dedup_lines
from wellatlas.llm.suffix_dedup import dedup_substrings
from wellatlas.llm.tables import read_corpus_table, text_or_empty

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUERY_SAMPLE_INTERVAL = 100

# Training mixture. Unlisted sources form one domain of weight 1; unlisted languages get weight 1.
DOMAIN_SOURCES = {
    "web": [f"src{i}" for i in range(8)],
    "news": [f"src{i}" for i in range(8, 13)],
    "books": [f"src{i}" for i in range(13, 17)],
    "wiki": [f"src{i}" for i in range(17, 20)],
}
DOMAIN_WEIGHTS = {"web": 4, "news": 2, "books": 2, "wiki": 2}
LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 1}


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its group's thresholds."""
    return quality.assess_quality(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir)
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).components()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, WORD_TOKENIZER), WORD_TOKENIZER).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding."""
    vectors = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=10
    )


def mix_for_training(docs: DataFrame) -> DataFrame:
    """Sample the training mixture for up to two epochs, targeting the token count of ``docs``."""
    source = F.col("source").cast("string")
    domain = F.coalesce(
        *(
            F.when(source.isin(sources), name)
            for name, sources in DOMAIN_SOURCES.items()
        )
    )
    levels = [(domain, DOMAIN_WEIGHTS), (F.col("lang"), LANGUAGE_WEIGHTS), (source, {})]
    return mixing.sample_mixture(docs, levels, max_epochs=2)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixture = mix_for_training(read_corpus_table(spark, data_dir))
    return mixture.select("doc_id", "lang", "source", "epoch", "n_tokens")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's suspected secrets, counts by kind and a digest of regex matches."""
    docs = read_corpus_table(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.build_labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    base_kinds = ("assign", "access", "hex")
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return dedup_substrings(read_corpus_table(spark, data_dir), min_length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), BYTE_TOKENIZER
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each text with its removed-line count."""
    docs = read_corpus_table(spark, data_dir)
    return dedup_lines(docs, threshold=0.8).select("doc_id", "n_removed_lines", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
