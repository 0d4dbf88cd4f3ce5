"""Queries that run the corpus operators with production settings on a directory of tables.

The directory has ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.bpe import Tokenizer, read_ranks
from hireloom.llm.exact_dedup import find_exact_duplicates
from hireloom.llm.html_text import extract_text
from hireloom.llm.line_dedup import dedup_lines
from hireloom.llm.mixing import mix_sources
from hireloom.llm.near_dedup import SimilarityRule, find_near_duplicates
from hireloom.llm.neighbours import PartitionIndex
from hireloom.llm.quality import fit_quality_model
from hireloom.llm.substring_dedup import dedup_substrings

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Sources by domain; unlisted sources default to "web".
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
# Sampling weights by domain, then by language. Sources within a language are weighted equally.
TARGET_WEIGHTS = {
    ("web",): 40,
    ("reference",): 25,
    ("news",): 20,
    ("forums",): 15,
    ("*", "en"): 3,
}
# Size of the sampled mix as a multiple of the corpus size.
MIX_SIZE = 0.8


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the held-out third, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def sample_target_mix(docs: DataFrame) -> DataFrame:
    """Sample documents according to ``TARGET_WEIGHTS``, each at most twice."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return mix_sources(docs, TARGET_WEIGHTS, MIX_SIZE, (domain, "lang", "source"))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, read_ranks(os.path.join(vocab_dir, VOCABULARY_FILE)))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PartitionIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the target mix, one row per epoch they appear in."""
    return sample_target_mix(read_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, matching long lines within one edit."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word spans and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return dedup_substrings(read_table(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and retained id of its exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityRule(shingle_words=3, threshold=0.85)
    )
