"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All but the last stage return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import queries
from hireloom.llm.line_dedup import dedup_lines
from hireloom.llm.near_dedup import drop_near_duplicates
from hireloom.llm.tables import WORD_PATTERN, pack_rows, unpack_rows
from hireloom.support.scratch import materialize
from hireloom.support.skew import use_all_cores


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if there are no trusted labels."""
    labels_df = queries.read_table(spark, sf_dir, "labels")
    scored_df = queries.with_quality(pack_rows(docs, "doc_id", "text"), labels_df)
    return unpack_rows(scored_df.filter("predicted = 1"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    Long lines match within an edit distance of one. Exact duplicates match at any length, so a
    duplicate document is removed entirely. ``n_chars`` is recomputed for modified texts. Documents
    with no removed lines are kept, including those with null or empty text.
    """
    is_unchanged = F.col("n_removed") == 0
    deduped_df = dedup_lines(pack_rows(docs, "doc_id", "text"))
    return unpack_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
        text=F.col("text"),
        n_chars=F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mix.

    Documents from underrepresented sources may appear twice. Documents with no words are excluded.
    """
    return unpack_rows(
        queries.sample_target_mix(pack_rows(docs, "doc_id", "text", "lang", "source"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``decodes_back`` flags a lossless round trip."""
    encoded_df = queries.load_tokenizer(spark).encode(
        use_all_cores(docs, "doc_id"), round_trip=True
    )
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == original_bytes).alias("decodes_back"),
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing the output of each."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
