"""Unigram and bigram features for postings: term frequencies, vocabulary and TF-IDF weights."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.errors import InputError
from hireloom.functions.text import posting_text, words, unigrams_and_bigrams
from hireloom.support.blocks import TermVectors, count_terms_in_blocks, write_blocks
from hireloom.support.scratch import materialize
from hireloom.support.skew import collect_at_most

# Document frequency bounds for vocabulary terms: a minimum count and a maximum ratio of postings.
MIN_DOC_FREQ = 2
MAX_DOC_FREQ_RATIO = 0.95

MAX_STOP_WORDS = 50_000

# Sentinel term added to every posting, so the same aggregation also yields the total posting count.
_ALL_TERMS_KEY = ""


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the ``word`` column of a stop word table into a sorted list for other operators."""
    rows = collect_at_most(
        stop_words.select("word").dropna(), MAX_STOP_WORDS, "stop words"
    )
    return sorted({row.word for row in rows})


def with_terms(
    postings: DataFrame, stop_words: Collection[str], text: Column | None = None
) -> DataFrame:
    """Add a ``terms`` column with the text's unigrams and bigrams, excluding stop words."""
    text = posting_text() if text is None else text
    return postings.withColumn("terms", unigrams_and_bigrams(text, stop_words))


def explode_terms(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``terms`` into one ``term`` per row, retaining ``keep_columns``."""
    # With a plain explode, Spark first filters on the array, which tokenizes each text twice.
    exploded = df.select(*keep_columns, F.explode_outer("terms").alias("term"))
    return exploded.filter(F.col("term").isNotNull())


def compute_term_frequencies(
    postings: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return one row per posting and distinct ``term``, with its count in ``occurrences``.

    Terms are counted within each row by run-length encoding the sorted array, avoiding a shuffle.
    """
    return _count_terms_per_row(with_terms(postings, stop_words))


def _count_terms_per_row(df: DataFrame) -> DataFrame:
    positions = F.sequence(F.lit(0), F.size("terms"))
    run_bounds = F.filter(
        positions, lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1))
    )
    run_start = F.get("edges", F.col("run") - 1)
    return (
        df.select("job_id", F.sort_array("terms").alias("terms"))
        .withColumn("edges", run_bounds)
        .select("*", F.posexplode_outer("edges").alias("run", "end"))
        .filter(F.col("run") > 0)
        .select(
            "job_id",
            F.get("terms", run_start).alias("term"),
            (F.col("end") - run_start).cast("long").alias("occurrences"),
        )
    )


def select_vocabulary(
    doc_freqs: DataFrame,
    num_postings: int,
    min_postings: int = MIN_DOC_FREQ,
    max_share: float = MAX_DOC_FREQ_RATIO,
) -> DataFrame:
    """Filter terms by document frequency (``postings``) and add the smoothed IDF."""
    doc_freq = F.col("postings")
    max_postings = F.lit(str(max_share)).cast("decimal(10, 9)") * num_postings
    idf = F.log((1 + num_postings) / (1 + doc_freq)) + 1
    return doc_freqs.filter(doc_freq.between(min_postings, max_postings)).withColumn(
        "idf", idf
    )


def _with_terms_and_total(
    postings: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    return with_terms(postings, stop_words).withColumn(
        "terms", F.array_append("terms", _ALL_TERMS_KEY)
    )


def _build_vocabulary(
    partial_counts: DataFrame, min_postings: int, max_share: float
) -> DataFrame:
    doc_freqs = materialize(
        partial_counts.groupBy("term").agg(F.sum("postings").alias("postings"))
    )
    (num_postings,) = doc_freqs.agg(F.zeroifnull(F.max("postings"))).first()
    candidate_terms = doc_freqs.filter(F.col("term") != _ALL_TERMS_KEY)
    return select_vocabulary(candidate_terms, num_postings, min_postings, max_share)


def term_vocabulary(
    postings: DataFrame,
    stop_words: Collection[str],
    min_postings: int = MIN_DOC_FREQ,
    max_share: float = MAX_DOC_FREQ_RATIO,
) -> DataFrame:
    """Return each ``term`` within the document frequency bounds, with ``postings`` and ``idf``."""
    terms = _with_terms_and_total(postings, stop_words).select(
        F.explode(F.array_distinct("terms")).alias("term"), F.lit(1).alias("postings")
    )
    vocabulary = _build_vocabulary(terms, min_postings, max_share)
    if vocabulary.isEmpty():
        raise InputError(
            "The vocabulary is empty: every term is too rare or too common"
        )
    return vocabulary


def build_tfidf_vectors(
    df: DataFrame,
    min_postings: int = MIN_DOC_FREQ,
    max_share: float = MAX_DOC_FREQ_RATIO,
    corpus: DataFrame | None = None,
) -> TermVectors:
    """Build TF-IDF vectors from one row per posting with ``job_id`` and ``terms``.

    The vocabulary and IDF are computed from ``corpus``, which defaults to ``df``.
    """
    blocks = write_blocks(count_terms_in_blocks(df))
    corpus_blocks = blocks if corpus is None else count_terms_in_blocks(corpus)
    terms = F.array_append("terms", _ALL_TERMS_KEY)
    doc_freqs = F.array_append("postings", F.size("ids").cast("long"))
    partial_counts = corpus_blocks.select(
        F.inline(F.arrays_zip(terms, doc_freqs)).alias("term", "postings")
    )
    return TermVectors.of(
        blocks, _build_vocabulary(partial_counts, min_postings, max_share)
    )


def compute_tfidf_features(
    postings: DataFrame,
    stop_words: Collection[str],
    min_postings: int = MIN_DOC_FREQ,
    max_share: float = MAX_DOC_FREQ_RATIO,
) -> DataFrame:
    """Return the L2-normalized TF-IDF ``weight`` of each vocabulary term in each posting."""
    return build_tfidf_vectors(
        with_terms(postings, stop_words), min_postings, max_share
    ).entries()


def find_skill_candidates(
    tagged_postings: DataFrame, stop_words: Collection[str], min_postings: int = 3
) -> DataFrame:
    """Find non-skill words adjacent to known skills, as candidates for the taxonomy.

    ``score`` is the fraction of a word's postings in which it is adjacent to a skill, and
    ``neighbours`` is the number of distinct adjacent skills. A word that matches a skill is always
    in its posting's ``skills``, so the taxonomy itself is not needed.
    """

    def get_adjacent_pairs(word: Column, i: Column) -> Column:
        adjacent_words = (
            F.get("words", i + offset).alias("word") for offset in (-1, 1)
        )
        pairs = F.array(
            *(F.struct(adjacent, word.alias("skill")) for adjacent in adjacent_words)
        )
        return F.when(F.array_contains("skills", word), pairs)

    def is_unknown_word(pair: Column) -> Column:
        return ~F.array_contains("skills", pair["word"])

    def to_occurrence_row(word: Column) -> Column:
        is_adjacent = F.array_contains("contacts.word", word)
        return F.struct(word, F.lit(None).cast("string"), is_adjacent).cast(row_schema)

    def to_adjacency_row(pair: Column) -> Column:
        return F.struct(pair["word"], pair["skill"], F.lit(None)).cast(row_schema)

    row_schema = "struct<word: string, skill: string, beside: boolean>"
    adjacent_pairs = F.flatten(
        F.array_compact(F.transform("words", get_adjacent_pairs))
    )
    occurrences = F.transform(F.array_except("words", "skills"), to_occurrence_row)
    return (
        tagged_postings.select(
            "skills", words(posting_text(), stop_words).alias("words")
        )
        .withColumn("contacts", F.filter(adjacent_pairs, is_unknown_word))
        .select(
            F.inline(F.concat(occurrences, F.transform("contacts", to_adjacency_row)))
        )
        .groupBy("word")
        .agg(
            F.count_if("beside").alias("beside_postings"),
            F.count("beside").alias("postings"),
            F.count_distinct("skill").alias("neighbours"),
        )
        .filter(F.col("beside_postings") >= min_postings)
        .withColumn("score", F.col("beside_postings") / F.col("postings"))
    )
