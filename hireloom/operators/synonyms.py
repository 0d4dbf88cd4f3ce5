"""Suggest skill synonyms from other taxonomy skills and words outside the taxonomy."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.skills import has_skill
from hireloom.functions.text import posting_text, words
from hireloom.operators.ranking import top_rows
from hireloom.operators.skills import ALL_SKILLS_KEY, explode_skills_with_total
from hireloom.operators.terms import find_skill_candidates
from hireloom.support.scratch import materialize, stores_only_result
from hireloom.support.skew import Lookup


def _normalize_name(column: str) -> Column:
    return F.regexp_replace(column, r"[^\p{L}\p{N}+#]", "")


def _spelling_similarity(left: str, right: str) -> Column:
    """Return the Levenshtein similarity of two normalized names, from 0 to 1.

    Whitespace and punctuation other than ``+`` and ``#`` are ignored. A prefix match of three or
    more characters scores at least 0.5.
    """
    a = _normalize_name(left)
    b = _normalize_name(right)
    max_length = F.greatest(F.length(a), F.length(b))
    min_length = F.least(F.length(a), F.length(b))
    similarity = F.zeroifnull(1 - F.try_divide(F.levenshtein(a, b), max_length))
    is_prefix = (a.startswith(b) | b.startswith(a)) & (min_length >= 3)
    return F.when(is_prefix, (1 + similarity) / 2).otherwise(similarity)


def _build_context_vectors(occurrences: DataFrame, tagged: DataFrame) -> DataFrame:
    """Build an L2-normalized vector of co-occurring skills for each ``name``.

    Weights are the positive pointwise mutual information (PPMI) of the name and context ``skill``.
    """
    is_total = F.col("skill") == ALL_SKILLS_KEY
    total = F.max(F.when(is_total, F.col("count")))
    skill_counts = (
        explode_skills_with_total(tagged)
        .groupBy("skill")
        .agg(F.count("*").alias("in_market"))
    )
    marginal_probability = F.col("in_market") / tagged.agg(F.count("*")).scalar()
    name_window = Window.partitionBy("name")
    cooccurrences = materialize(
        explode_skills_with_total(occurrences, "name")
        .groupBy("name", "skill")
        .count()
        .withColumn("share", F.col("count") / total.over(name_window))
        .filter(~is_total & (F.col("skill") != F.col("name")))
    )
    pmi = F.log(F.col("share") / marginal_probability)
    return (
        Lookup(skill_counts, "skill", "in_market")
        .join(cooccurrences)
        .select("name", "skill", pmi.alias("weight"))
        .filter(F.col("weight") > 0)
        .withColumn(
            "weight",
            F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(name_window)),
        )
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each ``skill`` with every name, as ``synonym``, that shares a blocking key with it.

    A name's blocking keys are its character trigrams and the pair of its top two context skills.
    Each block lists only its few taxonomy skills, so the pair count is linear in the name count.
    """
    trigrams = F.regexp_extract_all(
        F.concat(F.lit("^"), _normalize_name("name")), F.lit("(?=(...))"), 1
    )
    blocking_keys = profiles.select(
        "name",
        "in_taxonomy",
        F.explode(F.array_union(trigrams, F.array("signature"))).alias("block"),
    )
    blocks = blocking_keys.groupBy("block").agg(
        F.collect_list(F.when(F.col("in_taxonomy"), F.col("name"))).alias("skills"),
        F.count("*").alias("names"),
    )
    return (
        Lookup(blocks.filter(F.size("skills") > 0), "block", "names")
        .join(blocking_keys)
        .select(
            F.explode("skills").alias("skill"),
            F.col("name").alias("synonym"),
            "in_taxonomy",
        )
        .distinct()
    )


@stores_only_result
def suggest_skill_synonyms(
    tagged: DataFrame,
    stop_words: Collection[str],
    max_suggestions: int = 3,
    min_postings: int = 3,
    min_tool_score: float = 0.5,
    min_score: float = 0.75,
) -> DataFrame:
    """Suggest likely synonyms for each matched skill, from other skills and non-taxonomy words.

    Synonyms tend to co-occur with the same skills and to have similar spellings. ``score`` is the
    mean of ``context_similarity`` (cosine similarity) and ``spelling_similarity``. A non-taxonomy
    word is a candidate if it appears next to a skill in at least ``min_tool_score`` of its
    postings. ``in_taxonomy`` indicates whether the synonym is already a skill.

    Pairs where one name is a word within the other, such as "power" and "power bi", are excluded.
    So are pairs scoring below ``min_score``, which leaves most skills without a suggestion. A
    threshold of about 0.5 also finds synonyms with very different spellings, but admits many
    names that are only related.
    """
    tagged = materialize(tagged.select("title", "description_full", "skills"))
    candidate_words = find_skill_candidates(tagged, stop_words, min_postings).filter(
        F.col("score") >= min_tool_score
    )
    skill_counts = (
        tagged.select(F.explode("skills").alias("name")).groupBy("name").count()
    )
    vocabulary = Lookup(
        skill_counts.withColumn("in_taxonomy", F.lit(True)).union(
            candidate_words.select("word", "postings", F.lit(False))
        ),
        "name",
        "count",
    )
    mentioned_name = F.explode(
        F.array_union("skills", words(posting_text(), stop_words))
    ).alias("name")
    occurrences = vocabulary.join(tagged.select(mentioned_name, "skills"))
    ranked_skills = F.sort_array(
        F.collect_list(F.struct(-F.round("weight", 9), "skill"))
    )["skill"]
    profiles = (
        _build_context_vectors(occurrences, tagged)
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("skill", "weight"))).alias(
                "context"
            ),
            F.array_join(F.sort_array(F.slice(ranked_skills, 1, 2)), "\n").alias(
                "signature"
            ),
        )
    )
    profiles = materialize(vocabulary.join(profiles))

    skill = F.col("skill")
    synonym = F.col("synonym")
    contexts = profiles.select("name", "context")
    pairs = materialize(
        _generate_candidate_pairs(profiles)
        .withColumn("spelling_similarity", _spelling_similarity("skill", "synonym"))
        .filter((F.col("spelling_similarity") + 1) / 2 >= min_score)
    )
    skill_contexts = (
        pairs.groupBy("skill").count().join(contexts.toDF("skill", "known"), "skill")
    )
    products = F.map_values(F.map_zip_with("known", "context", lambda _, a, b: a * b))
    cosine = F.aggregate(F.array_compact(products), F.lit(0.0), lambda acc, x: acc + x)
    return (
        Lookup(skill_contexts, "skill", "count")
        .join(pairs.join(contexts.toDF("synonym", "context"), "synonym"))
        .filter(~has_skill(skill, synonym) & ~has_skill(synonym, skill))
        .withColumn("context_similarity", F.round(cosine, 9))
        .select(
            "skill",
            "synonym",
            "in_taxonomy",
            "context_similarity",
            "spelling_similarity",
        )
        .withColumn(
            "score", (F.col("context_similarity") + F.col("spelling_similarity")) / 2
        )
        .filter(F.col("score") >= min_score)
        .transform(top_rows, [F.desc("score"), "synonym"], max_suggestions, ["skill"])
    )
