"""Tag postings with skills from a taxonomy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.errors import require_columns
from hireloom.functions.skills import anchor_token, find_skills, has_skill, tokens
from hireloom.functions.text import clean_text, evaluate_once, posting_text, strip_text
from hireloom.operators.staging import stage_postings
from hireloom.sources.tables import local_table
from hireloom.support.scratch import materialize
from hireloom.support.skew import Lookup, has_few_files

# The largest taxonomy, in rows, that is compiled into one regex and sent to every task.
MAX_INLINE_SKILLS = 20_000

# Sentinel key for the total over all postings in per-skill aggregates. Real skills are never empty.
ALL_SKILLS_KEY = ""


def flatten_taxonomy(categories: DataFrame) -> DataFrame:
    """Flatten hand-edited ``skills`` lists to one row per ``category`` and normalized ``skill``."""
    require_columns(categories, ("category", "skills"), "the taxonomy")
    return (
        categories.select("category", F.explode("skills").alias("skill"))
        .withColumn("skill", F.lower(strip_text("skill")))
        .filter(F.col("skill") != "")
        .distinct()
    )


def each_skill(tagged: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode ``skills`` into one row per ``skill``, retaining the ``keep`` columns."""
    # A plain explode makes Spark filter on the array first, which runs the skill search twice.
    exploded = tagged.select(*keep, F.explode_outer("skills").alias("skill"))
    return exploded.filter(F.col("skill").isNotNull())


def explode_skills_with_total(tagged: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode like :func:`each_skill`, adding one ``ALL_SKILLS_KEY`` row per input row.

    This lets a single aggregation compute both per-skill values and totals.
    """
    return tagged.select(
        *keep, F.explode(F.array_append("skills", ALL_SKILLS_KEY)).alias("skill")
    )


class SkillMatcher:
    """Matches a flat taxonomy's skills against the ``title`` and ``description_full`` of postings.

    A taxonomy of up to ``MAX_INLINE_SKILLS`` rows is inlined in the query plan, so tagging needs no
    shuffle. A larger one is joined to the postings' tokens instead, with the same result.
    """

    def __init__(self, taxonomy: DataFrame):
        self._taxonomy = taxonomy.select("category", "skill")
        entries = self._taxonomy.take(MAX_INLINE_SKILLS + 1)
        self._entries = entries if len(entries) <= MAX_INLINE_SKILLS else None

    def tag(self, postings: DataFrame, key: str = "job_id") -> DataFrame:
        """Add ``skills``, a sorted array of distinct matches. ``key`` must be a unique column."""
        text = F.lower(posting_text())
        if self._entries is None:
            return self._tag_by_join(postings, key, text)
        return postings.withColumn(
            "skills", find_skills(text, [e.skill for e in self._entries])
        )

    def stage_and_tag(self, raw: DataFrame) -> DataFrame:
        """Stage the postings of a persisted raw table and add their ``skills``.

        Skills are matched during the scan, so a job that needs only the skills does not shuffle
        descriptions. A table with few files is tagged after the shuffle instead, to use all cores.
        """
        if self._entries is None or has_few_files(raw):
            return self.tag(stage_postings(raw))
        text = F.lower(
            F.concat_ws(" ", clean_text("title"), clean_text("descriptions"))
        )
        matched_skills = find_skills(text, [entry.skill for entry in self._entries])
        return stage_postings(raw.withColumn("skills", matched_skills), keep=["skills"])

    def mentions(
        self, tagged: DataFrame, keep: Sequence[str] = ("job_id",)
    ) -> DataFrame:
        """Return one row per input row, ``skill`` and ``category``, with the ``keep`` columns."""
        exploded = each_skill(tagged, *keep)
        if self._entries is None:
            return self._categorize_by_join(exploded).select(*keep, "skill", "category")
        taxonomy = local_table(
            tagged.sparkSession, self._entries, "category string, skill string"
        )
        return exploded.join(F.broadcast(taxonomy), "skill").select(
            *keep, "skill", "category"
        )

    def _tag_by_join(self, postings: DataFrame, key: str, text: Column) -> DataFrame:
        posting_tokens = materialize(
            postings.select(key, F.explode(tokens(text)).alias("token"))
        )
        skills_by_anchor = self._taxonomy.groupBy(
            anchor_token(F.col("skill")).alias("token")
        ).agg(F.collect_set("skill").alias("skills"))
        matched_anchors = (
            posting_tokens.groupBy("token").count().join(skills_by_anchor, "token")
        )
        candidates = (
            Lookup(matched_anchors, "token", "count")
            .join(posting_tokens)
            .groupBy(key)
            .agg(F.flatten(F.collect_list("skills")).alias("skills"))
        )
        candidate_skills = F.coalesce("skills", F.array())
        matches = evaluate_once(
            text,
            lambda t: F.filter(candidate_skills, lambda skill: has_skill(t, skill)),
        )
        return postings.join(candidates, key, "left").withColumn(
            "skills", F.sort_array(matches)
        )

    def _categorize_by_join(self, exploded: DataFrame) -> DataFrame:
        exploded = materialize(exploded)
        categories = self._taxonomy.groupBy("skill").agg(
            F.collect_set("category").alias("under")
        )
        skill_counts = exploded.groupBy("skill").count().join(categories, "skill")
        return (
            Lookup(skill_counts, "skill", "count")
            .join(exploded)
            .withColumn("category", F.explode("under"))
        )


def extract_skills(
    postings: DataFrame, taxonomy: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the skills table, with one row (a "mention") per posting, matched skill and category.

    ``keep`` lists additional posting columns to pass through, which avoids joining them back.
    """
    matcher = SkillMatcher(taxonomy)
    mentions = matcher.mentions(matcher.tag(postings), ("job_id", *keep))
    return mentions.select("job_id", "skill", "category", *keep)


def join_skill_mentions(
    postings: DataFrame,
    job_skills: DataFrame,
    keep: Sequence[str] = ("role_family", "posted_date"),
) -> DataFrame:
    """Inner join stored mentions to the given postings, adding the postings' ``keep`` columns."""
    return job_skills.join(postings.select("job_id", *keep), "job_id")


def attach_skills(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add a ``mentions`` count and ``skills`` (as in :meth:`SkillMatcher.tag`) from a skills table."""
    skills_by_posting = job_skills.groupBy("job_id").agg(
        F.count("*").alias("mentions"),
        F.sort_array(F.collect_set("skill")).alias("skills"),
    )
    return postings.join(skills_by_posting, "job_id", "left").withColumns(
        {
            "mentions": F.zeroifnull("mentions"),
            "skills": F.coalesce("skills", F.array()),
        }
    )


def diff_skill_mentions(
    postings: DataFrame, job_skills: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return the mentions to be ``added`` or ``removed`` to sync a skills table with a taxonomy.

    Posting text is searched only for skills missing from the table. Changes for deleted or
    recategorized skills are derived from the stored mentions.
    """
    stored_skills = job_skills.groupBy("skill").agg(
        F.count("*").alias("count"), F.collect_set("category").alias("before")
    )
    target_skills = taxonomy.groupBy("skill").agg(
        F.collect_set("category").alias("after")
    )
    skill_lookup = Lookup(
        stored_skills.join(target_skills, "skill", "left"), "skill", "count"
    )
    before = F.col("before")
    after = F.coalesce("after", F.array())
    changed_categories = F.concat(
        F.array_except(before, after), F.array_except(after, before)
    )
    is_removed = F.array_contains(before, F.col("category"))
    recategorized = (
        skill_lookup.join(job_skills)
        .filter(F.col("category") == F.array_min(before))
        .withColumn("category", F.explode(changed_categories))
        .withColumn("change", F.when(is_removed, "removed").otherwise("added"))
    )
    new_skills = taxonomy.join(skill_lookup.table, "skill", "left_anti")
    new_mentions = extract_skills(postings, new_skills).withColumn(
        "change", F.lit("added")
    )
    return new_mentions.unionByName(recategorized.select(*new_mentions.columns))


def apply_mention_changes(job_skills: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the removals and additions from :func:`diff_skill_mentions` to a skills table."""
    removed = changes.filter(F.col("change") == "removed")
    added = changes.filter(F.col("change") == "added").drop("change")
    unchanged = job_skills.join(removed, ["job_id", "skill", "category"], "left_anti")
    return unchanged.unionByName(added)
