"""Skill dashboard queries: the default view, and each panel computed across all saved views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import dashboard, filters, skills, staging
from hireloom.operators.dashboard import mention_counts
from hireloom.queries.inputs import Inputs
from hireloom.sources.tables import JOB_SKILLS, STAGED_POSTINGS
from hireloom.support.scratch import materialize

SAVED_VIEWS_TABLE = "saved_filters"
DEFAULT_LOCATION_PATTERN = "^(hybrid )?remote in .+, (ql|zv)( |$)"

_FILTERED_COLUMNS = ("job_id", "role_family", "location", "posted_date")
_VIEW_KEY_COLUMNS = ("filter_id",)


class _SavedViews:
    """The saved views, all postings, and the postings and skill mentions matching each view."""

    def __init__(self, spark: SparkSession, data_dir: str):
        inputs = Inputs(spark, data_dir)
        matcher = skills.SkillMatcher(inputs.taxonomy())
        self.views = inputs.table(SAVED_VIEWS_TABLE)
        self.postings = materialize(
            matcher.stage_and_tag(inputs.raw()).select(*_FILTERED_COLUMNS, "skills")
        )
        self.kept = filters.filter_postings(self.postings, self.views)
        self.mentions = matcher.mentions(
            self.kept,
            ("filter_id", "top_n", "chosen_skill", "role_family", "posted_date"),
        )


def skill_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all panels of the default view from the stored staging and skills tables."""
    warehouse = Inputs(spark, data_dir).warehouse(with_skills=True)
    return dashboard.skill_dashboard(
        warehouse.read(STAGED_POSTINGS), warehouse.read(JOB_SKILLS)
    )


def filter_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings matching each saved view's role, location and date range filters."""
    inputs = Inputs(spark, data_dir)
    postings = materialize(inputs.staged().select(*_FILTERED_COLUMNS))
    filtered = filters.filter_postings(postings, inputs.table(SAVED_VIEWS_TABLE))
    return filtered.select("filter_id", *_FILTERED_COLUMNS)


def dashboard_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, date and skill filter options for each saved view."""
    saved_views = _SavedViews(spark, data_dir)
    return dashboard.view_options(
        saved_views.views, saved_views.postings, saved_views.mentions
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, mentions and distinct skills per saved view, with zeros for empty views."""
    saved_views = _SavedViews(spark, data_dir)
    counts = mention_counts(saved_views.mentions, "filter_id", "skill")
    metrics = dashboard.headline_metrics(saved_views.kept, counts, _VIEW_KEY_COLUMNS)
    return (
        saved_views.views.select("filter_id")
        .join(metrics, "filter_id", "left")
        .fillna(0)
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned skills per saved view, limited to the view's ``top_n``."""
    counts = mention_counts(
        _SavedViews(spark, data_dir).mentions, "filter_id", "top_n", "skill"
    )
    top_n = F.coalesce("top_n", F.lit(dashboard.TOP_SKILLS))
    return dashboard.top_skills(counts, top_n, ("filter_id", "top_n")).drop("top_n")


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mention counts for each saved view's selected skill."""
    grain = ("filter_id", "chosen_skill", "skill", "posted_date")
    counts = mention_counts(_SavedViews(spark, data_dir).mentions, *grain)
    return dashboard.skill_trend(counts, F.col("chosen_skill"), _VIEW_KEY_COLUMNS)


def top_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned skills per saved view and role family."""
    mentions = _SavedViews(spark, data_dir).mentions
    counts = mention_counts(mentions, "filter_id", "role_family", "skill")
    return dashboard.top_skills_by_role(counts, by=_VIEW_KEY_COLUMNS)


def filter_location_pattern(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_LOCATION_PATTERN
) -> DataFrame:
    """Return the skill mentions of postings whose location matches a regular expression."""
    inputs = Inputs(spark, data_dir)
    # Location is part of the posting key, so the filter can safely be applied before the shuffle.
    records = staging.clean_text_columns(inputs.raw(), ["location"])
    filtered = staging.stage_postings(filters.filter_location(records, pattern))
    extra_columns = ("location", "role_family", "posted_date")
    return skills.extract_skills(filtered, inputs.taxonomy(), extra_columns)


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored mention to its posting's role and date, the source data for all panels."""
    warehouse = Inputs(spark, data_dir).warehouse(with_skills=True)
    return skills.join_skill_mentions(
        warehouse.read(STAGED_POSTINGS), warehouse.read(JOB_SKILLS)
    )


def role_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per role family and skill across all postings, with no top-N limit."""
    mentions = Inputs(spark, data_dir).mentions("role_family")
    return dashboard.role_skill_counts(mention_counts(mentions, "role_family", "skill"))


def distinct_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct role families in sorted order."""
    return dashboard.distinct_roles(Inputs(spark, data_dir).staged())


def distinct_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy skills mentioned in at least one posting, in sorted order."""
    return dashboard.distinct_skills(
        skills.each_skill(Inputs(spark, data_dir).tagged())
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest posting dates."""
    return dashboard.date_bounds(Inputs(spark, data_dir).staged())
