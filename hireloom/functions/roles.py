"""Assign role families from job titles, and standardize or recode role labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import strip_text, text_or_empty

RolePhrases = Mapping[str, Sequence[str]]

OTHER = "other"

# Maps each role family to its title phrases; the first matching family takes precedence.
# The trailing space in "bi " is part of the phrase.
TITLE_RULES: RolePhrases = {
    "data_engineer": ("data engineer",),
    "data_analyst": ("data analyst", "business analyst"),
    "data_scientist": ("data scientist",),
    "ml_engineer": ("machine learning",),
    "bi": ("bi ", "business intelligence"),
}

# Maps each canonical label to its free-text synonyms.
LABEL_SYNONYMS: RolePhrases = {
    "data_analyst": ("data analyst", "analytics"),
    "bi_analyst": ("business intelligence", "bi analyst", "business analyst"),
    "data_engineer": ("data engineer", "analytics engineer"),
    "ml_engineer": ("machine learning engineer", "ml engineer", "data scientist"),
    "software_engineer": (
        "software engineer",
        "backend engineer",
        "full stack engineer",
        "full-stack engineer",
    ),
    "pm_analytics": ("product manager", "product analytics", "analytics pm"),
}

# Maps each classifier class to the rule-based labels that are recoded to it.
CLASS_RECODES: RolePhrases = {
    "bi_analyst": ("bi",),
    "ml_engineer": ("data_scientist",),
    OTHER: ("",),
}


def role_from_title(title: Column | str, rules: RolePhrases = TITLE_RULES) -> Column:
    """Return the first role with a case-insensitive substring match in the title, or ``other``."""
    text = F.lower(title)
    matches = (
        F.when(reduce(or_, (text.contains(phrase.lower()) for phrase in phrases)), role)
        for role, phrases in rules.items()
        if phrases
    )
    return F.coalesce(*matches, F.lit(OTHER))


def _normalize_label(label_col: str) -> Column:
    return F.lower(strip_text(text_or_empty(label_col)))


def _map_synonyms(text: Column, synonyms: RolePhrases, default: Column) -> Column:
    matches = (
        F.when(text.isin(list(variants)), name) for name, variants in synonyms.items()
    )
    return F.coalesce(*matches, default)


def standardize_label(label_col: str, synonyms: RolePhrases = LABEL_SYNONYMS) -> Column:
    """Map a free-text label to its canonical label; unmapped labels become ``other``."""
    return _map_synonyms(_normalize_label(label_col), synonyms, F.lit(OTHER))


def recode_label(label_col: str, recodes: RolePhrases = CLASS_RECODES) -> Column:
    """Map a rule-based label to its class name; unmapped labels are only trimmed and lowercased."""
    text = _normalize_label(label_col)
    return _map_synonyms(text, recodes, text)
