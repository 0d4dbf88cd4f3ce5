"""The skill taxonomy as a YAML file that users edit: each category with its list of skills."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from hireloom.errors import InputError
from hireloom.sources.tables import local_table
from hireloom.support import files

TAXONOMY_SCHEMA = "category string, skills array<string>"


def read_taxonomy(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return one row per ``category`` with its raw ``skills``. Defaults to the built-in file."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a taxonomy file needs the PyYAML package") from error
    if path is None:
        text = (
            resources.files(__package__)
            .joinpath("default_taxonomy.yaml")
            .read_text("utf-8")
        )
    else:
        text = files.read_text(spark, path)
    # BaseLoader reads all scalars as strings, so skills such as "no" or "5.10" are not coerced.
    categories = yaml.load(text, yaml.BaseLoader) or {}
    if not isinstance(categories, dict) or not all(
        map(_is_skill_list, categories.values())
    ):
        raise InputError(
            f"The taxonomy {path} must map each category to a list of skills"
        )
    rows = [(category, skills or []) for category, skills in categories.items()]
    return local_table(spark, rows, TAXONOMY_SCHEMA)


def _is_skill_list(skills: object) -> bool:
    return not skills or (
        isinstance(skills, list) and all(isinstance(s, str) for s in skills)
    )
