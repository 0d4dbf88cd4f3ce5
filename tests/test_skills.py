import pytest

from hireloom.errors import InputError
from hireloom.operators import skills
from hireloom.sources.taxonomy import read_taxonomy
from tests.helpers import to_sorted_tuples

ALPHABET = "ab1 +.\\é😀"
TOKEN_CHARACTERS = set("ab1")

EXPECTED_SKILLS = {
    "Python, python and SQL": ["python", "sql"],
    "MySQL and PostgreSQL": ["mysql", "postgresql"],
    "JavaScript": ["javascript"],
    "R&D": ["r"],
    "résumé": ["r"],
    "aws_glue": ["aws", "glue"],
    "Power BI / scikit-learn": ["power bi", "scikit-learn"],
    "PySpark, python3, excellent, scalable": [],
    "PowerBI, SciKit Learn": [],
}


def tagged(postings_df, flat_taxonomy):
    rows = skills.SkillMatcher(flat_taxonomy).tag(postings_df).collect()
    return {row.description_full: row.skills for row in rows}


def contains_skill(skill, text):
    padded = f"\n {text}\n"
    return any(
        padded.startswith(skill, start)
        and not {padded[start - 1], padded[start + len(skill)]} & TOKEN_CHARACTERS
        for start in range(1, len(padded))
    )


@pytest.fixture(scope="module")
def built_in(spark):
    pytest.importorskip("yaml")
    return skills.flatten_taxonomy(read_taxonomy(spark))


def test_taxonomy_yaml_entries_are_read_as_strings(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "skills.yaml"
    path.write_text("odd:\n  - No\n  - 5.10\n  - ' C++ '\nempty:\n")
    flat_taxonomy = skills.flatten_taxonomy(read_taxonomy(spark, str(path)))
    assert to_sorted_tuples(flat_taxonomy) == [
        ("odd", "5.10"),
        ("odd", "c++"),
        ("odd", "no"),
    ]
    path.write_text("- just\n- a list\n")
    with pytest.raises(InputError, match="list of skills"):
        read_taxonomy(spark, str(path))
