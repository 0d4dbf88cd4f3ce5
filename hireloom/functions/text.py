"""Clean posting text and tokenize it into words and n-grams."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F, as a string and as a regex class.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A word is a maximal run of at least two letters, numbers or underscores, in any script.
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with ``''``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def clean_text(column: str) -> Column:
    """Replace null with ``''``, collapse consecutive whitespace to one space, and trim."""
    return F.trim(
        F.regexp_replace(text_or_empty(column), f"[{_WHITE_SPACE_CLASS}]+", " ")
    )


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, preserving inner whitespace and nulls."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(column: str) -> Column:
    """Check for any non-whitespace character; much cheaper than cleaning a long text."""
    return F.col(column).rlike(f"[^{_WHITE_SPACE_CLASS}]")


def null_if_empty(text: Column | str) -> Column:
    """Replace ``''`` with null so that aggregates skip missing values."""
    return F.nullif(text, F.lit(""))


def posting_text(
    title_col: str = "title", description_col: str = "description_full"
) -> Column:
    """Concatenate title and description with a space, for skill and term extraction."""
    return F.concat(
        text_or_empty(title_col), F.lit(" "), text_or_empty(description_col)
    )


def to_sorted_string(values: Column | str) -> Column:
    """Sort a string array by code point and join it with ``', '``."""
    return F.array_join(F.sort_array(values), ", ")


def words(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize text into lowercased words, preserving order and removing stop words."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda word: ~word.isin(sorted(stop_words)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark may otherwise recompute it for each array element inside a higher-order function.
    """
    return F.transform(F.array(value), func)[0]


def unigrams_and_bigrams(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the unigrams from :func:`words`, followed by their space-joined bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, F.size(unigrams))
        space = F.lit(" ")
        bigrams = F.transform(
            next_words, lambda word, i: F.concat(F.get(unigrams, i), space, word)
        )
        return F.concat(unigrams, bigrams)

    return evaluate_once(words(text, stop_words), append_bigrams)
