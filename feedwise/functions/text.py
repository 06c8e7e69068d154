"""Text expressions: length in code points and word extraction."""

from pyspark.sql import Column, functions as F

# A word is a maximal run of Unicode letters, digits or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# A sentence ends at a closing mark with the white space after it, and elsewhere at an empty line.
SENTENCE_END = r"(?U)[.!?]\s*|\n\n"


def text_length(text: Column) -> Column:
    """Number of Unicode code points; null for a null text."""
    return F.char_length(text)


def words(text: Column) -> Column:
    """All words of a text, lower-cased by Unicode rules, in order of appearance."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def distinct_words(text: Column) -> Column:
    """The distinct lower-cased words of a text."""
    return F.array_distinct(words(text))


def lead(text: Column, sentences: int) -> Column:
    """The first ``sentences`` sentences of a text, as an array; empty sentences count."""
    return F.slice(F.split(text, SENTENCE_END, sentences + 1), 1, sentences)
