"""Text expressions: ASCII folding, tokenization, name matching and delimited list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    trim,
    unhex,
    when,
)

LIST_SEPARATOR = ", "

# Possessive quantifiers avoid a regex stack overflow on long sequences of words.
_CAPITALISED_PHRASE_PATTERN = r"\p{Upper}\p{Alpha}++(?: \p{Upper}\p{Alpha}++)*+"


def fold_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalization and drop the remaining non-ASCII characters, such as accents.

    Spark SQL has no normalization function, but it ships the ICU library and can call it through
    ``reflect``, which avoids a Python UDF. Text that is already ASCII skips the call. Spark only
    accepts ``reflect`` in projections and filters, so add the folded text as a column first, then
    group or join on that column.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\P{ASCII}+", "")).otherwise(
        text
    )


def normalize_for_matching(text: Column) -> Column:
    """Reduce text to lowercase ASCII letters and digits so variants of a name or headline match."""
    return lower(regexp_replace(fold_ascii(text), r"\P{Alnum}+", ""))


def words(folded: Column) -> Column:
    """Extract lowercased words of two or more letters, digits or underscores, in text order."""
    return regexp_extract_all(lower(folded), lit(r"\w\w+"), 0)


def tokens(folded: Column) -> Column:
    """Tokenize text into words and punctuation for tagging: 'K-37B' is one token, "Ada's" three."""
    return regexp_extract_all(folded, lit(r"\w++(?:(?:[-&]|'(?!s\b))\w++)*+|\S"), 0)


def capitalised_runs(folded: Column) -> Column:
    """Extract maximal sequences of capitalised words separated by single spaces, in text order."""
    return regexp_extract_all(folded, lit(_CAPITALISED_PHRASE_PATTERN), 0)


def contains_word(text: Column, term: Column) -> Column:
    """Check whether ``term`` occurs literally, with no adjacent letter, digit or underscore."""
    escaped_term = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return regexp_like(text, concat(lit(r"(?<!\w)"), escaped_term, lit(r"(?!\w)")))


def entity_label(name: Column, entity_type: Column) -> Column:
    """Format an entity as it is stored in fact rows: 'Name (TYPE)'."""
    return concat(name, lit(" ("), entity_type, lit(")"))


def join_list(entries: Column, placeholder: str) -> Column:
    """Join an array into a fact row's delimited list, using ``placeholder`` if null or empty."""
    return when(size(entries) > 0, array_join(entries, LIST_SEPARATOR)).otherwise(
        placeholder
    )


def split_list(delimited: Column, placeholder: str) -> Column:
    """Split a delimited list into trimmed entries, dropping empty strings and the placeholder."""
    entries = transform(split(delimited, ","), lambda entry: trim(entry))
    return array_remove(array_remove(entries, ""), placeholder)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of the text, so equality checks need not shuffle the text."""
    return unhex(sha2(text, 256))


def sql_string_literal(text: str) -> str:
    """Render text as a SQL string constant, hex-encoded so that it needs no escaping."""
    return f"string(X'{text.encode().hex()}')"
