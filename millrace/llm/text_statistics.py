"""Per-document statistics for quality rules, computed with built-in expressions only and without a shuffle."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame

from millrace.functions.quoting import literal
from millrace.operators.frames import with_columns, with_columns_no_pushdown

# List characters individually so Java's regex engine uses a lookup table instead of testing each range in turn.
CONTROL_WHITESPACE = r"\t\n\x0B\f\r"
WORD_CHARACTER = f"[^ {CONTROL_WHITESPACE}]"
SYMBOL = r"[#*$%&|<>]"

# Matches most of a Latin-script text. Stripping it once shrinks the input to the symbol, capital and non-letter counts.
LOWERCASE_OR_WHITESPACE = f"[{ascii_lowercase} {CONTROL_WHITESPACE}]+"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
)


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the ``COUNT_COLUMNS``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words in any trigram that occurs more than once, including its first occurrence.
    """
    passthrough_columns = [column for column in texts.columns if column != "text"]
    df = with_columns_no_pushdown(
        texts,
        words=f"array_remove(split(regexp_replace(text, {literal(f'[{CONTROL_WHITESPACE}]')}, ' '), ' '), '')",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_CHARACTER)})",
        remarkable=f"regexp_replace(text, {literal(LOWERCASE_OR_WHITESPACE)}, '')",
    )
    df = with_columns_no_pushdown(
        _with_repeated_windows(df),
        n_words="size(words)",
        word_chars="octet_length(concat_ws('', words)) - octet_length(remarkable) + length(remarkable)",
        n_symbols=f"regexp_count(remarkable, {literal(SYMBOL)})",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words="size(array_distinct(flatten(transform(repeated, at -> array(at, at + 1, at + 2)))))",
        n_non_letters=rf"length(regexp_replace(remarkable, {literal(r'[\p{L}\p{M}]+')}, ''))",
        n_capitals=rf"regexp_count(remarkable, {literal(r'\p{Lu}')})",
    )
    df = with_columns(df, n_letters="word_chars - n_non_letters")
    return df.selectExpr(
        *passthrough_columns,
        *(f"bigint({column}) AS {column}" for column in COUNT_COLUMNS),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add a ``repeated`` column with the start indices of word trigrams that occur more than once.

    Sorting integers is much faster than sorting strings, so trigrams are first sorted as a 32-bit hash with
    the start index in the low bits. Only those that share a hash are then sorted and compared as strings.
    """
    trigram = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    hashed = f"transform(sequence(0, size(words) - 3), start -> shiftleft(xxhash64({trigram('start')}), 32) + start)"
    df = with_columns_no_pushdown(
        df, hashed=f"if(size(words) < 4, array(), sort_array({hashed}))"
    )

    hash_matches = "filter(sequence(1, size(hashed) - 1), i -> shiftright(hashed[i] ^ hashed[i - 1], 32) = 0)"
    candidates = f"array_distinct(flatten(transform({hash_matches}, i -> array(hashed[i - 1], hashed[i]))))"
    start = "int(suspect & 2147483647)"
    phrases = f"transform({candidates}, suspect -> struct(concat_ws(' ', {trigram(start)}) AS phrase, {start} AS start))"
    df = with_columns_no_pushdown(
        df, spelled=f"if(size(hashed) = 0, array(), sort_array({phrases}))"
    )
    return with_columns_no_pushdown(
        df, repeated=_adjacent_duplicates("spelled", "{}.phrase") + ".start"
    )


def _adjacent_duplicates(array: str, key_template: str) -> str:
    """Build SQL that filters a sorted array to elements with duplicate keys, as extracted by ``key_template``."""
    key, prev_key, next_key = (
        key_template.format(element)
        for element in ("one", f"get({array}, i - 1)", f"get({array}, i + 1)")
    )
    return f"filter({array}, (one, i) -> {key} <=> {prev_key} OR {key} <=> {next_key})"
