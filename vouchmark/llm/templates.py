"""Convert texts to *templates* by replacing each number, unit and name with a typed placeholder, or *slot*.

A name is a sequence of capitalised words, and a unit is a known unit word following a number. In scripts written
without spaces, each character is treated as a word. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from vouchmark.llm.corpus import join_lookup, clean_text
from vouchmark.operators.reshape import explode_records

NUMBER, UNIT, NAME = "#", "%", "@"
TEMPLATE, PLAIN = 0, 1

# Units of length, mass, volume, time, money and data, and a few others. Each also matches with an "s" or "es" suffix.
UNITS = (
    *(
        "mm",
        "cm",
        "m",
        "km",
        "meter",
        "metre",
        "centimeter",
        "kilometer",
        "kilometre",
        "inch",
        "foot",
        "feet",
        "ft",
    ),
    *(
        "yard",
        "mile",
        "mg",
        "g",
        "kg",
        "gram",
        "kilogram",
        "ton",
        "tonne",
        "ounce",
        "oz",
        "pound",
        "lb",
    ),
    *("ml", "l", "liter", "litre", "cup", "pint", "gallon"),
    *(
        "ms",
        "sec",
        "second",
        "min",
        "minute",
        "h",
        "hour",
        "day",
        "week",
        "month",
        "year",
    ),
    *(
        "cent",
        "dollar",
        "euro",
        "yen",
        "rupee",
        "usd",
        "eur",
        "byte",
        "kb",
        "mb",
        "gb",
        "tb",
    ),
    *("percent", "degree", "mph", "kph", "watt", "volt", "joule", "calorie"),
)
# English words that often start a sentence or question and are not names, regardless of corpus statistics.
COMMON_SENTENCE_STARTERS = (
    *("what", "which", "who", "whom", "whose", "when", "where", "why", "how"),
    *(
        "the",
        "an",
        "this",
        "that",
        "these",
        "those",
        "there",
        "it",
        "he",
        "she",
        "they",
        "we",
        "you",
    ),
    *(
        "is",
        "are",
        "was",
        "were",
        "do",
        "does",
        "did",
        "can",
        "could",
        "should",
        "would",
        "has",
        "have",
    ),
    *("if", "in", "on", "at", "for", "to", "of", "and", "but", "then"),
    *(
        "name",
        "find",
        "give",
        "list",
        "write",
        "solve",
        "compute",
        "calculate",
        "explain",
        "describe",
    ),
)

# Thai and Lao, Burmese, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_LETTERS_PATTERN = r"(?:[a-z]++|[\p{L}\p{M}&&[^" + _UNSPACED_SCRIPT_RANGES + "]])*+"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}" + _LETTERS_PATTERN
_SPAN_PATTERNS = (
    "[a-z]" + _LETTERS_PATTERN,
    f"{_CAPITALISED_WORD_PATTERN}(?:[ -]{_CAPITALISED_WORD_PATTERN})*+",
    r"[\p{L}&&[" + _UNSPACED_SCRIPT_RANGES + r"]]\p{M}*+",
    r"\p{L}" + _LETTERS_PATTERN,
    r"\p{N}++(?:[.,]\p{N}++){0,8}",
)


def tokenize_template_and_plain(texts: DataFrame, units: Sequence[str]) -> DataFrame:
    """Return two rows of ``tokens`` per text, one for each tokenization mode (``reading``): ``TEMPLATE`` and ``PLAIN``.

    ``fillings`` holds the source words for each token. Both arrays are lowercased. Generator expressions prevent the
    optimizer from recomputing these arrays for every window.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    span_lines = array_join(
        regexp_extract_all(clean_text(), lit("|".join(_SPAN_PATTERNS)), 0), "\n"
    )
    spans_df = texts.select(
        *passthrough_cols, explode_records([dict(spans=span_lines)])
    ).select("*", explode_records([dict(lower=lower("spans"))]))
    unit_pattern = "|".join(rf"\Q{unit}\E" for unit in units)
    template = regexp_replace("spans", r"\p{N}[^\n]*", NUMBER)
    template = regexp_replace(
        template,
        rf"{NUMBER}\n(?i:(?:{unit_pattern})(?:e?s)?)(?![^\n])",
        f"{NUMBER}\n{UNIT}",
    )
    template = regexp_replace(template, r"\p{Lu}(?<![^\n].)\p{Ll}[^\n]*", NAME)
    plain = replace(replace("lower", lit(" "), lit("\n")), lit("-"), lit("\n"))
    tokenizations = [
        dict(
            reading=TEMPLATE,
            tokens=split(lower(template), "\n"),
            fillings=split("lower", "\n"),
        ),
        dict(
            reading=PLAIN,
            tokens=split(plain, "\n"),
            fillings=lit(None).cast("array<string>"),
        ),
    ]
    tokenized_df = spans_df.where(col("lower") != "").select(
        *passthrough_cols, explode_records(tokenizations)
    )
    return tokenized_df.withColumn("fillings", coalesce("fillings", "tokens"))


def split_slot_value(slot_value: Column) -> Column:
    return split(replace(slot_value, lit("-"), lit(" ")), " ")


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, UNIT, NAME)


def find_common_sentence_starters(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``item``'s ``openers``: its sentence-initial words that appear mostly in lowercase in ``docs``."""
    first_words = regexp_extract_all(
        clean_text(),
        lit(rf"(?:\A|[.!?:\n])[^\p{{L}}.!?:\n]*+({_CAPITALISED_WORD_PATTERN})"),
        1,
    )
    item_starters = items.select(
        "item", explode(array_distinct(first_words)).alias("opener")
    )
    case_variants = explode_records(
        [dict(word=col("opener"), vote=-1), dict(word=lower("opener"), vote=1)]
    )
    variant_lookup = (
        item_starters.select("opener").distinct().select("opener", case_variants)
    )
    words = docs.select("doc_id", explode(split(clean_text(), " ")).alias("word"))
    lowercase_scores = (
        join_lookup(words, variant_lookup, "word", "inner")
        .groupBy("opener")
        .agg(F.sum("vote").alias("votes"))
    )
    common_starters = join_lookup(
        item_starters,
        lowercase_scores.where(col("votes") > 0),
        "opener",
        "left_semi",
        "item",
    )
    return common_starters.groupBy("item").agg(
        collect_set(lower("opener")).alias("openers")
    )
