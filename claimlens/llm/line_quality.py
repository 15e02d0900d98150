"""Quality rules that judge lines first and documents by what is left.

Every line is tested on its own. A line fails if it is
- navigation or markup: more than one symbol for every five words, such as the
  bars and bullets between the entries of a menu,
- shouted: five words or more without a lower-case letter,
- boilerplate: a notice about cookies, scripts, rights or subscriptions,
- unpunctuated: thirty words or more without any sentence punctuation.
Failing lines are removed. A document that loses half of its characters or
more is rejected, and so is one that is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.columns import using, word_characters, words

SYMBOLS = r"[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MARKS = "[#*$%&|<>•·»›→]"
#: Phrases of page notices that are not part of a text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(use|uses|accept) cookies"
    r"|enable javascript|sign up for our newsletter|subscribe to our newsletter|share this (page|article|post)"
    r"|skip to (main )?content|lorem ipsum)\b"
)


def _fails(line: Column) -> Column:
    def judged(count: Column) -> Column:
        return (
            (5 * F.regexp_count(line, F.lit(MARKS)) > count)
            | ((count >= 5) & (F.upper(line) == line) & (F.lower(line) != line))
            | ((count >= 30) & ~line.rlike(r"[.!?…。！？।؟]"))
            | ((count <= 30) & line.rlike(BOILERPLATE))
        )

    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return using(spaces + 1, judged)


def _repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first occurrence included."""
    at = F.sequence(F.lit(0), F.size(tokens) - 5)

    def window(i: Column) -> list[Column]:
        return [F.get(tokens, i + k) for k in range(5)]

    hashes = F.transform(at, lambda i: F.xxhash64(*window(i)))
    # Equal windows sort next to each other; each carries its position behind a tab, which no word contains.
    windows = F.sort_array(
        F.transform(at, lambda i: F.concat(F.concat_ws(" ", *window(i)), F.lit("\t"), i.cast("string")))
    )

    def starts(ordered: Column) -> Column:
        def text(i: Column) -> Column:
            return F.substring_index(F.get(ordered, i), "\t", 1)

        def twice(x: Column, i: Column) -> Column:
            own = F.substring_index(x, "\t", 1)
            return F.coalesce(own == text(i - 1), F.lit(False)) | F.coalesce(own == text(i + 1), F.lit(False))

        return F.array_sort(
            F.transform(F.filter(ordered, twice), lambda x: F.substring_index(x, "\t", -1).cast("int"))
        )

    def covered(found: Column) -> Column:
        spans = F.transform(found, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(found, i + 1) - x, F.lit(5))))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    distinct = using(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when((F.size(tokens) < 6) | distinct, 0).otherwise(using(using(windows, starts), covered))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Remove failing lines and judge each document.

    ``docs`` has doc_id and text. Returns one row per document: doc_id,
    clean_text (the lines that pass, NULL for NULL), the counts n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text,
    base_failed (fewer than ten words, or over a fifth of them repeated in
    five-word windows) and kept. NULL and empty texts have no words, so they
    fail. Rows are judged one by one: repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    measured = docs.select(
        "doc_id",
        F.array_join(F.filter(F.split("text", "\n"), lambda line: ~_fails(line)), "\n").alias("clean_text"),
        "text",
        using(
            words(F.col("text")),
            lambda tokens: F.struct(
                F.size(tokens).cast("long").alias("n_words"), _repeated_words(tokens).cast("long").alias("repeated")
            ),
        ).alias("counted"),
        word_characters(text).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        using(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    left = F.when(F.col("unchanged"), F.col("word_chars")).otherwise(word_characters(F.col("clean_text")))
    return (
        measured.withColumn("unchanged", F.coalesce(F.col("clean_text") == F.col("text"), F.lit(True)))
        .withColumns({"n_words": F.col("counted.n_words"), "n_repeat_words": F.col("counted.repeated")})
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (2 * left > F.col("word_chars")))
        .drop("counted", "text", "unchanged")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The line-first verdict and its counts for every document."""
    return clean_lines(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
