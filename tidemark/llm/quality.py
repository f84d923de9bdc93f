"""Rule-based quality filtering as a short-circuit cascade.

Every rule is a column expression over the text that says whether the rule
rejects it. ``order_rules`` times each rule and counts its rejections on a
sample, then puts first the rule that rejects most per second. The cascade is
one ``CASE WHEN``, so a text rejected by an early rule never reaches the
later ones. The order changes only the cost: a text is kept if no rule
rejects it, whatever the order.

A null text counts as empty. Words are runs of characters other than space
and 0x09-0x0D.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import table_path

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps the text column to a boolean column."""

    name: str
    rejects: Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside a 5-word window that occurs at least twice in the text.

    Windows are sorted by hash, so equal ones become neighbours; neighbours
    with equal hashes are compared word by word.
    """

    def same(a: Column, b: Column) -> Column:
        return (a["code"] == b["code"]) & (F.slice(words, a["at"] + 1, WINDOW_WORDS) == F.slice(words, b["at"] + 1, WINDOW_WORDS))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.struct(F.xxhash64(*(words[i + k] for k in range(WINDOW_WORDS))).alias("code"), i.alias("at")),
    )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda w, j: ((j > 0) & same(F.get(ordered, j - 1), w))
            | ((j < F.size(ordered) - 1) & same(F.get(ordered, j + 1), w)),
        )
        places = F.transform(repeated, lambda w: F.sequence(w["at"], w["at"] + WINDOW_WORDS - 1))
        return F.size(F.array_distinct(F.flatten(places)))

    found = F.when(F.size(words) > WINDOW_WORDS, _let(F.sort_array(windows), covered))
    return F.coalesce(found, F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    return _let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _repetitive(text: Column) -> Column:
    return _let(words_of(text), lambda words: 100 * repeated_words(words) > 20 * F.size(words))


def _odd_word_length(text: Column) -> Column:
    return _let(
        words_of(text),
        lambda words: ~F.length(F.array_join(words, "")).between(2 * F.size(words), 20 * F.size(words)),
    )


BASE_RULES = (
    Rule("few_words", lambda text: F.size(words_of(text)) < 10),
    Rule("repetitive", _repetitive),
)
EXTRA_RULES = (
    Rule("symbols", lambda text: 2 * symbol_count(text) > F.size(words_of(text))),
    Rule("word_length", _odd_word_length),
    Rule(
        "repeated_lines",
        lambda text: 2 * repeated_lines(text) > F.size(_lines_with_words(text)),
    ),
    Rule("no_letters", lambda text: ~text.rlike(r"\p{L}")),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second of work on about ``sample_rows`` texts, most first."""
    total = docs.count()
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    sample = written(texts.sample(min(1.0, sample_rows / max(total, 1)), seed=8).repartition(1), "quality-sample")

    def rate(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text")))).first()[0]
        return rejected / (time.perf_counter() - began)

    rates = {rule.name: rate(rule) for rule in rules}
    return sorted(rules, key=lambda rule: -rates[rule.name])


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """True where no rule rejects the text; rules are tried in the given order."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(text), False)
    return verdict.otherwise(True)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects; all columns stay as they are."""
    return docs.filter(passes(F.col("text"), order_rules(docs.select("text"), rules)))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = EXTRA_RULES) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text).

    ``base_failed`` marks fewer than 10 words or more than 20 % repeated
    words; ``kept`` is false for those, else the cascade's verdict. Repeated
    rows and null ids are judged row by row.
    """
    ordered = order_rules(docs.select("text"), rules)
    measured = docs.select("doc_id", "text", measures(F.col("text")).alias("m"))
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return measured.select(
        "doc_id",
        "m.*",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(passes(F.col("text"), ordered)).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(spark.read.parquet(table_path(tables_dir, "documents")))
