"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm import corpus
from geoloom.runtime.staging import repartition_small_scan


class Rule(NamedTuple):
    """A rule that fails if `count / per` is below `least` or above `most`, provided `per` is at least `support`."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    support: int = 0

    def fails(self, counts: Column) -> Column:
        """Return whether the rule fails. Uses decimals and avoids division so a ratio exactly on a threshold passes."""
        count = counts[self.count]
        denominator = counts[self.per] if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.least is None
            else count < denominator * F.lit(Decimal(str(self.least)))
        )
        too_high = (
            F.lit(False)
            if self.most is None
            else count > denominator * F.lit(Decimal(str(self.most)))
        )
        return (denominator >= self.support) & (too_low | too_high)


# Reject texts that are too short or too repetitive to be useful for training.
BASE_RULES = (
    Rule("length", "n_words", least=10),
    Rule("repetition", "n_repeat_words", "n_words", most=0.2),
)

# The remaining rules follow Rae et al. (2021), with thresholds relaxed for languages other than English. Ratios over
# only a few words or lines are unreliable, so most rules require a minimum support.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.25, support=20),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, support=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.3, support=10),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, support=10),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3, support=10),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

REPEAT_WINDOW = 5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦")


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, the counts available to rules, the names of its `failed_rules`, and a `kept` flag.

    Null or empty texts have all counts equal to 0 and therefore fail the length rule. Texts are never truncated and are
    processed in O(n log n) time. Each row is evaluated on its text alone, so null or duplicate ids and other columns
    have no effect. Empty input produces empty output. Pass `stop_words` for languages other than the four built in.
    """
    texts = repartition_small_scan(docs.select(corpus.doc_id(), corpus.content()))
    evaluated = texts.select("doc_id", _evaluate_rules(rules, stop_words))
    return evaluated.select(
        "doc_id",
        "counts.*",
        "failed_rules",
        F.expr("array_size(failed_rules) = 0 AS kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `quality_report` marks as kept, unchanged."""
    evaluated = repartition_small_scan(docs).select(
        F.struct("*").alias("document"), _evaluate_rules(rules, stop_words)
    )
    return evaluated.filter("array_size(failed_rules) = 0").select("document.*")


def _evaluate_rules(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    """Build `counts` and `failed_rules` as a generator expression, so Spark does not copy it into later filters."""

    def apply_rules(counts: Column) -> Column:
        failed = F.array(
            *(F.when(rule.fails(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failed).alias("failed_rules")
        )

    return F.inline(
        F.transform(F.array(_counts(corpus.content(), stop_words)), apply_rules)
    )


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin(*_BULLETS)
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(corpus.WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)
    )
    return _let(
        F.struct(all_words.alias("words"), lines_with_words.alias("lines")),
        compute_counts,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting is skipped when all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + (offset - 1)] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(get_ngram(start).alias("window"), start.alias("start")),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            _let(_let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]
