"""Quality of documents by weak supervision.

Rules of thumb look at a text's counts, and each says good, bad or nothing. How far each rule
can be trusted isn't set by hand: expectation-maximisation estimates it from how the rules
agree over the whole corpus, and every document gets the probability that it is good. A text
that one unreliable rule dislikes is kept, where a chain of must-pass filters would drop it.

Everything that touches texts is a Spark expression. The model is fitted on the number of
documents for each combination of votes, at most ``3 ** len(RULES)`` rows at any corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for was with as on be by are from "
    "der die das und ist von den mit nicht ein zu sich "
    "le la les de et des un une est que pour dans du en "
    "el los las y del se por con para una"
).split()


@dataclass(frozen=True)
class Rule:
    """Votes on one figure of a text: bad from ``bad`` on, good from ``good`` on, else nothing.

    A rule for a defect has no ``good``: a text without that defect may well have others.
    """

    name: str
    value: str
    bad: float
    good: float | None = None
    more_is_worse: bool = True

    def vote(self) -> Column:
        sign = 1 if self.more_is_worse else -1
        value = sign * F.expr(self.value)
        vote = F.when(value >= sign * self.bad, -1)
        return (vote if self.good is None else vote.when(value <= sign * self.good, 1)).otherwise(0)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", bad=0.2, good=0.02),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", bad=0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", bad=0.4),
    Rule("long_words", "try_divide(word_chars, n_words)", bad=14),
    Rule("short_words", "try_divide(word_chars, n_words)", bad=2.5, more_is_worse=False),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", bad=0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", bad=0.3),
    Rule("function_words", "n_function_words", bad=1, good=8, more_is_worse=False),
)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that occur at least twice in the text."""

    def positions(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twins = _let(
            ordered,
            lambda o: F.zip_with(
                o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"]))
            ),
        )
        starts = F.array_distinct(F.flatten(F.filter(twins, lambda pair: pair.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))))

    size = F.greatest(F.size(words) - 2, F.lit(0))
    in_threes = F.arrays_zip(
        F.slice(words, 1, size).alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c")
    )
    runs = F.transform(in_threes, lambda run: F.xxhash64(run["a"], run["b"], run["c"]))
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), positions(r)).otherwise(0))


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with the counts of each text that the rules use.

    Null texts count as empty. Runs of words are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    removed = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in SYMBOLS]

    def counts(w: Column) -> Column:
        figures = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "n_symbols": sum(removed[1:], removed[0]),
            "n_lines": F.size(lines),
            "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            "n_repeat_words": _repeated_words(w),
            "n_exclamations": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))),
            "n_capitals": F.regexp_count(text, F.lit("\\p{Lu}")),
            "n_function_words": F.size(F.array_intersect(w, F.array(*map(F.lit, FUNCTION_WORDS)))),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in figures.items()))

    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    return docs.select(row, F.inline(F.transform(F.array(words), counts)))


def base_failed() -> Column:
    """Texts too short or too repetitive to be judged by votes."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of being good: at the outset, and for each rule by its vote (1, 0 or -1)."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def probability(self, rules: tuple[Rule, ...] = RULES) -> Column:
        odds = F.lit(self.prior)
        for rule, weight in zip(rules, self.weights):
            odds = odds + F.when(rule.vote() == 1, weight[1]).when(rule.vote() == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> VoteModel:
    """Estimate how good and bad documents are voted on, from the number of documents for each pattern.

    Starts from the majority of votes and takes rules to err independently of each other. A
    good vote never counts against a document, nor a bad one for it. One document in a
    thousand is added to each class with every vote, so that a rule that never votes is harmless.
    """
    total = sum(count for _, count in patterns)
    n_rules = len(patterns[0][0]) if patterns else len(RULES)
    good = [1 / (1 + math.exp(-2 * sum(votes) - 1)) for votes, _ in patterns]
    added = total / 1000 + 1e-9
    model = VoteModel(0.0, ({1: 0.0, 0: 0.0, -1: 0.0},) * n_rules)
    for _ in range(rounds if total else 0):
        n_good = sum(g * count for g, (_, count) in zip(good, patterns))
        weights = []
        for i in range(n_rules):
            seen = {vote: [added, added] for vote in (1, 0, -1)}
            for g, (votes, count) in zip(good, patterns):
                seen[votes[i]][0] += g * count
                seen[votes[i]][1] += (1 - g) * count
            odds = {v: math.log(a / (n_good + 3 * added) * (total - n_good + 3 * added) / b) for v, (a, b) in seen.items()}
            weights.append({1: max(0.0, odds[1]), 0: odds[0], -1: min(0.0, odds[-1])})
        model = VoteModel(math.log((n_good + added) / (total - n_good + added)), tuple(weights))
        good = [
            1 / (1 + math.exp(-max(-500.0, model.prior + sum(w[v] for w, v in zip(model.weights, votes)))))
            for votes, _ in patterns
        ]
    return model


def fit_quality(counted: DataFrame) -> VoteModel:
    """The model for texts with counts (``with_counts``); those that fail the base rules don't take part."""
    votes = [rule.vote().alias(rule.name) for rule in RULES]
    rows = counted.where(~base_failed()).groupBy(*votes).count().collect()
    return fit_votes([(tuple(row)[:-1], row["count"]) for row in rows])


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are long enough, not repetitive and probably good.

    Null and empty texts go. Repeated rows are judged alike. Texts are read twice, for the
    model and for the filter, and never shuffled.
    """
    counted = with_counts(docs, text_column)
    model = fit_quality(counted)
    return counted.where(~base_failed() & (model.probability() >= KEEP_PROBABILITY)).select("row.*")


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, the counts, every rule's vote (1, -1 or 0),
    base_failed, the quality probability and kept."""
    counted = with_counts(docs.select(id_column, text_column), text_column)
    counts = [name for name in counted.columns if name != "row"]
    counted = stage(counted.select(F.col("row")[id_column].alias(id_column), *counts), "text-counts")
    model = fit_quality(counted)
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in RULES)).alias("votes")
    scored = counted.select("*", votes, base_failed().alias("base_failed"), model.probability().alias("quality"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
