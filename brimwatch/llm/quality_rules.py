"""Weakly supervised quality filtering using only native Spark expressions.

Requiring a document to pass every heuristic lets the least accurate heuristic dominate. Instead, each rule is a
labeling function that votes "good" or "bad", or abstains. Expectation-maximisation estimates each rule's accuracy
from the agreement between rules, without labeled data (Dawid and Skene 1979, Ratner et al. 2016), and each document
is scored by the posterior probability that it is good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import prevent_pushdown
from brimwatch.llm.corpus import add_document_keys
from brimwatch.session import materialize

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it was for on are as with be at by this from have or not".split(),
    *"de la le les des et en un une du que qui dans est pour pas par sur avec".split(),
    *"der die das und den dem von zu mit ist im sich auf für nicht ein eine als".split(),
    *"el los las y del se por con no una para es al su".split(),
)

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_WORD = r"\S+"
# These runs make up most of a text. Collapsing each to one letter leaves the other patterns' match counts unchanged.
_LOWER_CASE_RUN = r"\p{Ll}[\p{Ll} ]*\p{Ll}"
_SYMBOL = r"[#*$%&|<>]"
_WORD_WITHOUT_LETTER = r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)"
_SENTENCE_END_AT_EOL = r"""[.?。]["')”»]*+[ \t\r]*+(?:\n|\z)"""
_REPEAT_WINDOW = 5

# With three possible votes per rule, this bounds the table of vote patterns at 531,441 rows.
_MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over the columns of `compute_text_signals`. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", bad="n_words < 10"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule("symbols", bad="n_symbols > 0.25 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    Rule("real_words", bad="n_letterless_words > 0.2 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule(
        "stop_words",
        bad="n_words >= 20 AND n_stop_words < 0.05 * n_words",
        good="n_stop_words > 0.2 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentence_lines < 0.25 * n_lines",
        good="n_sentence_lines > 0.8 * n_lines",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", bad="n_repeat_words > 0.15 * n_words"),
    Rule("vocabulary", bad="n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)"),
)


def _filter_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. The array must be sorted by `key`."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(sorted_items, index - 1))) | (
            key(item) == key(F.get(sorted_items, index + 1))
        )

    return F.filter(sorted_items, is_duplicate)


def _add_repeat_word_count(tokenized_df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by repeated n-grams in each text, without a shuffle.

    Each n-gram is packed into a long for sorting, with its hash in the upper 32 bits and its position in the lower.
    Only the few n-grams that share a hash are expanded to strings and compared exactly.
    """
    words, starts = F.col("words"), F.col("starts")
    last_start = F.size(words) - _REPEAT_WINDOW

    def get_ngram(pos: Column) -> list[Column]:
        return [
            words[pos],
            *(words[pos + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def pack_ngram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos)

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        )

    packed_ngrams = F.when(
        last_start > 0,
        F.sort_array(F.transform(F.sequence(F.lit(0), last_start), pack_ngram)),
    )
    candidates = F.transform(
        _filter_duplicate_keys(F.col("numbers"), lambda x: F.shiftright(x, 32)),
        unpack_ngram,
    )
    increments = F.transform(
        starts,
        lambda pos, index: F.least(
            pos - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW)
        ),
    )
    return (
        # No prevent_pushdown here: a projection uses codegen for the sort, while a generator would box every value.
        tokenized_df.withColumn("numbers", packed_ngrams)
        .withColumn("suspects", prevent_pushdown(F.sort_array(candidates)))
        .withColumn(
            "starts",
            prevent_pushdown(
                F.sort_array(
                    _filter_duplicate_keys(
                        F.col("suspects"), lambda ngram: ngram.text
                    ).at
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(increments, F.lit(0), lambda acc, x: acc + x), F.lit(0)
            ),
        )
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `record` and the following counts over each full text. Words are split on ASCII whitespace.

    | Column | Counts |
    | --- | --- |
    | `n_words`, `n_distinct_words`, `n_stop_words`, `n_letterless_words` | words |
    | `word_chars`, `n_letters`, `n_capitals`, `n_symbols` | code points in words; symbols are `#*$%&\\|<>` |
    | `n_lines`, `n_sentence_lines` | non-blank lines; those that end a sentence |
    | `n_dup_lines` | non-blank lines that duplicate an earlier line |
    | `n_repeat_words` | words in 5-grams that occur at least twice, including the first occurrence |
    """
    words, lines = F.col("words"), F.col("lines")
    tokenized_df = (
        add_document_keys(docs)
        .withColumn(
            "words", prevent_pushdown(F.regexp_extract_all("text", F.lit(_WORD), 0))
        )
        .withColumn(
            "lines",
            prevent_pushdown(
                F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
            ),
        )
        .withColumn(
            "outline", prevent_pushdown(F.regexp_replace("text", _LOWER_CASE_RUN, "a"))
        )
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("outline", F.lit(pattern))

    word_chars = F.length(F.concat_ws("", words))
    signals = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
        "n_letterless_words": count_matches(_WORD_WITHOUT_LETTER),
        "word_chars": word_chars,
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_symbols": count_matches(_SYMBOL),
        "n_lines": F.size(lines),
        "n_sentence_lines": count_matches(_SENTENCE_END_AT_EOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    signal_columns = (count.cast("long").alias(name) for name, count in signals.items())
    return _add_repeat_word_count(tokenized_df).select(
        "doc_id", "record", *signal_columns
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the estimated accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    def evidence(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the posterior log odds that a document is good, given its votes as integers or an array column."""
        weighted_votes = (
            votes[index] * _log_odds(accuracy)
            for index, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _log_odds(self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count of each vote pattern.

    Every estimate starts from a prior of 0.8 with a pseudocount of ten documents. Rule accuracies are clipped to
    [0.5, 0.99], which prevents the two classes from switching labels or collapsing into one.
    """
    prior, pseudocount = 0.8, 10

    def estimate_rate(successes: float, total: float, floor: float) -> float:
        return min(
            max((successes + prior * pseudocount) / (total + pseudocount), floor), 0.99
        )

    model = LabelModel(prior, (prior,) * n_rules)
    for _ in range(max_iter):
        n_good, n_correct, n_votes = 0.0, [0.0] * n_rules, [0] * n_rules
        for votes, count in pattern_counts.items():
            expected_good = count / (1 + math.exp(-model.evidence(votes)))
            n_good += expected_good
            for index, vote in enumerate(votes):
                if vote:
                    n_correct[index] += (
                        expected_good if vote > 0 else count - expected_good
                    )
                    n_votes[index] += count
        accuracies = tuple(
            estimate_rate(*counts, floor=0.5) for counts in zip(n_correct, n_votes)
        )
        model, previous = (
            LabelModel(
                estimate_rate(n_good, sum(pattern_counts.values()), floor=0.01),
                accuracies,
            ),
            model,
        )
        if (
            math.dist(
                (model.good_share, *accuracies),
                (previous.good_share, *previous.accuracies),
            )
            < 1e-9
        ):
            break
    return model


def _apply_rules(
    signals_df: DataFrame, rules: Sequence[Rule], min_probability: float
) -> tuple[DataFrame, LabelModel]:
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"Give between 1 and {_MAX_RULES} rules")
    votes_df = materialize(signals_df).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    model = fit_label_model(dict(pattern_counts), len(rules))

    rule_names = F.array(*(F.lit(rule.name) for rule in rules))
    scored_df = votes_df.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE),
            "probability": 1 / (1 + F.exp(-model.evidence(F.col("votes")))),
            "objections": F.array_join(
                F.filter(rule_names, lambda _, index: F.col("votes")[index] < 0), ","
            ),
        }
    )
    return (
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
        ),
        model,
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Score each row of `docs`, and return the results with the label model fitted on all rows.

    Each result has `doc_id`, the `BASE_SIGNALS`, `base_failed`, `kept`, the posterior `probability` of being
    good, and `objections`, the names of the rules that voted "bad". A document is kept if it does not match
    `BASE_FAILURE` and its probability is at least `min_probability`. The texts are read once and not shuffled.

    A null or empty text has no words and fails. Long texts are not truncated. Duplicate rows and rows with a
    null id are scored like any other row. Extra columns are ignored. Empty input returns no rows.
    """
    scored_df, model = _apply_rules(
        compute_text_signals(docs).drop("record"), rules, min_probability
    )
    return (
        scored_df.select(
            "doc_id", *BASE_SIGNALS, "base_failed", "kept", "probability", "objections"
        ),
        model,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns unchanged.

    Rows are materialized to shared storage alongside their signals while the model is fitted, which avoids a join.
    """
    scored_df, _ = _apply_rules(compute_text_signals(docs), rules, min_probability)
    return scored_df.filter("kept").select("record.*")
