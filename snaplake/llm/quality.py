"""Quality filtering with weak supervision.

Labeling rules vote that a document is good or bad, or abstain. Expectation-maximisation estimates
each rule's accuracy from rule agreement alone, as in Ratner et al., "Data Programming" (2016).
Documents are then scored by their posterior probability of being good, so a single failed rule
does not necessarily reject a document.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from snaplake.llm.frames import store
from snaplake.llm.signals import text_signals
from snaplake.workspace import collect_bounded

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
# Smoothing prior: each rule starts with this many pseudo-votes at this accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
# Rules are not truly independent, so clip accuracies to stop one rule from overriding the rest.
ACCURACY_RANGE = (0.5, 0.99)
MAX_ITERATIONS, TOLERANCE = 500, 1e-9
MAX_RULES = 12


def make_labeling_rule(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a labeling rule that abstains unless one of its conditions is true."""
    always_false = lit(False)
    vote = when(always_false if bad is None else bad, BAD).when(
        always_false if good is None else good, GOOD
    )
    return vote.otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default labeling rules for prose, defined on the `text_signals` columns."""

    def per_word(signal: str) -> Column:
        return try_divide(signal, "n_words")

    plain_ratio, stop_ratio, sentence_ratio = map(
        per_word, ("n_plain_words", "n_stop_words", "n_sentences")
    )
    return {
        "plain_words": make_labeling_rule(
            good=plain_ratio >= 0.9, bad=plain_ratio < 0.7
        ),
        "stop_words": make_labeling_rule(good=stop_ratio >= 0.1, bad=stop_ratio < 0.02),
        "sentence_length": make_labeling_rule(
            good=sentence_ratio.between(0.02, 0.3),
            bad=~sentence_ratio.between(0.005, 0.5),
        ),
        "symbols": make_labeling_rule(bad=per_word("n_symbols") > 0.1),
        "shouting": make_labeling_rule(bad=per_word("n_upper_words") > 0.3),
        "word_length": make_labeling_rule(bad=~per_word("word_chars").between(3, 12)),
        "variety": make_labeling_rule(
            bad=col("n_distinct_words") < 2 * sqrt("n_words")
        ),
        "repeated_phrases": make_labeling_rule(bad=per_word("n_repeat_words") > 0.4),
        "repeated_lines": make_labeling_rule(
            bad=try_divide("n_dup_lines", "n_lines") > 0.4
        ),
    }


class LabelModel(NamedTuple):
    """A fitted label model: the class prior for good documents and the accuracy of each rule."""

    rules: Mapping[str, Column]
    good_share: float
    accuracies: dict[str, float]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        log_odds = lit(float(_logit(self.good_share)))
        for name, rule in self.rules.items():
            log_odds += rule * float(_logit(self.accuracies[name]))
        return 1 / (1 + exp(-log_odds))

    def keeps(self, min_probability: float = MIN_PROBABILITY) -> Column:
        """Return a predicate for rows that pass the base filters and meet `min_probability`."""
        return ~base_failed() & (self.probability() >= min_probability)


def base_failed() -> Column:
    """Return a predicate for texts too short or repetitive to keep, regardless of rule votes."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def fit_label_model(
    signals_df: DataFrame, rules: Mapping[str, Column] | None = None
) -> LabelModel:
    """Fit the label model on all rows, collecting only the vote pattern counts to the driver."""
    rules = rules or default_rules()
    pattern_counts_df = signals_df.groupBy(
        array(*rules.values()).alias("votes")
    ).count()
    rows = sorted(collect_bounded(pattern_counts_df, 3**MAX_RULES, "patterns of votes"))
    votes = np.array([row[0] for row in rows]).reshape(-1, len(rules))
    counts = np.array([row[1] for row in rows], float)

    class_prior = 0.5
    accuracies = np.full(len(rules), PRIOR_ACCURACY)
    for _ in range(MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_logit(class_prior) - votes @ _logit(accuracies))
        )
        correct_votes = expected_good @ (votes == GOOD) + (counts - expected_good) @ (
            votes == BAD
        )
        total_votes = counts @ (votes != ABSTAIN)
        prev_params = np.append(accuracies, class_prior)
        estimates = (correct_votes + PRIOR_VOTES * PRIOR_ACCURACY) / (
            total_votes + PRIOR_VOTES
        )
        accuracies = np.clip(estimates, *ACCURACY_RANGE)
        class_prior = (expected_good.sum() + 1) / (counts.sum() + 2)
        if np.abs(np.append(accuracies, class_prior) - prev_params).max() < TOLERANCE:
            break
    return LabelModel(rules, float(class_prior), dict(zip(rules, accuracies.tolist())))


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's `doc_id`, signals, `base_failed`, `kept`, `probability` and `objections`.

    `objections` lists the rules that voted the document bad. Null and empty texts fail the base
    filters. Duplicate rows are counted separately, and `min_probability` is inclusive.
    """
    signals_df = store(_compute_signals(docs, col("doc_id")), "signals")
    model = fit_label_model(signals_df, rules)
    failed_rules = [when(rule == BAD, name) for name, rule in model.rules.items()]
    return signals_df.select(
        "*",
        base_failed().alias("base_failed"),
        model.keeps(min_probability).alias("kept"),
        model.probability().alias("probability"),
        array_compact(array(*failed_rules)).alias("objections"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns and without shuffling text."""
    signals_df = store(_compute_signals(docs, struct("*").alias("row")), "signals")
    return signals_df.filter(
        fit_label_model(signals_df, rules).keeps(min_probability)
    ).select("row.*")


def _compute_signals(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    signals_df = docs.select(passthrough_col, text_signals("text").alias("signals"))
    return signals_df.select(signals_df.columns[0], "signals.*")


def _logit(p: float | np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))
