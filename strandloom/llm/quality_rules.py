"""Evaluate document quality by weak supervision (Ratner et al. 2016): rules vote or abstain, weighted by accuracy.

No labels are needed. Expectation-maximisation estimates each rule's accuracy from the agreement between rules across
the corpus, so a negative vote from one unreliable rule does not reject a good document. Texts are processed with
native column expressions only.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from strandloom.llm.columns import (
    WORD,
    nest_extra_columns,
    content_hash,
    bind_once,
    null_to_empty,
    unnest_extra_columns,
    join_results,
    split_words,
)
from strandloom.storage.scratch import materialize

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by this are
    le la les de des du et un une en est que pour dans qui sur
    der die das und den dem von zu mit ist im auf ein eine nicht für
    el los las del y una por con para se no al su es
""".split()

# An alphabetic word, lowercase after its first letter, with at most one punctuation mark on either side.
PLAIN_WORD_PATTERN = r"""^["(¿¡«]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?")»]?$"""

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior on rule accuracy, and the weight of the prior as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_WEIGHT = 10
MAX_ACCURACY = 0.99


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that repeat in the text. Hashes only serve to skip the sort if none do."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, n_words: total + n_words)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(starts, build_ngram)), find_duplicate_starts
                ),
                count_covered_words,
            )
        )
    )


def compute_text_signals(text: Column | str) -> Column:
    """Return a struct of the counts (as longs) that the rules use. All counts are 0 for a null or empty text.

    `n_echo_words` counts consecutive duplicate words, which are excluded from the plain word and stop word counts.
    """
    text = null_to_empty(text)

    def build_signals(
        all_words: Column, deduped_words: Column, lines: Column
    ) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_stop_words": size(
                F.filter(deduped_words, lambda word: word.isin(STOP_WORDS))
            ),
            "n_plain_words": size(
                F.filter(deduped_words, lambda word: word.rlike(PLAIN_WORD_PATTERN))
            ),
            "n_echo_words": size(all_words) - size(deduped_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_from_words(all_words: Column) -> Column:
        deduped_words = F.filter(
            all_words, lambda word, i: ~word.eqNullSafe(get(all_words, i - 1))
        )
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return bind_once(
            deduped_words,
            lambda bound_words: bind_once(
                lines,
                lambda bound_lines: build_signals(all_words, bound_words, bound_lines),
            ),
        )

    return bind_once(split_words(text), compute_from_words)


class Rule(NamedTuple):
    """A labelling function on the ratio of two signals: BAD outside `tolerable`, GOOD in `typical`, else ABSTAIN."""

    part: str
    whole: str
    tolerable: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self, signals: Column) -> Column:
        ratio = try_divide(signals[self.part], signals[self.whole])
        is_typical = ratio.between(*self.typical) if self.typical else lit(False)
        return (
            when(~ratio.between(*self.tolerable), BAD)
            .when(is_typical, GOOD)
            .otherwise(ABSTAIN)
        )


# The absence of one defect says little about the others, so most rules only vote BAD or abstain.
RULES = {
    "plain_words": Rule(
        "n_plain_words", "n_words", tolerable=(0.6, 1), typical=(0.75, 1)
    ),
    "stop_words": Rule(
        "n_stop_words", "n_words", tolerable=(0.03, 0.8), typical=(0.1, 0.6)
    ),
    "word_length": Rule("word_chars", "n_words", tolerable=(2.5, 12)),
    "symbols": Rule("n_symbols", "n_words", tolerable=(0, 0.1)),
    "capitals": Rule("n_capitals", "word_chars", tolerable=(0, 0.3)),
    "echoes": Rule("n_echo_words", "n_words", tolerable=(0, 0.2)),
    "repeated_lines": Rule("n_dup_lines", "n_lines", tolerable=(0, 0.3)),
    "repeated_passages": Rule("n_repeat_words", "n_words", tolerable=(0, 0.2)),
}


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


class LabelModel(NamedTuple):
    """The estimated fraction of good documents and the estimated accuracy of each rule's votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log odds that a document is good, assuming that rule errors are independent."""
        return sum(
            (votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)),
            _logit(self.good_share),
        )


def fit_label_model(
    vote_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_accuracy: float = MAX_ACCURACY,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Run expectation-maximisation to convergence on the document counts for each combination of votes."""
    if not 0.5 <= max_accuracy < 1:
        raise ValueError(
            f"max_accuracy must be at least 0.5 and below 1, got {max_accuracy}"
        )

    def estimate_rate(successes: float, total: float, prior: float) -> float:
        return min(
            (successes + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT), max_accuracy
        )

    model = LabelModel(0.5, (PRIOR_ACCURACY,) * n_rules)
    while True:
        n_good, n_correct, n_votes = 0.0, [0.0] * n_rules, [0] * n_rules
        for votes, count in sorted(vote_counts.items()):
            p_good = (1 + math.tanh(model.log_odds(votes) / 2)) / 2
            n_good += count * p_good
            for rule_index, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[rule_index] += count * (
                        p_good if vote == GOOD else 1 - p_good
                    )
                    n_votes[rule_index] += count
        # Clamp at 0.5 so that a rule that is worse than chance is ignored rather than inverted.
        accuracies = (
            max(estimate_rate(*counts, PRIOR_ACCURACY), 0.5)
            for counts in zip(n_correct, n_votes, strict=True)
        )
        previous = model
        model = LabelModel(
            estimate_rate(n_good, sum(vote_counts.values()), 0.5), tuple(accuracies)
        )
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *model.accuracies),
            )
            < tolerance
        ):
            return model


def evaluate_quality(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    keep_text: bool = True,
    max_accuracy: float = MAX_ACCURACY,
) -> DataFrame:
    """Add `signals` (see `compute_text_signals`), per-rule `votes`, `quality_probability`, `base_failed` and `kept`.

    A document fails the base check if it has fewer than `min_words` words (including null and empty texts), or if more
    than `max_repeat_percent` of its words are in repeated n-grams. Any other document is kept if its probability is at
    least `min_probability`. A rule abstains when its ratio is undefined. All rows, including duplicates, contribute to
    the accuracy estimates. These are capped at `max_accuracy`, so that inherently correlated rules do not each gain
    enough weight to reject a document on their own.

    Signals are computed once and materialized, along with the texts unless `keep_text` is False. Only the count for
    each combination of votes is shuffled and collected, which is at most `3 ** len(rules)` rows.
    """
    signals_df = documents.withColumn("signals", compute_text_signals("text"))
    signals = col("signals")
    signals_df = materialize(
        signals_df if keep_text else signals_df.drop("text"), "signals"
    )
    votes_df = signals_df.withColumn(
        "votes",
        struct(*(rule.vote(signals).alias(name) for name, rule in rules.items())),
    )
    vote_counts = {
        tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(vote_counts, len(rules), max_accuracy)
    probability = 1 / (
        1 + exp(-lit(model.log_odds([col("votes")[name] for name in rules])))
    )
    is_repetitive = (
        100 * signals["n_repeat_words"] > max_repeat_percent * signals["n_words"]
    )
    base_failed = (signals["n_words"] < min_words) | is_repetitive
    is_kept = ~base_failed & (probability >= min_probability)
    return votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": is_kept,
        }
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Only the signals are materialized, not the texts."""
    texts = documents.select("doc_id", content_hash("text").alias("edition"), "text")
    results = (
        evaluate_quality(texts, keep_text=False, **options)
        .select("doc_id", "edition", "kept")
        .distinct()
    )
    return unnest_extra_columns(
        join_results(nest_extra_columns(documents), results).where("kept"), documents
    )
