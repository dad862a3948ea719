"""Document quality rules combined by weak supervision, using only built-in DataFrame functions.

Each rule votes for a document, against it, or abstains. No labels are needed: expectation
maximisation (Dawid and Skene, 1979) uses the agreement between rules to estimate how each votes on
good and bad documents. Documents are filtered on their posterior probability of being good, so a
single unreliable rule can't reject one.

The model can't distinguish documents with identical votes. The corpus is therefore aggregated to a
count per vote pattern, giving at most ``3 ** len(rules)`` rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.frames import (
    select_id_and_text,
    let,
    sigmoid,
    text_hash,
    exclude_documents,
)
from wickwork.llm.words import WORD_PATTERN, tokenize_column
from wickwork.session import truncate_lineage

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)
MAX_RULES = 12
_WINDOW_WORDS = 5

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = (
    *("the", "be", "to", "of", "and", "that", "have", "with", "in", "is"),
    *("le", "la", "les", "de", "des", "et", "un", "est"),
    *("der", "die", "das", "und", "ist", "mit", "den"),
    *("el", "que", "y", "en", "los", "se"),
)

# Vote pseudo-counts for good documents, mirrored for bad ones. They encode the prior that rules
# are better than random, and prevent label switching on a small or entirely clean corpus.
_PRIOR_VOTES = {FOR: 8.0, ABSTAIN: 12.0, AGAINST: 0.5}
_PRIOR_GOOD, _PRIOR_BAD = 4.0, 1.0

Votes = tuple[int, ...]


class Rule(NamedTuple):
    """A pair of SQL predicates on ``text_statistics`` columns. Abstains if neither is true."""

    name: str
    against: str = "false"
    in_favour: str = "false"

    @property
    def is_two_sided(self) -> bool:
        """Whether the rule can vote both ways, in which case an abstention is uninformative."""
        return "false" not in (self.against, self.in_favour)

    def vote(self) -> Column:
        """Return a column with the rule's vote for each row."""
        against = F.when(F.expr(self.against), AGAINST)
        return against.when(F.expr(self.in_favour), FOR).otherwise(ABSTAIN)


DEFAULT_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule(
        "letters",
        "n_letters + n_digits < 0.7 * word_chars",
        "n_letters >= 0.9 * word_chars",
    ),
    Rule("digits", "n_digits > 0.5 * word_chars"),
    Rule("clutter", "n_clutter > 0.25 * n_words", "n_clutter <= 0.05 * n_words"),
    Rule("shouting", "n_capitals > 0.5 * n_letters"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule(
        "function_words",
        "n_function_words = 0 AND n_words >= 50",
        "n_function_words >= 2",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.2 * n_words"),
    Rule("stutter", "n_stutters > 0.25 * n_words"),
    Rule("variety", "n_distinct_words < 0.9 * pow(n_words, 0.85)"),
)
DEFAULT_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities for good and bad documents."""

    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each vote, per rule."""
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        prior, accuracies = self.good_share, []
        for good, bad in zip(self.on_good, self.on_bad, strict=True):
            p_correct = prior * good[FOR] + (1 - prior) * bad[AGAINST]
            p_incorrect = prior * good[AGAINST] + (1 - prior) * bad[FOR]
            accuracies.append(p_correct / (p_correct + p_incorrect))
        return accuracies


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    reject_condition: str = DEFAULT_REJECT_CONDITION,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``text_statistics`` with ``votes``, ``p_good``, ``base_failed`` and ``kept`` added.

    ``kept`` is true if ``p_good`` is at least ``min_probability``, unless the row matches the SQL
    predicate ``reject_condition``. Null and empty texts have no words and are rejected by default.
    Texts are never truncated. Duplicate rows and rows with null ids are each counted and returned.
    Extra columns are ignored, and empty input gives an empty result.

    Raises:
        ValueError: If the number of rules is not between 1 and ``MAX_RULES``. The limit bounds the
            number of vote patterns collected to the driver.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    votes_df = truncate_lineage(text_statistics(docs)).withColumn("votes", votes)
    count_rows = sorted(votes_df.groupBy("votes").count().collect())
    pattern_counts = {tuple(pattern): n_docs for pattern, n_docs in count_rows}
    model = fit_label_model(pattern_counts, [rule.is_two_sided for rule in rules])

    log_odds = F.lit(model.prior_log_odds)
    for rule, log_ratios in zip(rules, model.evidence(), strict=True):
        vote_weights = F.lit([log_ratios[vote] for vote in VOTES])
        log_odds += F.get(vote_weights, F.col("votes")[rule.name] - AGAINST)
    scored_df = votes_df.withColumns(
        {"p_good": sigmoid(log_odds), "base_failed": F.expr(reject_condition)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Drop rows rejected by ``evaluate_quality_rules``, keeping other texts with the same id."""
    return exclude_documents(
        docs, evaluate_quality_rules(docs, rules).filter("NOT kept")
    )


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    two_sided: Sequence[bool],
    tolerance: float = 1e-6,
) -> LabelModel:
    """Fit the model to document counts per vote pattern, running EM until posteriors converge."""
    p_good = {votes: 0.3 ** votes.count(AGAINST) for votes in pattern_counts}
    while True:
        good_counts = {
            votes: n_docs * p_good[votes] for votes, n_docs in pattern_counts.items()
        }
        bad_counts = {
            votes: n_docs - good_counts[votes]
            for votes, n_docs in pattern_counts.items()
        }
        n_total = sum(pattern_counts.values()) + _PRIOR_GOOD + _PRIOR_BAD
        probs = (
            _estimate_vote_probabilities(good_counts, bad_counts, *rule)
            for rule in enumerate(two_sided)
        )
        model = LabelModel(
            (sum(good_counts.values()) + _PRIOR_GOOD) / n_total,
            *zip(*probs, strict=True),
        )
        previous, p_good = p_good, _compute_posteriors(model, pattern_counts)
        if all(
            abs(p_good[votes] - previous[votes]) < tolerance for votes in pattern_counts
        ):
            return model


def _estimate_vote_probabilities(
    good_counts: Mapping[Votes, float],
    bad_counts: Mapping[Votes, float],
    rule_index: int,
    two_sided: bool,
) -> list[dict[int, float]]:
    """Estimate a rule's vote probabilities for good and bad documents from expected counts."""
    class_counts = [
        {vote: _PRIOR_VOTES[sign * vote] for vote in VOTES} for sign in (1, -1)
    ]
    for counts, weights in zip(class_counts, (good_counts, bad_counts), strict=True):
        for votes, weight in weights.items():
            counts[votes[rule_index]] += weight

    def normalize(counts: Mapping[int, float]) -> dict[int, float]:
        pooled = class_counts if two_sided else [counts]
        p_abstain = sum(c[ABSTAIN] for c in pooled) / sum(
            sum(c.values()) for c in pooled
        )
        scale = (1 - p_abstain) / (counts[FOR] + counts[AGAINST])
        return {
            ABSTAIN: p_abstain,
            FOR: scale * counts[FOR],
            AGAINST: scale * counts[AGAINST],
        }

    return [normalize(counts) for counts in class_counts]


def _compute_posteriors(
    model: LabelModel, pattern_counts: Mapping[Votes, int]
) -> dict[Votes, float]:
    log_ratios, posteriors = model.evidence(), {}
    for votes in pattern_counts:
        log_odds = model.prior_log_odds + sum(map(dict.get, log_ratios, votes))
        posteriors[votes] = (1 + math.tanh(log_odds / 2)) / 2
    return posteriors


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts used by the rules, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_words``, ``n_distinct_words``, and ``n_function_words``: distinct ``FUNCTION_WORDS``.
    - ``n_stutters``: words equal to the previous word.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_lines``, and ``n_dup_lines``: lines that duplicate an earlier line.
    - ``word_chars``, ``n_letters``, ``n_capitals``, ``n_digits``, ``n_symbols``: characters in
      ``#*$%&|<>``, and ``n_clutter``: characters other than letters, digits or common punctuation.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most text is lowercase letters and whitespace, so strip those before counting other classes.
    remainder = F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    nested_df = select_id_and_text(docs).select(
        "doc_id",
        text_hash().alias("text_hash"),
        let(tokenize_column(text), _word_counts).alias("words"),
        let(lines, _line_counts).alias("lines"),
        let(remainder, _character_counts).alias("characters"),
    )
    counts_df = nested_df.select(
        "doc_id", "text_hash", "words.*", "lines.*", "characters.*"
    )
    counts_df = counts_df.withColumn("n_letters", F.expr("word_chars - n_others")).drop(
        "n_others"
    )
    return counts_df.select(*(F.col(name).cast("long") for name in counts_df.columns))


def _word_counts(words: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    return let(
        F.array_distinct(words),
        lambda distinct: F.struct(
            F.size(words).alias("n_words"),
            F.size(distinct).alias("n_distinct_words"),
            F.size(F.array_intersect(distinct, F.lit(list(FUNCTION_WORDS)))).alias(
                "n_function_words"
            ),
            F.size(consecutive_repeats).alias("n_stutters"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Only n-grams with matching hashes are compared as text."""

    def ngram_at(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash into the high bits and the position into the low bits to sort by both.
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 31) + start
        )
        candidates = _filter_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 31)
        )
        ngrams = F.transform(
            candidates, lambda entry: ngram_at(F.pmod(entry, 2**31).cast("int"))
        )
        starts = F.sort_array(
            _filter_duplicate_entries(ngrams, lambda entry: entry.text).start
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(let(starts, _count_covered_words))

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes)
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def _window_hashes(singles: Column) -> Column:
    """Hash each 5-gram by combining unigram hashes into bigram, 4-gram, then 5-gram hashes."""

    def combine(left: Column, right: Column, n_left: int, n_right: int) -> Column:
        n_windows = F.size(right) - n_left
        return F.zip_with(
            F.slice(left, 1, n_windows),
            F.slice(right, n_left + 1, n_windows),
            lambda left_hash, right_hash: F.shiftleft(left_hash, n_right).bitwiseXOR(
                right_hash
            ),
        )

    fourgrams = let(
        combine(singles, singles, 1, 1), lambda bigrams: combine(bigrams, bigrams, 2, 2)
    )
    return let(fourgrams, lambda hashes: combine(hashes, singles, 4, 1))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose ``key`` occurs more than once. Entries must sort by that key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)


def _line_counts(lines: Column) -> Column:
    n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def _character_counts(text: Column) -> Column:
    def count_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"{char_class}+", ""))

    return F.struct(
        count_excluding(r"[^#*$%&|<>]").alias("n_symbols"),
        count_excluding(r"\P{Lu}").alias("n_capitals"),
        count_excluding(r"\P{N}").alias("n_digits"),
        count_excluding(r"[\p{L}\p{M}]").alias("n_others"),
        count_excluding(r"""[\p{L}\p{M}\p{N}.,;:?'"()’-]""").alias("n_clutter"),
    )
