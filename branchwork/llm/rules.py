"""Rule-based quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes positive, votes negative or abstains. No labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from the agreement between rules, as in Ratner et al.,
"Data Programming" (2016). A text's score is its posterior probability of being high quality, so a single unreliable
rule cannot override the others and reject it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from branchwork.llm.corpus import select_id_and_text
from branchwork.sources.folders import materialize

_SPACE = r"\x20\x09-\x0D"

# Common function words in English, French, German and Spanish.
STOP_WORDS = """
    a and as for in is it of on that the to was with
    dans de des du en est et la le les pour que qui un une
    das dem den der die ein ist mit nicht und von zu
    con del el las los para por se una y
""".split()

# Metrics computed by counting regex matches.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_odd_endings": rf"""[\p{{Punct}}&&[^.,;:?'")]](?![^{_SPACE}])""",
    "n_mark_runs": r"""[\p{Punct}&&[^.,'"()]]{2,}""",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_clause_joints": r"[.,;:!?](?<=\p{L}.)\s\p{L}",
}


@dataclass(frozen=True)
class Rule:
    """SQL predicates over :func:`compute_text_metrics` for a negative or positive vote. ``against`` takes precedence."""

    against: str = "false"
    in_favour: str = "false"

    @property
    def vote(self) -> Column:
        return expr(
            f"CASE WHEN {self.against} THEN -1 WHEN {self.in_favour} THEN 1 ELSE 0 END"
        )


# The absence of a single defect is weak evidence, so only rules that detect prose cast positive votes.
RULES = {
    "word_endings": Rule(
        "n_odd_endings > 0.25 * n_words", "n_odd_endings < 0.05 * n_words"
    ),
    "stop_words": Rule(
        "n_words >= 50 AND n_stop_words < 0.02 * n_words",
        "n_stop_words > 0.08 * n_words",
    ),
    "clauses": Rule(
        "n_words >= 50 AND n_clause_joints < 0.02 * n_words",
        "n_clause_joints > 0.05 * n_words",
    ),
    "closed_lines": Rule(
        "n_closed_lines < 0.3 * n_lines", "n_closed_lines > 0.7 * n_lines"
    ),
    "vocabulary": Rule(
        "n_distinct_words < 0.6 * pow(n_words, 0.85)",
        "n_distinct_words > pow(n_words, 0.88)",
    ),
    "length": Rule("n_words < 10"),
    "word_length": Rule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "lone_characters": Rule("n_lone_characters > 0.3 * n_words"),
    "mark_runs": Rule("n_mark_runs > 0.2 * n_words"),
    "capitals": Rule("n_capital_runs > 0.3 * n_words"),
    "stutter": Rule("n_stutters > 0.2 * n_words"),
    "repeated_phrases": Rule("n_repeat_words > 0.2 * n_words"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
}

# Prior rule accuracy (also the EM starting value) and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.75, 8

# The default rules produce at most 3 ** 5 * 2 ** 9 distinct vote patterns, regardless of corpus size.
MAX_VOTE_PATTERNS = 200_000


@dataclass(frozen=True)
class LabelModel:
    """The class prior for high-quality texts and the estimated accuracy of each rule."""

    good_share: float
    accuracies: Sequence[float]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        return sum(
            (vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)),
            _logit(self.good_share),
        )


def score_with_rules(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return each row's :func:`compute_text_metrics`, failed rule names (``objections``) and posterior ``quality``.

    Rule accuracies are fitted on the vote pattern counts of all rows. If every rule abstains, the text's quality is
    the estimated class prior. Null and empty texts have no words, and long texts are not truncated. Duplicate rows
    and null IDs are preserved, extra columns are ignored, and empty input returns no rows.
    """
    metrics = materialize(compute_text_metrics(documents))
    votes = [rule.vote for rule in rules.values()]
    pattern_counts = metrics.groupBy(array(*votes)).count().head(MAX_VOTE_PATTERNS + 1)
    if len(pattern_counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"These rules vote in more than {MAX_VOTE_PATTERNS} different ways."
        )
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in sorted(pattern_counts)}, len(rules)
    )
    failed_rules = array_compact(
        array(*(when(rule.vote < 0, name) for name, rule in rules.items()))
    )
    quality = 1 / (1 + F.exp(-model.log_odds(votes)))
    return metrics.select(
        "*", failed_rules.alias("objections"), quality.alias("quality")
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model with EM, given the number of texts with each vote pattern.

    Accuracies are clamped to at least 0.5, which also determines which of the two latent classes is the positive one.
    """
    model = LabelModel(0.5, [_PRIOR_ACCURACY] * num_rules)
    for _ in range(max_iterations):
        positive_count, correct_votes, total_votes = (
            1.0,
            [_PRIOR_ACCURACY * _PRIOR_VOTES] * num_rules,
            [_PRIOR_VOTES] * num_rules,
        )
        for votes, count in pattern_counts.items():
            posterior = 1 / (1 + exp(-model.log_odds(votes)))
            positive_count += count * posterior
            for rule_idx, vote in enumerate(votes):
                if vote:
                    correct_votes[rule_idx] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
                    total_votes[rule_idx] += count
        accuracies = [
            max(correct / total, 0.5)
            for correct, total in zip(correct_votes, total_votes)
        ]
        max_delta = max(
            abs(new - old) for new, old in zip(accuracies, model.accuracies)
        )
        model = LabelModel(
            positive_count / (sum(pattern_counts.values()) + 2), accuracies
        )
        if max_delta < 1e-7:
            break
    return model


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute the text metrics used by the rules. All are computed per row, so no shuffle is needed.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    ``word_chars`` counts the characters in words, ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    words = array_remove(split("text", f"[{_SPACE}]+"), "")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    tokenized = select_id_and_text(documents).select(
        "*", words.alias("words"), lines.alias("lines")
    )
    tokenized = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    tokenized = tokenized.withColumn(
        "phrases",
        transform(_sliding_windows("hashes", 5), lambda ngram: xxhash64(ngram)),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in _PATTERNS.items()
        },
        "n_distinct_words": size(array_distinct("hashes")),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_lone_characters": size(
            F.filter("words", lambda word: octet_length(word) == 1)
        ),
        "n_stutters": size(
            F.filter(_sliding_windows("hashes", 2), lambda pair: pair["0"] == pair["1"])
        ),
        "n_repeat_words": _repeated_ngram_coverage("phrases", 5),
        "n_lines": size("lines"),
        "n_closed_lines": size(F.filter("lines", _ends_a_sentence)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    return tokenized.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _ends_a_sentence(line: Column) -> Column:
    return right(line, lit(6)).rlike(r"""[\p{L}\p{N})"'][.!?…。]["')]?\s*$""")


def _sliding_windows(array_col: str, width: int) -> Column:
    num_windows = greatest(size(array_col) - width + 1, lit(0))
    return arrays_zip(
        *(F.slice(array_col, offset + 1, num_windows) for offset in range(width))
    )


def _repeated_ngram_coverage(ngrams_col: str, width: int) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once.

    N-grams are sorted so that duplicates are adjacent. The sort is skipped for texts with no repeated n-gram.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, idx: (
                ngram["phrase"] == get(sorted_ngrams, idx - 1)["phrase"]
            )
            | (ngram["phrase"] == get(sorted_ngrams, idx + 1)["phrase"]),
        )["start"]

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        covered = acc["covered"] + least(start - acc["last"], lit(width))
        return struct(covered.alias("covered"), start.alias("last"))

    indexed_ngrams = transform(
        ngrams_col,
        lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
    )
    # Bind the sorted n-grams to a lambda argument so the sort runs once rather than on every neighbour lookup.
    starts = sort_array(
        transform(array(sort_array(indexed_ngrams)), find_repeated_starts)[0]
    )
    initial_state = struct(lit(0).alias("covered"), lit(-width).alias("last"))
    all_distinct = size(array_distinct(ngrams_col)) == size(ngrams_col)
    return when(all_distinct, 0).otherwise(
        aggregate(starts, initial_state, accumulate_coverage)["covered"]
    )


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))
