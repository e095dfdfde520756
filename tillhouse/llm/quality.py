"""Evaluate quality rules in one pass, producing a ledger of per-document metrics with one failure bit per rule.

Policies are bitmasks over the failure bits. Evaluating a new policy or running a rule ablation reads only the stored
ledger, without rescanning the texts. Most rules follow Rae et al. (2021) and Raffel et al. (2020).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import nest_documents, unnest_documents, split_on_whitespace
from tillhouse.operators.frames import explode_records

#: Size of the word n-grams used to detect repeated passages within a document.
REPEAT_WINDOW = 8

#: Common English insults.
ABUSIVE_WORDS = "asshole bastard bitch disgusting dumbass idiot imbecile jerk loser moron pathetic scum stupid worthless".split()


@dataclass(frozen=True)
class QualityRule:
    """A failure condition on a document's metrics. Stored ledgers depend on ``bit``, so it must never be reused."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "n_symbols > 2 AND 10 * n_symbols > n_words"),
    QualityRule(
        3, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 40 * n_lines"
    ),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
    ),
    QualityRule(5, "few_letters", "2 * n_letters < word_chars"),
    QualityRule(6, "shouting", "2 * n_capitals > n_letters"),
    QualityRule(7, "stuttering", "100 * n_echoed_words > 30 * n_words"),
    QualityRule(8, "few_sentences", "100 * n_closed_lines < 12 * n_lines"),
    QualityRule(9, "abusive_words", "n_abusive_words > 0"),
    QualityRule(
        10,
        "frequent_insults",
        "n_abusive_words > 1 AND 500 * n_abusive_words > n_words",
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Each version is immutable so that its results are reproducible."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Sequence[QualityRule] = RULES) -> int:
        """Return the bitmask of the enforced rules."""
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return sum({1 << bit_by_name[name] for name in self.enforced})

    def keeps(self, rules: Sequence[QualityRule] = RULES) -> Column:
        """Return a predicate that is true for ledger rows that pass all enforced rules."""
        return F.col("failed_bits").bitwiseAND(self.mask(rules)) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_passages"))
JUNK_ONLY_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.enforced,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
#: Also rejects abusive text. Allows one insult, or a few in a long text, since these may be quoted or harmless.
STANDARD_POLICY = QualityPolicy(
    "standard-2", (*JUNK_ONLY_POLICY.enforced, "frequent_insults")
)
#: Also rejects lists, code and any text that uses or quotes an insult.
STRICT_POLICY = QualityPolicy(
    "strict-1", (*JUNK_ONLY_POLICY.enforced, "few_sentences", "abusive_words")
)
POLICIES = (BASE_POLICY, JUNK_ONLY_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _evaluate_once(rows: DataFrame, values: Mapping[str, Column | str]) -> DataFrame:
    """Add columns through a generator so that Spark does not inline them into every filter and lambda using them."""
    record = {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in values.items()
    }
    return rows.select("*", explode_records([record]))


def _count_unmatched_chars_sql(pattern: str) -> str:
    return rf"length(regexp_replace(text, r'{pattern}', ''))"


def _compute_metrics(documents: DataFrame) -> DataFrame:
    """Return each input row as a ``document`` struct, followed by its metric columns."""
    texts = nest_documents(documents).withColumn(
        "text", F.coalesce("document.text", F.lit(""))
    )
    lines = r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
    ngram_pattern = " ".join(["[^ ]++"] * REPEAT_WINDOW)
    ngrams = f"regexp_extract_all(concat_ws(' ', words), '(?<![^ ])(?=({ngram_pattern}))[^ ]++ ')"
    # Sorting makes equal n-grams adjacent. Only the few texts that contain a duplicate n-gram need it.
    sorted_ngrams = """CASE WHEN size(array_distinct(windows)) < size(windows)
        THEN sort_array(transform(windows, (words, start) -> struct(words AS words, start AS start))) END"""
    repeat_starts = """sort_array(filter(
        sorted, (window, i) -> window.words IN (get(sorted, i - 1).words, get(sorted, i + 1).words)
    ).start)"""
    steps = (
        {"words": split_on_whitespace("text"), "lines": lines},
        {"windows": ngrams},
        {"sorted": sorted_ngrams},
    )
    preprocessed = reduce(_evaluate_once, (*steps, {"starts": repeat_starts}), texts)
    newly_covered = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, start - get(starts, i - 1)))"
    normalized_word = """lower(btrim(word, '.,!?;:"()'))"""
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_unmatched_chars_sql("[^#*$%&|<>]+"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"coalesce(aggregate({newly_covered}, 0, (total, words) -> total + words), 0)",
        "n_lines": "size(lines)",
        "n_closed_lines": r"""size(filter(lines, line -> right(line, 8) RLIKE r'[.!?。！？"”»]\s*$'))""",
        "n_letters": "length(text) - " + _count_unmatched_chars_sql(r"[\p{L}\p{M}]+"),
        "n_capitals": _count_unmatched_chars_sql(r"\P{Lu}+"),
        "n_echoed_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_abusive_words": f"size(filter(words, word -> {normalized_word} IN {tuple(ABUSIVE_WORDS)}))",
    }
    metrics = _evaluate_once(
        preprocessed, {name: f"bigint({expr})" for name, expr in metric_exprs.items()}
    )
    return metrics.select("document", *metric_exprs)


def apply_rules(metrics: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Compute ``failed_bits`` from the metrics alone, so that new rules can be backfilled into a stored ledger."""
    bits = [rule.bit for rule in rules]
    if len(set(bits) & set(range(63))) < len(bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    failure_exprs = (f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)
    return metrics.withColumn("failed_bits", F.expr(" | ".join(["0L", *failure_exprs])))


def build_ledger(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failed_bits`` for each row, including duplicates.

    Words are split on ASCII whitespace, and only lines containing a word are counted. Null or empty text has all-zero
    metrics and fails ``too_short``. A rule whose condition evaluates to null passes. No shuffle is required.
    """
    return (
        apply_rules(_compute_metrics(documents), rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def filter_by_policy(
    documents: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the input rows that pass ``policy``, unchanged, in a single scan."""
    return unnest_documents(
        apply_rules(_compute_metrics(documents), rules).filter(policy.keeps(rules))
    )


def failed_rules(rules: Sequence[QualityRule] = RULES) -> Column:
    """Decode a ledger row's ``failed_bits`` into an array of rule names."""
    names = (
        F.when(F.getbit("failed_bits", F.lit(rule.bit)) == 1, rule.name)
        for rule in rules
    )
    return F.array_compact(F.array(*names))


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = POLICIES,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For each policy and rule, count the documents and words retained with and without toggling that rule.

    The ledger is pre-aggregated by ``failed_bits``, which has low cardinality. ``implied_bits`` marks the rules that
    fail whenever this rule does; any other rule in that mask makes this one redundant. An empty ledger yields no rows.
    """
    failure_counts = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = explode_records(
        {
            "policy": policy.version,
            "rule": rule.name,
            "mask": F.expr(f"{policy.mask(rules)}L"),
            "bit": rule.bit,
        }
        for policy in policies
        for rule in rules
    )
    predicates = {
        "failing": "getbit(failed_bits, bit) = 1",
        "kept": "failed_bits & mask = 0",
        "kept_if_switched": "failed_bits & (mask ^ shiftleft(1L, bit)) = 0",
    }
    sum_exprs = [
        f"sum(if({predicates[name]}, {unit}, 0)) AS {unit}_{name}"
        for unit in ("docs", "words")
        for name in predicates
    ]
    return (
        failure_counts.select("*", ablations)
        .groupBy("policy", "rule", F.expr("getbit(mask, bit) = 1 AS enforced"))
        .agg(
            *map(F.expr, sum_exprs),
            F.expr(
                f"bit_and(failed_bits) FILTER (WHERE {predicates['failing']}) AS implied_bits"
            ),
        )
    )
