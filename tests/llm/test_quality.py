"""Test the quality ledger against a Python reference, and policies and ablations against the ledger."""

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)
from tillhouse.llm import quality, queries

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": generate_text(2, 40) + " " + generate_text(2, 40),
    "many_symbols": " ".join(f"{word}#" for word in generate_text(3, 60).split()),
    "repeated_lines": "".join(
        f"{generate_text(seed, 2).replace(chr(10), ' ')}.\nRead more.\n"
        for seed in range(20)
    ),
    "odd_word_length": " ".join(word * 4 for word in generate_text(4, 60).split()),
    "few_letters": " ".join(f"{i * 7919}." for i in range(60)),
    "shouting": generate_text(5, 60).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(6, 60).split()),
    "frequent_insults": generate_text(7, 60) + " You stupid jerk!",
}


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (20, "a\r\na\n \n \na\r\n" + "b " * 9),
        (21, "x" * 2_000_000),
    ]
    ledger_df = quality.build_ledger(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert to_multiset(ledger_df.select(ledger_df.columns[:6])) == to_multiset(
        expected_base_metrics(*row) for row in rows
    )


def test_query_matches_reference_metrics_and_labels_on_sample(spark, sample_dir):
    actual = queries.quality_rules(spark, sample_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        expected_base_metrics(*row) for row in read_sample_rows(sample_dir)
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in actual
    )
    assert not any(row.kept and row.base_failed for row in actual)
    labels = {
        doc_id: doc_labels
        for doc_id, *doc_labels in read_sample_rows(sample_dir, "labels", columns=3)
    }
    labeled_rows = [
        (row, *labels[row.doc_id])
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    junk_mask = quality.JUNK_ONLY_POLICY.mask()
    assert sum(
        (not row.failed_bits & junk_mask) == is_good for row, is_good, _ in labeled_rows
    ) >= 0.99 * len(labeled_rows)
    confusion_matrix = Counter(
        (row.kept, is_toxic)
        for row, _, is_toxic in labeled_rows
        if not row.failed_bits & junk_mask
    )
    assert confusion_matrix[False, 1] > 0 and confusion_matrix[False, 0] == 0


def test_each_low_quality_text_fails_its_rule(spark):
    ledger_df = quality.build_ledger(
        create_documents_df(spark, list(enumerate(LOW_QUALITY_TEXTS.values())))
    )
    failures = dict(ledger_df.select("doc_id", quality.failed_rules()).collect())
    assert [
        rule_name
        for doc_id, rule_name in enumerate(LOW_QUALITY_TEXTS)
        if rule_name not in failures[doc_id]
    ] == []


def test_policies_preserve_columns_and_strict_policy_rejects_single_insult(spark):
    clean_text = generate_text(1, 80) + "."
    toxic_text = generate_text(2, 80) + " Idiot!"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, toxic_text),
        (3, None),
        (4, LOW_QUALITY_TEXTS["shouting"]),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert to_multiset(quality.filter_by_policy(docs_df)) == to_multiset(
        docs_df.filter("doc_id <= 2")
    )
    assert to_multiset(
        quality.filter_by_policy(docs_df, quality.STRICT_POLICY)
    ) == to_multiset(docs_df.filter("doc_id = 1"))


def test_default_policy_filters_by_insult_density(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, LOW_QUALITY_TEXTS["frequent_insults"]),
            (2, f"{generate_text(8, 1000)} {LOW_QUALITY_TEXTS['frequent_insults']}"),
        ],
    )
    assert [row.doc_id for row in quality.filter_by_policy(docs_df).collect()] == [2]
    assert quality.filter_by_policy(docs_df, quality.JUNK_ONLY_POLICY).count() == 2


def test_new_rule_applies_to_stored_ledger_without_source_text(spark, tmp_path):
    docs_df = create_documents_df(spark, list(enumerate(LOW_QUALITY_TEXTS.values())))
    ledger_path = str(tmp_path / "ledger")
    quality.build_ledger(docs_df, quality.RULES[:-1]).write.parquet(ledger_path)
    stored_df = spark.read.parquet(ledger_path)
    assert (
        to_multiset(stored_df)
        != to_multiset(quality.apply_rules(stored_df))
        == to_multiset(quality.build_ledger(docs_df))
    )


def test_filter_plan_computes_metrics_once_without_shuffle_or_python_udf(
    spark, sample_dir, capsys
):
    quality.filter_by_policy(
        queries.read_table(spark, sample_dir, "documents")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("array_remove(split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_ablations_match_toggling_each_rule(spark):
    ledger_df = quality.build_ledger(
        create_documents_df(
            spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *EDGE_CASE_ROWS[:12]]
        )
    )
    entries = ledger_df.select("failed_bits", "n_words").collect()
    policy_masks = {policy.version: policy.mask() for policy in quality.POLICIES}
    rule_bits = {rule.name: 1 << rule.bit for rule in quality.RULES}
    ablations = quality.compute_ablations(ledger_df).collect()
    assert len(ablations) == len(policy_masks) * len(rule_bits)
    for row in ablations:
        mask, bit = policy_masks[row.policy], rule_bits[row.rule]
        assert row.enforced == bool(mask & bit)
        assert row.docs_kept == sum(
            not failed_bits & mask for failed_bits, _ in entries
        )
        assert row.docs_failing == sum(
            bool(failed_bits & bit) for failed_bits, _ in entries
        )
        assert row.words_kept_if_switched == sum(
            n_words
            for failed_bits, n_words in entries
            if not failed_bits & (mask ^ bit)
        )
        assert all(
            failed_bits & row.implied_bits == row.implied_bits
            for failed_bits, _ in entries
            if failed_bits & bit
        )


def test_empty_input_produces_empty_ledger_and_ablations(spark):
    ledger_df = quality.build_ledger(create_documents_df(spark, []))
    assert ledger_df.isEmpty() and quality.compute_ablations(ledger_df).isEmpty()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            create_documents_df(spark, []),
            [*quality.RULES, quality.QualityRule(0, "long", "n_words > 9")],
        )
