"""Test text statistics against SQL and hand-computed values, and rule learning on known rules and held-out labels."""

import numpy as np

from ledgersift.llm import queries, tables
from ledgersift.llm.quality_rules import (
    BASE_RULE,
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_sequential_covering,
    learn_quality_rules,
)
from ledgersift.llm.sampling import get_binary_labels, bounded_sample, assign_fold
from tests.helpers import get_executed_plan, collect_row_counts, collect_unique_rows
from tests.llm.corpus import (
    assert_equals_sql,
    documents,
    create_df,
    collect_by_doc_id,
    prose,
)


def test_statistics_match_reference_sql(spark, any_corpus):
    assert_equals_sql(
        queries.quality_verdicts(spark, any_corpus), "text_statistics", any_corpus
    )


def test_statistics_and_base_rule_match_hand_computed_values(spark):
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [None, "😀é <b>\n\n😀é <b>\n \n ", "a a a a a a"]
    texts += [f"a b c d e {filler} a b c d e", f"a b c d e {filler[3:]} a b c d e"]
    result = apply_quality_rules(documents(spark, texts), DecisionList())
    assert collect_by_doc_id(
        result,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ) == [
        (0, 0, 0, 0, 0, False),
        (4, 10, 4, 1, 0, False),
        (6, 6, 0, 0, 6, False),
        (50, 120, 0, 0, 10, True),
        (49, 118, 0, 0, 10, False),
    ]


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = np.zeros(
        6000, [("is_bad", bool), ("a", float), ("b", float), ("c", float)]
    )
    for feature in "abc":
        examples[feature] = rng.random(len(examples))
    ground_truth = (examples["a"] > 0.6) & (examples["b"] <= 0.3) | (
        examples["c"] > 0.9
    )
    examples["is_bad"] = ground_truth ^ (rng.random(len(examples)) < 0.02)
    rules = fit_sequential_covering(examples[:4000], min_support=10).rules
    rule_masks = [
        np.all([cond.holds(examples[cond.statistic]) for cond in rule], axis=0)
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == ground_truth)[4000:].mean() > 0.99
    assert len(rules) <= 5


def test_rejected_by_reports_first_matching_rule(spark):
    symbols = Condition("symbols_per_word", ">", 0.5)
    capitals = Condition("capital_share", ">", 0.5)
    texts = [prose(1), prose(1).upper(), prose(1).upper().replace(" ", "# "), "SHORT #"]
    result = apply_quality_rules(
        documents(spark, texts), DecisionList(((symbols, capitals), (capitals,)))
    )
    assert collect_by_doc_id(result, "rejected_by") == [
        None,
        str(capitals),
        f"{symbols} and {capitals}",
        BASE_RULE,
    ]


def test_rules_match_held_out_labels_without_python_udfs_or_shuffle(
    spark, medium_ledger
):
    docs = tables.read_documents(spark, medium_ledger)
    labels = tables.read_labels(spark, medium_ledger)
    result = apply_quality_rules(
        docs, learn_quality_rules(docs, labels.filter(assign_fold(2) == 0))
    )
    held_out = result.filter("NOT base_failed").join(
        labels.filter(assign_fold(2) == 1), "doc_id"
    )
    assert set(collect_row_counts(held_out, "kept", "quality")) == {
        (True, 1),
        (False, 0),
    }
    plan = get_executed_plan(result.filter("kept").select("doc_id"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_join") == 1


def test_samples_are_bounded_and_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 4990, 'common', 'rare') AS lang"
    )
    sample = collect_unique_rows(bounded_sample(df, 600, "lang"))
    assert len(sample) == 610
    assert sample == collect_unique_rows(bounded_sample(df.repartition(7), 600, "lang"))


def test_only_unambiguous_labels_are_used(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert collect_unique_rows(
        get_binary_labels(create_df(spark, rows, tables.LABELS_SCHEMA), "quality")
    ) == {(1, 1), (2, 0)}
