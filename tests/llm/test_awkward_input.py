"""Test every operator and pipeline stage on nulls, duplicates, very long texts, column collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgersift import scratch
from ledgersift.llm import (
    decontamination,
    language_id,
    licenses,
    pii,
    quality_rules,
    simhash,
    tables,
    toxicity,
)
from ledgersift.llm.perplexity import (
    score_documents,
    train_model,
    apply_perplexity_thresholds,
)
from ledgersift.llm.tokenization import encode_texts
from ledgersift.llm.training_order import write_training_shards
from tests.helpers import collect_row_counts, started_ahead
from tests.llm.corpus import EDGE_CASE_TEXTS, build_document_rows, prose, write_corpus

CONFLICTING_COLUMN_NAMES = """
    label count score kept n_words n_hit fingerprint row group block packed spans masked_text clean_text item_ids
    removal_spans token_ids n_tokens labels segments seed tokens base_failed _rank quality toxic
""".split()

OPERATORS = {
    "rules": lambda docs, labels, **_: quality_rules.apply_quality_rules(
        docs, quality_rules.learn_quality_rules(docs, labels)
    ),
    "perplexity": lambda docs, **_: apply_perplexity_thresholds(
        score_documents(docs, train_model(docs, 2))
    ),
    "personal data": lambda docs, **_: pii.find_personal_data(
        docs, pii.train_detector(docs)
    ),
    "encoding": lambda docs, tokenizer, **_: encode_texts(docs, tokenizer, verify=True),
    "near duplicates": lambda docs, **_: simhash.find_near_duplicate_groups(docs),
    "contamination": lambda docs, benchmark, **_: decontamination.find_contamination(
        docs, benchmark
    ),
    "toxicity": lambda docs, labels, **_: toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels)
    ),
    "languages": lambda docs, **_: language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    ),
    "licences": lambda docs, **_: licenses.scan_licenses(docs),
    "shards": lambda docs, tokenizer, folder, **_: write_training_shards(
        docs, tokenizer, folder
    ).manifest,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcomes(request, spark, tokenizer, tmp_path_factory):
    """Run each operator or stage on edge-case rows, on the same rows with extra columns, and on empty tables."""
    rows = build_document_rows([*EDGE_CASE_TEXTS, *map(prose, range(6))])
    rows += [(50, prose(50), None, None, None)] * 2 + [
        (None, prose(51), "south", None, None),
        (None,) * 5,
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(18)] + [
        (3, 1, 1),
        (50, None, None),
        (None, 1, 1),
    ]
    benchmark_rows = [(1, prose(1)), (1, prose(1)), (None, None)]
    edge_case_corpus = write_corpus(
        tmp_path_factory.mktemp("awkward"), rows, labels, benchmark_rows
    )
    empty_corpus = write_corpus(tmp_path_factory.mktemp("empty"))

    def apply_transform(name, corpus_dir, extra_columns=()):
        docs = tables.read_documents(spark, corpus_dir).withColumns(
            dict.fromkeys(extra_columns, lit("mine"))
        )
        if name in STAGES:
            return STAGES[name](spark, docs, corpus_dir)
        side_inputs = {
            "labels": tables.read_labels(spark, corpus_dir),
            "benchmark": tables.read_benchmark(spark, corpus_dir),
        }
        return OPERATORS[name](
            docs,
            tokenizer=tokenizer,
            folder=scratch.new_scratch_path(spark, "shards"),
            **side_inputs
        )

    def check_transform(name):
        baseline_df = apply_transform(name, edge_case_corpus)
        conflicting_df = apply_transform(
            name, edge_case_corpus, CONFLICTING_COLUMN_NAMES
        )
        empty_df = apply_transform(name, empty_corpus)
        baseline_counts = collect_row_counts(baseline_df)
        assert (
            collect_row_counts(conflicting_df, *baseline_df.columns) == baseline_counts
        )
        assert (empty_df.dtypes, empty_df.count()) == (baseline_df.dtypes, 0)
        if name in OPERATORS and name != "shards":
            assert baseline_counts.total() == len(rows)
        if name in list(STAGES)[:-1]:
            assert (
                baseline_df.columns
                == tables.read_documents(spark, edge_case_corpus).columns
            )
            assert set(
                collect_row_counts(conflicting_df, *CONFLICTING_COLUMN_NAMES)
            ) == {("mine",) * len(CONFLICTING_COLUMN_NAMES)}

    with started_ahead(request, check_transform) as futures:
        yield futures


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_handles_edge_cases_and_conflicting_columns(request, outcomes, name):
    outcomes[request.node.nodeid].result()
