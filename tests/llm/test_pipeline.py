"""End-to-end tests for jobs and for the full pipeline, using a corpus with one injected case per stage."""

from unittest import mock

import pytest

import corpus_pipeline
from ledgersift.llm import queries, simhash
from ledgersift.llm.__main__ import main
from ledgersift.llm.tokenization import decode_ids
from tests.helpers import get_executed_plan, collect_row_counts
from tests.llm.corpus import (
    build_document_rows,
    documents,
    collect_by_doc_id,
    prose,
    write_corpus,
)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tokenizer, tmp_path
):
    clean = [*map(prose, range(12)), prose("long", 3000)]
    benchmark_text = prose("item", 30)
    low_quality = [prose(f"junk {i}").replace(" ", "### ") for i in range(8)]
    # The email address is synthetic.
    pii_text = f"{prose('before')} jo.doe@example.com {prose('after')}"
    injected = [
        pii_text,
        "too short",
        None,
        clean[0],
        clean[-1] + " more",
        f"{prose('host')} {benchmark_text}",
    ]
    labels = [
        (doc_id, int(doc_id < len(clean)), 0)
        for doc_id in range(len(clean) + len(low_quality) - 1)
    ]
    corpus = write_corpus(
        tmp_path,
        build_document_rows([*clean, *low_quality, *injected]),
        labels,
        [(1, benchmark_text)],
    )

    result = decode_ids(corpus_pipeline.run(spark, corpus), tokenizer)
    masked = pii_text.replace("jo.doe@example.com", "[EMAIL]")
    assert collect_by_doc_id(result, "doc_id", "text") == [
        *enumerate(clean),
        (21, masked),
    ]


def test_deduplication_does_not_broadcast_in_similarity_join(spark):
    docs = documents(spark, [*map(prose, range(30)), prose(0)])
    with mock.patch.object(
        simhash, "connected_components", wraps=simhash.connected_components
    ) as components_spy:
        deduplicated = corpus_pipeline.deduplicate(spark, docs, "")
    assert collect_by_doc_id(deduplicated, "doc_id") == list(range(30))
    assert "Broadcast" not in get_executed_plan(components_spy.call_args.args[0])


def test_cli_writes_result_to_parquet(spark, tmp_path):
    corpus = write_corpus(
        tmp_path / "corpus", build_document_rows(["All rights reserved."])
    )
    main(["license_notices", corpus, str(tmp_path / "out")], spark)
    assert collect_by_doc_id(spark.read.parquet(str(tmp_path / "out")), "labels") == [
        "all-rights-reserved"
    ]


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.training_sequences])
def test_results_are_unchanged_by_executor_loss(request, spark, small_ledger, query):
    baseline = collect_row_counts(query(spark, small_ledger))
    request.getfixturevalue("losing_executors")
    assert collect_row_counts(query(spark, small_ledger)) == baseline
