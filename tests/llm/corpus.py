"""Helpers to build small test corpora. All texts, including any names, numbers and keys, are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.llm import queries, tables
from ledgersift.llm.tasks import ddl_to_arrow_schema

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "south": "ción es os ar do que ña mi ta ra co ue ll ja bo ga".split(),
    "east": "ка ли мо ну ре ст ов ая ый по на де".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "12345 !!! ...",
    "İstanbul ÉCOLE Straße ǅ ﬁ no break\x85here\x1cand\x00nul",
    "😀 日本語のテキスト 𝔘𝔫𝔦 \U0010ffff",
    "line\nline\r\nline\r\n\n \n \nline",
    "a b c d e a b c d e a b c d e f",
    "x" * 20_000,
    "again " * 30_000,
]


def prose(seed, n_words=80, lang="north"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def table(rows, schema_ddl):
    schema = ddl_to_arrow_schema(schema_ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema_ddl):
    return spark.createDataFrame(table(rows, schema_ddl))


def build_document_rows(texts, lang="north"):
    return [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return create_df(spark, build_document_rows(texts), tables.DOCUMENTS_SCHEMA)


def collect_by_doc_id(df, *columns):
    """Collect the columns ordered by ``doc_id``, as plain values for one column or tuples for several."""
    rows = df.toArrow().sort_by("doc_id").select(columns).to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def write_corpus(corpus_dir, docs=(), labels=(), benchmark=()):
    Path(corpus_dir).mkdir(exist_ok=True)
    pq.write_table(
        table(docs, tables.DOCUMENTS_SCHEMA), f"{corpus_dir}/documents.parquet"
    )
    pq.write_table(table(labels, tables.LABELS_SCHEMA), f"{corpus_dir}/labels.parquet")
    pq.write_table(
        table(benchmark, tables.BENCHMARK_SCHEMA), f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def assert_equals_sql(actual_df, query_name, corpus_dir):
    """Assert that a DataFrame matches the named reference SQL on the columns that the SQL returns."""
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{view}.parquet").create_view(view)
        expected = conn.sql(queries.read_reference_sql(query_name)).order("doc_id")
        assert collect_by_doc_id(actual_df, *expected.columns) == expected.fetchall()
