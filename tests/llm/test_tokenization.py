"""Test encoding against SentencePiece and brute force, and the write/read round trip of token shards."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ledgersift.llm import queries, tables
from ledgersift.llm.piece_model import DEFAULT_MODEL_FILE, PieceKind, Piece, PieceModel
from ledgersift.llm.token_shards import ShardLayout, read_sequences
from ledgersift.llm.tokenization import Tokenizer, decode_ids, encode_texts
from ledgersift.llm.training_order import write_training_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_by_doc_id,
    prose,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
    )


def test_query_token_ids_match_sentencepiece(spark, any_corpus, library):
    texts = [
        text or ""
        for text in collect_by_doc_id(tables.read_documents(spark, any_corpus), "text")
    ]
    encoded = collect_by_doc_id(
        queries.encoded_documents(spark, any_corpus),
        "token_ids",
        "n_tokens",
        "round_trips",
    )
    assert encoded == [(ids, len(ids), True) for ids in library.encode(texts)]


def test_encoding_matches_sentencepiece_for_ties_spaces_and_unknown_characters(
    tokenizer, library
):
    rng = random.Random(1)
    parts = ["  ", *" ▁aet-=.\n\r;)*é語😀\0", "in", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)] + [
        " " * size for size in range(40)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def message(field_number, payload):
    """Encode a short length-delimited protobuf field. Append it to a model file to add a piece or override settings."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def load_tokenizer_pair(library, model_dir, extra_fields):
    path = model_dir / "changed.model"
    path.write_bytes(library.serialized_model_proto() + extra_fields)
    return Tokenizer(PieceModel.load(path)), sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    )


MARKERS = ["<sep>", "<sep>2", "p><", "\n\n", "▁語語"]
MODEL_CHANGES = {
    "no prefix": message(3, b"\x18\x00"),
    "trimmed spaces": message(3, b"\x20\x01"),
    "user-defined pieces": b"".join(
        message(1, message(1, text.encode()) + b"\x18\x04") for text in MARKERS
    ),
}


@pytest.mark.parametrize("change", MODEL_CHANGES)
def test_models_with_non_default_settings_match_sentencepiece(
    library, tmp_path, change
):
    tokenizer, reference = load_tokenizer_pair(library, tmp_path, MODEL_CHANGES[change])
    rng = random.Random(3)
    parts = [*MARKERS, "  ", "the", "se", *" <>p2\né語😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


def test_full_vocabulary_as_unigram_model_finds_optimal_segmentation(library, tmp_path):
    tokenizer, reference = load_tokenizer_pair(
        library, tmp_path, message(2, b"\x18\x01")
    )
    scores = {
        piece.text: piece.score
        for piece in PieceModel.load().pieces
        if piece.kind == PieceKind.NORMAL
    }

    def compute_best_score(text):
        totals = [0.0]
        for end in range(1, len(text) + 1):
            totals.append(
                max(
                    total + scores.get(text[start:end], -np.inf)
                    for start, total in enumerate(totals)
                )
            )
        return totals[-1]

    texts = [
        prose(seed, 12, lang) + "語😀"
        for seed in range(200)
        for lang in ("north", "south", "east")
    ]
    encoded = tokenizer.encode(pa.array(texts))
    assert tokenizer.decode(encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist()):
        # With these scores SentencePiece segments a few words suboptimally, so it only gives a lower bound.
        assert (
            sum(reference.get_score(ids))
            == compute_best_score(f" {text}")
            >= sum(reference.get_score(reference.encode(text)))
        )


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(2)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))): rng.uniform(-9, -1)
        for _ in range(60)
    }
    model = PieceModel(
        (Piece("<unk>", kind=PieceKind.UNKNOWN), *map(Piece, scores, scores.values())),
        adds_prefix=False,
    )

    def compute_best_score(text):
        return max(
            (
                scores[piece] + compute_best_score(text[len(piece) :])
                for piece in scores
                if text.startswith(piece)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("abé", k=rng.randrange(11))) for _ in range(200)]
    for text, ids in zip(texts, Tokenizer(model).encode(pa.array(texts)).to_pylist()):
        assert "".join(model.pieces[token_id].text for token_id in ids) == text
        assert sum(model.pieces[token_id].score for token_id in ids) == pytest.approx(
            compute_best_score(text), abs=1e-4
        )
    known_id = model.ids_of(PieceKind.NORMAL)["a"]
    assert Tokenizer(model).encode(pa.array(["x😀axy", "", "z"])).to_pylist() == [
        [0, known_id, 0],
        [],
        [0],
    ]


def test_decoding_round_trips_and_handles_invalid_ids(spark, tokenizer):
    encoded = encode_texts(documents(spark, EDGE_CASE_TEXTS), tokenizer).drop("text")
    assert collect_by_doc_id(decode_ids(encoded, tokenizer), "text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    # Synthetic inputs: null, empty, control tokens, invalid ids and a truncated UTF-8 sequence.
    ids = [None, [], [1, 2], [-1, None, 10**6], [3 + 0xC3]]
    df = create_df(spark, enumerate(ids), "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(decode_ids(df, tokenizer), "text") == [
        None,
        "",
        "",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 10_007])
def test_slots_are_a_permutation_for_any_sequence_count(size):
    assert sorted(
        ShardLayout(size, 1, 8, "<u2", 2, key=7).slots_of(np.arange(size))
    ) == list(range(size))


def test_shuffle_order_is_uncorrelated_with_input_order_and_across_keys():
    orders = [
        ShardLayout(5000, 1, 8, "<u2", 2, key).slots_of(np.arange(5000))
        for key in (0, 1)
    ]
    assert np.abs(np.corrcoef([np.arange(5000), *orders]) - np.eye(3)).max() < 0.05


def test_shards_contain_full_token_stream_regardless_of_partitioning(
    spark, tokenizer, library, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    options = {"key": 3, "sequence_tokens": 100, "shard_sequences": 64}
    layout, manifest = write_training_shards(
        documents(spark, texts), tokenizer, f"{tmp_path}/a b", **options
    )
    stream = [
        token
        for ids in library.encode([text or "" for text in texts])
        for token in [*ids, layout.end_id]
    ]
    sequences = np.array(list(read_sequences(f"{tmp_path}/a b")))
    restored = (
        sequences[layout.slots_of(np.arange(layout.n_sequences))].ravel().tolist()
    )
    assert restored == stream + [layout.end_id] * (-len(stream) % 100)
    for first_slot in (1, 64, 130, len(sequences)):
        assert [
            row.tolist() for row in read_sequences(f"{tmp_path}/a b", first_slot)
        ] == sequences[first_slot:].tolist()

    checksums = {
        path.name: hashlib.sha256(path.read_bytes()).hexdigest()
        for path in Path(tmp_path, "a b").glob("*.bin")
    }
    assert len(checksums) == layout.n_shards > 3
    assert checksums == dict(manifest.select("file", "sha256").collect())
    repartitioned = write_training_shards(
        documents(spark, texts).repartition(5),
        tokenizer,
        f"{tmp_path}/again",
        **options,
    )
    assert checksums == dict(repartitioned.manifest.select("file", "sha256").collect())
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, texts), tokenizer, f"{tmp_path}/again")


def test_report_covers_every_slot_and_token_exactly_once(spark, small_ledger, library):
    texts = collect_by_doc_id(tables.read_documents(spark, small_ledger), "text")
    report = queries.training_sequences(spark, small_ledger).toPandas()
    assert sorted(report.slot) == sorted(report.sequence) == list(range(len(report)))
    assert report.n_tokens.sum() == sum(len(ids) + 1 for ids in library.encode(texts))
