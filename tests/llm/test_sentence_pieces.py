"""Test suffix-array lattice tokenization against the SentencePiece library and brute-force references."""

from __future__ import annotations

import struct
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import make_df
from weirhouse.llm.piece_lattice import UNKNOWN_ID, MergeLattice, PieceLattice
from weirhouse.llm.queries import SENTENCEPIECE_MODEL_FILE, sentence_piece_ids
from weirhouse.llm.sentence_pieces import SentencePieceTokenizer
from weirhouse.llm.token_cache import get_tokenizer_path

# Serialized protobuf fields that override a model's settings or add a piece to its vocabulary.
UNIGRAM_MODEL_FIELDS = b"\x12\x02\x18\x01"
UNSUPPORTED_MODEL_FIELDS = {
    "word model": b"\x12\x02\x18\x03",
    "blank as suffix": b"\x12\x03\xc0\x01\x01",
    "user-defined symbol": b"\x0a\x0a\x0a\x06<mask>\x18\x04",
}


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def model(spark) -> SentencePieceTokenizer:
    return SentencePieceTokenizer(spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def test_token_ids_match_library_and_round_trip(spark, model, library):
    rng = Random(0)
    random_texts = [
        library.decode([rng.randrange(259, id_limit) for _ in range(60)]).replace(
            " ", separator
        )
        for id_limit in (600, 32_000)
        for separator in (" ", "", "   ")
        for _ in range(150)
    ]
    char_runs = [char * length + "x" for char in " -=a" for length in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<s>𝔘\r\n</s> <0x41>",
        "".join(random_texts) * 3,
        *random_texts,
        *char_runs,
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts), "argument_0")
    encoded_df = docs_df.withColumn("ids", model.encode("text"))
    actual = sorted(encoded_df.select("doc_id", "ids", model.decode("ids")).collect())
    assert actual == [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_corpus_round_trips(spark, small_dir, library):
    docs = read_table_rows(small_dir, "documents")
    expected = {row["doc_id"]: library.encode(row["text"]) for row in docs}
    actual = sorted(sentence_piece_ids(spark, small_dir).collect())
    assert actual == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]


def test_decodes_special_and_invalid_ids(spark, model, library):
    (word_id,), unknown_text = library.encode("word"), library.decode(
        [library.unk_id()]
    )
    cases = {
        "": None,
        "word": [library.bos_id(), word_id, library.eos_id()],
        f"word{unknown_text * 3}": [word_id, None, -5, 10**6],
        "word\ufffd": [word_id, library.piece_to_id("<0xFF>")],
    }
    cases_df = make_df(spark, "wanted string, ids array<int>", cases.items())
    assert dict(cases_df.select("wanted", model.decode("ids")).collect()) == {
        t: t for t in cases
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_encodes_empty_and_null_input(spark, model, texts):
    assert make_documents_df(spark, texts).select(model.encode("text")).collect() == [
        ([],)
    ] * len(texts)


def write_modified_model(output_dir: Path, fields: bytes) -> Path:
    """Write a copy of the model with synthetic protobuf fields appended to override earlier settings.

    Whitespace scores are raised from -1e9, which would make float32 sums round away all other scores.
    """
    content = Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    path = output_dir / "altered.model"
    path.write_bytes(
        content.replace(struct.pack("<f", -1e9), struct.pack("<f", -3e4)) + fields
    )
    return path


def test_unigram_encoding_matches_library(spark, small_dir, tmp_path, library):
    path = write_modified_model(tmp_path, UNIGRAM_MODEL_FIELDS)
    lines = set(
        "\n".join(row["text"] for row in read_table_rows(small_dir, "documents")).split(
            "\n"
        )
    )
    # The library sums scores in single precision, which is exact for short texts only.
    texts = sorted(" ".join(line.split()) for line in lines if len(line) < 1000) + [
        "a𝔘 𝔘𝔘b"
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert expected != library.encode(texts)
    encoded_col = SentencePieceTokenizer(spark, path).encode_checked("text")
    actual = sorted(
        make_documents_df(spark, texts).select("doc_id", encoded_col).collect()
    )
    assert actual == [(doc_id, (ids, True)) for doc_id, ids in enumerate(expected)]


@pytest.mark.parametrize(
    "fields", UNSUPPORTED_MODEL_FIELDS.values(), ids=UNSUPPORTED_MODEL_FIELDS
)
def test_rejects_unsupported_model(spark, tmp_path, fields):
    path = write_modified_model(tmp_path, fields)
    assert SentencePieceProcessor(model_file=str(path)).encode("word")
    with pytest.raises(ValueError, match="not supported"):
        SentencePieceTokenizer(spark, path)


def random_vocabulary(rng: Random) -> tuple[list[str], list[str]]:
    """Generate pieces over a three-letter alphabet and words that may contain an out-of-vocabulary character."""
    pieces = {"".join(rng.choices("abc", k=rng.randrange(2, 5))) for _ in range(40)}
    words = [
        "".join(rng.choices("aaabbc?", k=rng.randrange(1, 11))) for _ in range(200)
    ]
    return sorted(pieces | set("abc")), words


@pytest.mark.parametrize("seed", range(10))
def test_bpe_matches_reference_with_tied_and_unordered_ranks(seed):
    rng = Random(seed)
    pieces, words = random_vocabulary(rng)
    scores = {piece: -float(rng.randrange(6)) for piece in pieces}

    def apply_merges(symbols: list[str]) -> list[str]:
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        if not (candidates := [pair for pair in pairs if pair in scores]):
            return symbols
        index = pairs.index(max(candidates, key=scores.get))
        return apply_merges([*symbols[:index], pairs[index], *symbols[index + 2 :]])

    piece_ids, _ = MergeLattice(pieces, list(scores.values())).cut(words)
    actual = [
        "?" if piece_id == UNKNOWN_ID else pieces[piece_id] for piece_id in piece_ids
    ]
    assert actual == [piece for word in words for piece in apply_merges(list(word))]


@pytest.mark.parametrize("seed", range(3))
def test_unigram_segmentation_maximizes_score(seed):
    rng = Random(seed)
    pieces, words = random_vocabulary(rng)
    scores = {piece: -5 * rng.random() for piece in pieces} | {"?": 0.0}

    def get_best_score(word: str) -> float:
        prefixes = (prefix for prefix in scores if word.startswith(prefix))
        return max(
            (
                scores[prefix] + get_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    piece_ids, _ = PieceLattice(pieces, [scores[piece] for piece in pieces]).cut(words)
    actual = [list(scores)[piece_id] for piece_id in piece_ids]
    assert "".join(actual) == "".join(words)
    assert sum(map(scores.get, actual)) == pytest.approx(
        sum(map(get_best_score, words))
    )
