"""Tests for BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import json
from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wellatlas.llm import bpe, queries
from wellatlas.llm.batches import expand_indices
from wellatlas.llm.token_counts import count_tokens
from wellatlas.llm.vocabulary import Vocabulary
from wellatlas.llm.word_trie import TrieEncoder, WordTrie

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]


def make_edge_case_pairs():
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        "".join(rng.choices("abet", k=20_000)),
    ]
    return [*enumerate(texts), (None, "no id"), (4, "one"), (4, "same id")]


def encode_locally(config, texts):
    vocabulary = Vocabulary(config)
    indices, words = vocabulary.pre_tokenize(pa.array(texts))
    return expand_indices(indices, TrieEncoder(vocabulary).encode(words)).to_pylist()


def encode_with_reference(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_trie_branches_at_longest_common_prefix():
    trie = WordTrie(pa.array([b"tea", b"a", b"ten", b"te", b"to"]))
    assert list(trie.branches()) == [
        (0, b"a"),
        (0, b"te"),
        (2, b"tea"),
        (2, b"ten"),
        (1, b"to"),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_random_strings_and_all_tokens(
    library_tokenizer, name
):
    rng = Random(2)
    tokenizer = library_tokenizer(name)
    tokens = [
        tokenizer.decode([i]).removesuffix("</w>")
        for i in range(tokenizer.get_vocab_size())
    ]
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        "<|endoftext|>",
        "'s",
        "'ll",
        " é",
        " ÿ",
        "×",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["".join(rng.choices(tokens, k=4)) for _ in range(4000)] + [
        " ".join(tokens)
    ]
    assert encode_locally(
        json.loads(tokenizer.to_str()), texts
    ) == encode_with_reference(tokenizer, texts)


def test_custom_pre_tokenizer_matches_reference_and_unsupported_model_raises(
    library_tokenizer,
):
    config = json.loads(library_tokenizer(queries.BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_locally(config, texts) == encode_with_reference(
        Tokenizer.from_str(json.dumps(config)), texts
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(config)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(
    documents, library_tokenizer, name
):
    tokenizer = library_tokenizer(name)
    pairs = make_edge_case_pairs()
    expected = [
        (
            doc_id,
            "extra",
            token_ids,
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for (doc_id, _), token_ids in zip(
            pairs, encode_with_reference(tokenizer, [text for _, text in pairs])
        )
    ]
    round_trip_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(pairs)), name), name
    )
    assert_rows(round_trip_df.select("doc_id", "ids", "token_ids", "decoded"), expected)


def test_decode_skips_invalid_token_ids(table):
    token_ids_df = table(
        "token_ids array<int>", (None,), ([],), ([64, None, -1, 999_999, 65],), ([127],)
    )
    decoded_df = bpe.decode(token_ids_df, queries.BYTE_TOKENIZER).select("decoded")
    assert_rows(decoded_df, [("",), ("",), ("ab",), ("�",)])


@pytest.mark.parametrize("max_common", [0, 150, 250_000])
def test_counts_do_not_depend_on_which_pre_tokens_are_shuffled(
    documents, library_tokenizer, max_common
):
    pairs = make_edge_case_pairs()
    reference_ids = encode_with_reference(
        library_tokenizer(queries.BYTE_TOKENIZER), [text for _, text in pairs]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(pairs, reference_ids)
    ]
    docs_df = with_conflicting_columns(documents(pairs))
    assert_rows(count_tokens(docs_df, queries.BYTE_TOKENIZER, max_common), expected)


def test_token_queries_match_reference_on_sample_corpus(
    spark, sample_dir, library_tokenizer
):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    word_tokenizer, byte_tokenizer = map(library_tokenizer, TOKENIZER_FILES)
    expected_round_trips = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(word_tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_reference(word_tokenizer, docs["text"])
        )
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected_round_trips)
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in zip(
            docs["doc_id"],
            docs["text"],
            encode_with_reference(byte_tokenizer, docs["text"]),
        )
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected_counts)


@pytest.mark.parametrize("pairs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(documents, pairs):
    name = queries.BYTE_TOKENIZER
    round_trip_df = bpe.decode(bpe.encode(documents(pairs), name), name)
    assert_rows(round_trip_df.select("token_ids", "decoded"), [([], "") for _ in pairs])
    assert_rows(count_tokens(documents(pairs), name), [(1, 0, 0) for _ in pairs])
