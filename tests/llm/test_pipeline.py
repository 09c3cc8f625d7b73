"""Tests for the corpus pipeline, from raw documents to token ids."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up_corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from wellatlas.llm.queries import WORD_TOKENIZER


def test_each_stage_consumes_previous_stage_output(
    spark, documents, library_tokenizer, tmp_path
):
    rng = Random(1)
    clean_texts = {doc_id: generate_text(rng, 100) for doc_id in range(40)}
    footer = "Subscribe to our made-up newsletter today"
    raw_texts = {doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()}
    reflowed = clean_texts[2].replace("\n", " ")
    raw_texts |= {
        50: "too short",
        51: generate_text(rng, 100).upper(),
        52: raw_texts[1],
        53: reflowed,
        54: None,
    }
    documents(raw_texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_output(stage_name):
        return collect_rows(
            pq.read_table(
                tmp_path / "out" / stage_name, columns=["doc_id", "text", "n_chars"]
            )
        )

    expected_texts = clean_texts | {0: raw_texts[0]}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert {row[0] for row in read_stage_output("quality_rules")} == {
        *clean_texts,
        52,
        53,
    }
    assert sorted(read_stage_output("line_dedup")) == [
        *expected,
        (53, reflowed, len(reflowed)),
    ]
    assert (
        sorted(read_stage_output("jaccard_join"))
        == sorted(read_stage_output("source_mixing"))
        == expected
    )
    tokenizer = library_tokenizer(WORD_TOKENIZER)
    assert dict(collect_rows(encoded_df.select("doc_id", "token_ids"))) == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, None, 1, 2, 3, 3, 4]),
        ("jaccard_join", [None, None, 1, 2, 3, 4]),
        ("source_mixing", [None, None, 3, 3, 3, 3, 4]),
        ("bpe_encoding", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, table, name, ids):
    rng = Random(2)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None,) * 5,
        (None, generate_text(rng, 60), None, None, None),
        (1, None, "en", "src0", 0),
    ]
    rows += [
        (2, "", "en", None, 0),
        *[(3, generate_text(rng, 60), "de", "src9", 1)] * 2,
    ]
    rows.append((4, generate_text(rng, 30_000), "en", "src0", 1))
    result = stage(
        spark, with_conflicting_columns(table(DOCUMENTS_SCHEMA, *rows)), "unused"
    )
    assert Counter(row[0] for row in collect_rows(result)) == Counter(ids)
    assert result.columns == corpus_pipeline.COLUMNS or name == "bpe_encoding"
    assert stage(spark, table(DOCUMENTS_SCHEMA), "unused").isEmpty()
