"""BPE encoding and decoding of whole texts, without a shuffle.

Each task collects the distinct words of many documents, encodes them in a single trie traversal,
and concatenates the per-word token ids for each document. The ids match those of the
``tokenizers`` library without added special tokens, truncation or padding. A special token's
string that appears in a text is encoded as that token.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.llm.batches import MEGABYTE, derive_columns, expand_indices
from wellatlas.llm.tables import pack_input_row, text_or_empty, unpack_input_row
from wellatlas.llm.vocabulary import load_vocabulary, broadcast_tokenizer
from wellatlas.llm.word_trie import load_encoder

# Bytes of text encoded per trie. Larger slices deduplicate more words but use more memory.
TRIE_BYTES = 6 * MEGABYTE


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace each row's ``text`` with its ``token_ids``, which are empty for a null text.

    ``tokenizer`` is the path to a byte-level BPE file. Other columns are passed through, and
    duplicate rows are preserved.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_texts(texts: pa.Array) -> dict[str, pa.Array]:
        indices, words = load_vocabulary(tokenizer_bc.value).pre_tokenize(texts)
        return {
            "ids": expand_indices(
                indices, load_encoder(tokenizer_bc.value).encode(words)
            )
        }

    packed_df = pack_input_row(docs, text_or_empty().alias("text"))
    packed_df = packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    encoded_df = derive_columns(
        packed_df, "text", encode_texts, "ids array<int>", TRIE_BYTES
    )
    return unpack_input_row(encoded_df, {"token_ids": F.col("ids")}).drop("text")


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. If the tokenizer
    file defines no decoder, tokens are joined with spaces.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer)

    def decode_ids(ids: pa.Array) -> dict[str, pa.Array]:
        return {"text": load_vocabulary(tokenizer_bc.value).decode(ids)}

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    packed_df = pack_input_row(encoded_df, ids.alias("ids"))
    decoded_df = derive_columns(
        packed_df, "ids", decode_ids, "text string", slice_size=250_000
    )
    return unpack_input_row(decoded_df, {"decoded": F.col("text")})
