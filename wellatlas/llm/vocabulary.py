"""Parse a byte-level BPE tokenizer file into steps that can run separately on distinct words."""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wellatlas.llm.batches import build_list_array, lengths_to_offsets, expand_indices
from wellatlas.storage import read_text, stored_bytes

MAX_FILE_BYTES = 64 << 20

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)

# Prefix that marks a pre-token as an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# These steps never look across a word boundary, so texts can safely be split there.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_STEPS = (
    *WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A space plus lowercase Latin letters is one pre-token, and no step above changes its letters.
PLAIN_WORD_PATTERN = "^ [a-zß-öø-ÿ]+$"

# Maps a UTF-8 lead byte to its character's byte length if it cannot be whitespace, otherwise 0.
_IS_NON_WHITESPACE = np.zeros(256, np.uint8)
(
    _IS_NON_WHITESPACE[0x21:0x7F],
    _IS_NON_WHITESPACE[0xC3:0xE0],
    _IS_NON_WHITESPACE[[0xE0, *range(0xE4, 0xF0)]],
) = (1, 2, 3)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: per-text ``indices`` into the ``distinct`` byte strings."""

    indices: pa.ListArray
    distinct: pa.BinaryArray


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents. A bare filename is resolved in ``$TOKENIZER_DIR``."""
    if ":/" not in path:
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        path = f"file://{Path(base_dir, path).resolve()}"
    if stored_bytes(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return spark.sparkContext.broadcast(read_text(spark, path))


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> "Vocabulary":
    """Parse a tokenizer's JSON definition into a vocabulary, cached per worker."""
    return Vocabulary(json.loads(definition))


def raw_bytes(token: str) -> bytes:
    """Convert a token from the byte-level alphabet to the bytes it represents."""
    return token.translate(CODEPOINT_TO_BYTE).encode("latin-1")


class Vocabulary:
    """A tokenizer's tokens and merges, with methods for pre-tokenization and decoding."""

    def __init__(self, config: dict) -> None:
        steps = [
            *_flatten_steps(config["normalizer"]),
            *_flatten_steps(config["pre_tokenizer"]),
        ]
        _check_supported(config, steps)
        model = config["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}

        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        minimal_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_by_word = (
            all(_matches_any(step, LOCAL_STEPS) for step in steps)
            and any(_matches_any(step, WORD_SPLITTERS) for step in steps)
            and not re.search("[ \n.,]", "".join(self.added))
        )

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = raw_bytes if self._decodes_bytes else str.encode
        bytes_by_id = {id_: to_bytes(token) for token, id_ in self.ids.items()}
        bytes_by_id |= {id_: token.encode() for token, id_ in self.added.items()}
        self._spellings = pa.array(
            [bytes_by_id.get(id_) for id_ in range(max(bytes_by_id) + 1)], pa.binary()
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Split texts as the tokenizer does, processing each distinct word once where possible."""
        if not self._word_by_word:
            return _dictionary_encode(self._by_library(texts))
        offsets, chunks = _split_at_word_boundaries(texts)
        chunks = chunks.dictionary_encode()
        is_plain = pc.match_substring_regex(chunks.dictionary, PLAIN_WORD_PATTERN)
        plain_tokens = chunks.dictionary.filter(is_plain)
        if self._pre_tokens(" a") == [b"a"]:
            plain_tokens = pc.ascii_ltrim_whitespace(plain_tokens)
        plain_tokens = build_list_array(
            np.arange(len(plain_tokens) + 1), plain_tokens.cast(pa.binary())
        )
        other_tokens = self._by_library(chunks.dictionary.filter(pc.invert(is_plain)))
        tokens_per_chunk, distinct = _dictionary_encode(
            pa.concat_arrays([other_tokens, plain_tokens])
        )
        inverse_order = np.argsort(
            np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        )
        chunks_per_text = build_list_array(offsets, chunks.indices)
        return PreTokens(
            expand_indices(chunks_per_text, tokens_per_chunk.take(inverse_order)),
            distinct,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 gives U+FFFD."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = build_list_array(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._pre_tokens, texts.to_pylist()), pa.list_(pa.binary()))

    def _pre_tokens(self, text: str) -> list[bytes]:
        pre_tokens = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                pre_tokens.append(ADDED_TOKEN_MARKER + part.encode())
            else:
                pre_tokens += [
                    raw_bytes(piece) for piece, _ in self._split(self._normalize(part))
                ]
        return pre_tokens


def _dictionary_encode(pre_tokens: pa.ListArray) -> PreTokens:
    encoded = pre_tokens.values.dictionary_encode()
    return PreTokens(
        build_list_array(pre_tokens.offsets, encoded.indices), encoded.dictionary
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split where whitespace follows non-whitespace, or a comma or period follows ``a``-``z``.

    Returns the offset of each text's first chunk, and the chunks of all texts as a zero-copy view
    of the input buffer.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data_buffer = data_buffer[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    data = np.frombuffer(data_buffer, np.uint8)

    is_boundary = np.zeros(len(data) + 1, bool)
    non_space_lengths = _IS_NON_WHITESPACE[data]
    is_space = (data == ord(" ")) | (data == ord("\n"))
    for length in (1, 2, 3):
        is_boundary[length:-1] |= is_space[length:] & (
            non_space_lengths[:-length] == length
        )
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_boundary[1:-1] |= (
        is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return np.searchsorted(chunk_offsets, text_offsets), chunks


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None or step["type"] != "Sequence":
        return [step] if step else []
    return list(
        chain(
            *map(
                _flatten_steps,
                step.get("normalizers") or step.get("pretokenizers") or [],
            )
        )
    )


def _matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in pattern.items())
        for pattern in patterns
    )


def _check_supported(config: dict, steps: list[dict]) -> None:
    model = config["model"]
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    if (
        model.get("type") != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or not any(step["type"] == "ByteLevel" for step in steps)
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
