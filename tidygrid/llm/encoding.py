"""Tokenize texts with a pre-token cache, producing the same ids as the tokenizer library.

A *pre-token* here is the text between two guaranteed token boundaries: usually a word with its
leading space, or the punctuation after it. Each worker calls the library only for cache misses and
caches the results.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidygrid.llm.arrays import sizes_to_offsets
from tidygrid.llm.pre_tokens import TokenIdCache
from tidygrid.llm.texts import WHITE_SPACE, Texts, to_binary_array, to_text_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are passed between operators as binary columns with this element type.
TOKEN_DTYPE = np.dtype("<u4")

MAX_TOKENIZER_BYTES = 256 * 2**20

_TEXTS_PER_CALL = 20_000

# The pre-tokenization regex used by word-level BPE tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that are safe to cache because they never look across a word boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLIT = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_CACHEABLE_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL],
)
_CACHEABLE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Wraps a `tokenizers` .json or `sentencepiece` .model with a bounded pre-token cache.

    No special tokens, truncation or padding are applied. If the tokenizer is not known to encode
    words independently, texts are passed to it unsplit, which is slower but still exact.
    """

    def __init__(self, definition: bytes, suffix: str) -> None:
        self._cuts = np.zeros(2**16, bool)
        if suffix == ".model":
            model = SentencePieceProcessor(model_proto=definition)
            self.vocabulary_size = model.vocab_size()
            self._cache = TokenIdCache(self.vocabulary_size)
            self._library = lambda texts: model.encode(texts, num_threads=1)
            return

        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_buffer(definition)
        model.no_truncation()
        model.no_padding()
        self.vocabulary_size = max(model.get_vocab().values()) + 1
        self._cache = TokenIdCache(self.vocabulary_size)
        self._library = lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]
        config = json.loads(definition)
        if _supports_pre_token_cache(config):
            self._cuts = _build_boundary_table(
                [token["content"] for token in config["added_tokens"]]
            )

    def split(self, texts: Texts) -> np.ndarray:
        """Return the start offset of every pre-token, followed by the final end offset."""
        byte_values = np.frombuffer(texts.data, np.uint8)
        byte_pairs = byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(byte_pairs)

        # Do not split a run of whitespace, even if it includes non-ASCII whitespace.
        after_multibyte = np.flatnonzero(
            is_boundary[2:-1] & (byte_values[1:-1] >= 0x80)
        )
        space_suffixes = [int.from_bytes(space[-2:], "big") for space in _SPACES]
        is_boundary[
            after_multibyte[np.isin(byte_pairs[after_multibyte], space_suffixes)] + 2
        ] = False

        # Unlike a space, a single newline is not part of the following word.
        line_starts = (
            np.flatnonzero(is_boundary[:-2] & (byte_values[:-1] == ord("\n"))) + 1
        )
        is_boundary[line_starts] = (byte_values[line_starts] > ord(" ")) & (
            byte_values[line_starts] < 0x80
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as `TOKEN_DTYPE` bytes."""
        dict_encoded = pre_tokens.dictionary_encode()
        is_cached, cached_ids, cached_sizes = self._cache.find(
            to_text_buffer(dict_encoded.dictionary)
        )
        misses = dict_encoded.dictionary.filter(~is_cached)
        new_ids, new_sizes = self._ask_library(misses)
        self._cache.add(to_text_buffer(misses), new_ids, new_sizes)

        offsets = (
            sizes_to_offsets(np.append(cached_sizes, new_sizes)) * TOKEN_DTYPE.itemsize
        )
        token_ids = to_binary_array(
            np.concatenate([cached_ids, new_ids], dtype=TOKEN_DTYPE).tobytes(), offsets
        )
        new_positions = len(cached_sizes) + np.cumsum(~is_cached)
        positions = np.where(is_cached, np.cumsum(is_cached), new_positions) - 1
        return token_ids.take(positions[dict_encoded.indices.to_numpy()])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        texts = to_text_buffer(column)
        boundaries = self.split(texts)
        ids = to_text_buffer(
            self.encode_pre_tokens(to_binary_array(texts.data, boundaries))
        )
        offsets = (
            ids.bounds[np.searchsorted(boundaries, texts.bounds)]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids.data, TOKEN_DTYPE), offsets

    def encode_documents(
        self, column: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `end_id` to every text."""
        ids, offsets = self.encode(column)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask_library(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode without the cache, returning the concatenated ids and the count per pre-token."""
        ids, sizes = [np.empty(0, TOKEN_DTYPE)], []
        for start in range(0, len(pre_tokens), _TEXTS_PER_CALL):
            batch = pre_tokens[start : start + _TEXTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoded = self._library([text.decode(errors="replace") for text in batch])
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE))
            sizes += map(len, encoded)
        return np.concatenate(ids), np.array(sizes, np.int64)


class BroadcastEncoder:
    """Broadcasts a tokenizer file once. Each worker reuses one `Encoder` across its tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        file = Path(path)
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer.")
        self._suffix = file.suffix
        self._shared = spark.sparkContext.broadcast({"definition": file.read_bytes()})

    def local(self) -> Encoder:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], self._suffix)
        return worker_state["encoder"]


def _supports_pre_token_cache(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config.get(section)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    has_cacheable_pre_tokenizers = any(
        len(expected) == len(pre_tokenizers)
        and all(a.items() <= b.items() for a, b in zip(expected, pre_tokenizers))
        for expected in _CACHEABLE_PRE_TOKENIZERS
    )
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        has_cacheable_pre_tokenizers
        and all(
            step in _CACHEABLE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
        and not any("\n" in token["content"] for token in config["added_tokens"])
    )


def _build_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that have a pre-token boundary between them."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(WHITE_SPACE)] = True
    is_boundary[[space[0] for space in _SPACES if len(space) == 1], :] = False
    alphanumerics = list((string.ascii_letters + string.digits).encode())
    is_boundary[np.ix_(alphanumerics, list(string.punctuation.encode()))] = True
    for token in map(str.encode, added_tokens):
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()
