"""Batch encoding and decoding with a byte-level BPE vocabulary."""

import json
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Texts, to_list_array, sizes_to_offsets, release_memory
from tillhouse.sources.files import HadoopFileSystem

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_CHARS = 64 << 20

# Size limit and hash slot count of each worker's cache of words and their token ids.
_MEMORY_BYTES = 32 << 20
_SLOTS = 1 << 22
_SLICE_BYTES = 2 << 20
_MIN_BYTES_PER_CALL = 8192


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors, where :meth:`Vocabulary.of` loads it."""
    return spark.sparkContext.broadcast(
        {"definition": read_tokenizer_json(spark, path)}
    )


def read_tokenizer_json(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer file, validate its size and type, and return its JSON.

    ``path`` is a local path or any URL that Spark can read. The default file is in ``TOKENIZER_DIR``.
    Only plain byte-level BPE is supported, since concatenating partial encodings is not exact for other tokenizers.
    """
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    definition = HadoopFileSystem(spark, uri).read_text(uri)
    if len(definition) > MAX_FILE_CHARS:
        raise ValueError(f"{path} is too large to send to every executor")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    depends_on_context = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        config["model"].get("type") != "BPE"
        or not is_byte_level
        or alters_text
        or depends_on_context
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class TokenBytes:
    """Lookup table from token id to bytes, which is sufficient for decoding."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # Vocabulary files represent non-printable bytes as characters starting at U+0100.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
        tokens = config["model"]["vocab"].items()
        id_to_bytes = {
            id_: token.translate(to_byte).encode("latin-1", "ignore")
            for token, id_ in tokens
        } | self.added
        # The last entry is for unknown ids.
        self._bytes = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.widths = Texts.of(self._bytes).sizes

    def spell(self, ids: np.ndarray) -> bytes:
        return Texts.of(self._bytes.take(ids)).data.tobytes()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        tokens = Texts.of(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = Texts(
            tokens.data,
            tokens.offsets[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_list()], pa.string()
        )


class _ByteStringBuffer:
    """Append-only buffer of byte strings, backed by arrays that grow in place. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + 8 * len(self._offsets)

    def extend(self, strings: Texts) -> None:
        self._offsets.frombytes((strings.offsets[1:] + len(self._data)).tobytes())
        self._data += strings.data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        stored = Texts(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int64)
        )
        return stored.to_arrow().take(indices)


class Vocabulary(TokenBytes):
    """Encoder that caches token ids per word and calls the tokenizers library only on cache misses."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.longest_added = max(map(len, self.added.values()), default=0)
        self._marks = bytes(
            set(string.punctuation.encode()).difference(*self.added.values())
        )
        self._forget()

    @classmethod
    def of(cls, vocab_broadcast: Broadcast) -> "Vocabulary":
        """Return the vocabulary for a broadcast tokenizer file, loaded once per worker and reused across tasks."""
        if "opened" not in vocab_broadcast.value:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            vocab_broadcast.value["opened"] = cls(vocab_broadcast.value["definition"])
            release_memory()
        return vocab_broadcast.value["opened"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids without adding special tokens."""
        return pa.concat_arrays(
            [
                self._encode_slice(chunk)
                for chunk in Texts.of(texts).slices(_SLICE_BYTES)
            ]
        )

    def encode_one(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            np.int32,
        )

    def _encode_slice(self, texts: Texts) -> pa.ListArray:
        split_mask = self._may_cut(texts)
        split_mask[texts.offsets] = True
        splits = np.flatnonzero(split_mask)
        words = Texts(texts.data, splits).to_arrow().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = Texts.of(self._ids.take(cache_indices).take(words.indices))
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        return to_list_array(
            ids.data.view(np.int32),
            np.diff(ids.offsets[np.searchsorted(splits, texts.offsets)]) // 4,
        )

    def _may_cut(self, texts: Texts) -> np.ndarray:
        """Mark split points that no token spans: a space or newline after a non-space, or punctuation after a letter."""
        positions = np.flatnonzero(texts.among(b" \n" + self._marks))
        current, prev1, prev2, prev3 = (
            texts.data[np.maximum(positions - lag, 0)] for lag in range(4)
        )
        # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
        after_non_space = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
        split_mask = np.zeros(len(texts.data) + 1, bool)
        split_mask[positions] = np.where(current <= 0x20, after_non_space, after_letter)
        return split_mask

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        word_bytes = Texts.of(words)
        slots = (
            word_bytes.fingerprints(word_bytes.offsets[:-1], word_bytes.offsets[1:])
            % _SLOTS
        )
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        uncached_words = words.filter(is_miss)
        cache_indices[is_miss] = self._slots[slots[is_miss]] = len(
            self._words
        ) + np.arange(len(uncached_words))
        for chunk in Texts.of(uncached_words).slices(_MIN_BYTES_PER_CALL):
            self._ids.extend(self._encode_words(chunk))
            self._words.extend(chunk)
        return cache_indices

    def _encode_words(self, words: Texts) -> Texts:
        """Encode words in one call, concatenating them where safe, then split the ids per word by byte offset."""
        splits = np.union1d(words.offsets[~self._may_cut(words)[words.offsets]], [0])
        pieces = [piece.decode() for piece in Texts(words.data, splits).to_list()]
        [encoding] = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return Texts(
            ids.view(np.uint8),
            4 * np.searchsorted(sizes_to_offsets(self.widths[ids]), words.offsets),
        )

    def _forget(self) -> None:
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._slots = np.zeros(_SLOTS, np.int32)
