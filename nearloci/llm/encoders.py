"""A common interface to the tokenizer libraries that exposes the token boundaries needed for splicing."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from nearloci.llm.documents import decode_texts

TEXTS_PER_BATCH = 32
WORDS_PER_BATCH = 1024
WORD_CACHE_BYTES = 48 << 20

# The published split pattern of word-level BPE tokenizers. None of its alternatives matches whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class EncodedText:
    """The token ``ids`` of a text, and the boundaries that no token can cross.

    ``tokens_before`` and ``chars_before`` hold each boundary's token offset and character offset.
    """

    ids: np.ndarray
    tokens_before: np.ndarray
    chars_before: np.ndarray


class TokenCountCache:
    """LRU cache of per-word token counts, limited to ``max_bytes``. Evicted words are re-encoded on their next use."""

    def __init__(
        self,
        count_tokens: Callable[[pa.Array], np.ndarray],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._count_anew = count_tokens
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._counts = np.zeros(0, np.int32)

    def count(self, distinct_words: pa.Array) -> np.ndarray:
        indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        is_hit = indices >= 0
        counts = np.full(len(distinct_words), -1, np.int32)
        counts[indices[is_hit]] = self._counts[is_hit]
        is_miss = counts < 0
        counts[is_miss] = self._count_anew(distinct_words.filter(is_miss))

        words = pa.concat_arrays([distinct_words, self._words.filter(~is_hit)])
        # Each word also takes four bytes for its offset and four for its count.
        n_cached = np.searchsorted(
            np.cumsum(pc.binary_length(words).to_numpy() + 8),
            self._max_bytes,
            side="right",
        )
        self._words, self._counts = (
            words[:n_cached],
            np.append(counts, self._counts[~is_hit])[:n_cached],
        )
        return counts


class HuggingFaceEncoder:
    """Encoder for a ``tokenizers`` JSON file. Pre-tokens are encoded independently, so they define the boundaries."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self.longest_special = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self.encodes_words_alone = _encodes_words_independently(config)
        self._recent_words = TokenCountCache(
            partial(self._count_each, at_once=WORDS_PER_BATCH)
        )

    def encode(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        # Normalization may split one character across two pre-tokens; exclude boundaries inside a character.
        boundaries = 1 + np.flatnonzero(
            (np.diff(encoding.word_ids) != 0) & (starts[1:] >= ends[:-1])
        )
        return EncodedText(
            np.array(encoding.ids, np.int32), boundaries, starts[boundaries]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each of many short texts, encoding each distinct word only once when that is exact."""
        if not self.encodes_words_alone:
            return self._count_each(texts, TEXTS_PER_BATCH)
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        dict_encoded = words.flatten().dictionary_encode()
        counts = self._recent_words.count(dict_encoded.dictionary.cast(pa.binary()))[
            dict_encoded.indices.to_numpy()
        ]
        return np.diff(
            np.cumulative_sum(counts, include_initial=True)[words.offsets.to_numpy()]
        )

    def _count_each(self, texts: pa.Array, at_once: int) -> np.ndarray:
        counts = np.zeros(len(texts), np.int32)
        for start in range(0, len(texts), at_once):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + at_once].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            counts[start : start + at_once] = list(map(len, encodings))
        return counts


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config is known to discard whitespace and never match or merge across it."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    safe_normalizers = [{"type": name} for name in ("NFC", "NFD", "Lowercase")]
    safe_normalizers.append(
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    )
    word_splitters = [{"type": "Whitespace"}, {"type": "WhitespaceSplit"}]
    word_splitters.append(
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    )
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in safe_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in word_splitters
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model.

    There is a boundary before each space, unless some vocabulary piece joins the preceding character to a space.
    """

    longest_special = 0
    encodes_words_alone = False

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self._joins_a_space = {
            left
            for piece in pieces
            for left, right in pairwise(piece)
            if right == SPACE_MARK
        }
        self._n_spaces = np.array([piece.count(SPACE_MARK) for piece in pieces])

    def encode(self, text: str) -> EncodedText:
        ids = np.array(self._processor.encode(text), np.int32)
        normalized, offsets = self._processor.normalize(text, with_offsets=True)
        space_positions = [
            pos for pos, char in enumerate(normalized) if char == SPACE_MARK
        ]
        space_to_token = np.repeat(np.arange(len(ids)), self._n_spaces[ids])
        boundaries = [
            i
            for i, pos in enumerate(space_positions)
            if pos and normalized[pos - 1] not in self._joins_a_space
        ]
        return EncodedText(
            ids,
            space_to_token[boundaries],
            np.array([offsets[space_positions[i]] for i in boundaries], np.int64),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text)) for text in decode_texts(texts)],
            np.int64,
        )


class BroadcastTokenizer:
    """A tokenizer file (a few megabytes) that is broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}.get(
            Path(path).suffix
        )
        if self._kind is None:
            raise ValueError(
                f"{path} is neither a tokenizers (.json) nor a sentencepiece (.model) file."
            )
        # Unlike a task closure, a broadcast value is serialized without code, so it cannot use this package's classes.
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )

    def encoder(self) -> HuggingFaceEncoder | SentencePieceEncoder:
        """Return the encoder, cached in the worker's copy of the broadcast so that its tasks share the word cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # A task has one core, but by default the library starts one thread per core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = self._kind(worker_state["content"])
        return worker_state["encoder"]
