"""Broadcast a ``tokenizers`` vocabulary file to Spark tasks and encode text word by word."""

import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewright.llm.words import replace_words, split_words
from tablewright.storage.files import Location, SharedPath

# Limits for the word cache in each worker process.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64

_PROBE = "Words  don't\tmerge,\nacross. CAFÉ spaces (or 12.5%)!. Do they?\r\n"

# Latin and Cyrillic letters, whose normalisation and casing do not depend on the next letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x500)])))


class WordEncoder:
    """Encodes UTF-8 text as token ids, packed into bytes using the narrowest ``id_type`` that fits."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        # Reserve the type's maximum value as a sentinel for gaps.
        self.id_type = "H" if max(tokenizer.get_vocab().values()) < 0xFFFF else "I"
        self._cache = _WordCache(self)
        self._spellings = _build_letter_normalization_map(tokenizer)
        plain_letters = "".join(map(chr, self._spellings))
        self._is_plain = re.compile(
            f"[{plain_letters}]+" if plain_letters else "(?!)"
        ).fullmatch
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        [per_word_ids] = self._encode_by_word([_PROBE.encode()])
        # Whether per-word encoding matches full-text encoding. False if spaces are encoded.
        self.works_by_word = per_word_ids == self._encode_whole(
            _PROBE.encode()
        ) and not any(
            content.isalpha() or set(content) & set(" \t\r\n.,")
            for content in added_tokens
        )

    def encode_word(self, word: bytes) -> bytes:
        decoded_word = word.decode(errors="replace")
        if not self._is_plain(decoded_word):
            return self._encode_whole(word)
        # Fast path: plain words can skip the library's normalisation and pre-tokenisation, which
        # account for most of its cost.
        tokens = self.model.tokenize(decoded_word.translate(self._spellings))
        return array(self.id_type, [token.id for token in tokens]).tobytes()

    def encode_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        if self.works_by_word:
            return self._encode_by_word(texts)
        return list(map(self._encode_whole, texts))

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = map(
            self._cache.__getitem__,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        )
        return replace_words(
            words, pa.array(ids, pa.binary()).take(dict_encoded.indices)
        )

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self.id_type, encoding.ids).tobytes()


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalised, pre-tokenised form. Empty if that depends on context."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer:
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
        return [text]

    letter_map = {
        letter: pieces[0]
        for letter in _LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    is_context_independent = pre_tokenize("".join(letter_map)) == [
        "".join(letter_map.values())
    ]
    return str.maketrans(letter_map) if is_context_independent else {}


class _WordCache(dict):
    """Cache of packed token ids by word.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, encoder: WordEncoder):
        self.encode_word = encoder.encode_word

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode_word(word)
        if len(self) >= MAX_CACHED_WORDS:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class SharedTokenizer:
    """A broadcast tokenizer for use in Spark tasks; see ``load_tokenizer``."""

    def __init__(self, state: Broadcast):
        self._state = state

    def encoder(self) -> WordEncoder:
        """Return this process's encoder, cached across tasks for the lifetime of the broadcast."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"]


def load_tokenizer(spark: SparkSession, path: Location) -> SharedTokenizer:
    """Read a tokenizer file once and broadcast it. Paths without a scheme are treated as local."""
    is_local = ":/" not in str(path)
    definition = (
        Path(path).read_text("utf-8")
        if is_local
        else SharedPath(spark, path).read_text()
    )
    return SharedTokenizer(spark.sparkContext.broadcast({"definition": definition}))
