"""Trie-based byte-pair encoding (BPE) and decoding.

In a BPE token sequence, every pair of adjacent tokens is also the encoding of its own characters,
and no other sequence has that property. The last token of a prefix can therefore be derived from
the last tokens of the shorter prefixes. Each task sorts its distinct uncached words, which gives
the depth-first order of their trie, and computes the last token once per node.
"""

import json
import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationcast.llm.batches import to_list_array, concat_arrays, map_texts, split_words

# Per-worker size limits for the encoded-word cache and the token-pair caches.
REMEMBERED_BYTES = 40 << 20
REMEMBERED_PAIRS = 300_000

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_STAND_INS = {
    byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# Code point offset that turns the last character of a word into a distinct end-of-word symbol.
_LAST = 1024
_NO_TOKEN = -1
_KNOWN = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Preprocessing rules of word-level vocabularies, under which no token spans or contains whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Up to this code point, text is already NFC, and all Unicode versions agree on case and category.
_LAST_LATIN = "ɏ"


def encode(
    docs: DataFrame, tokenizer_file: str | None = None, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, matching the tokenizers library's output.

    ``tokenizer_file`` is a byte-level BPE vocabulary in that library's JSON format, by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. No special tokens are added, but those that appear
    in a text are recognised. With ``packed``, the ids are returned as a binary value of
    little-endian 32-bit integers instead of an array.

    Null or empty texts have no tokens, and long texts are never truncated. Rows are encoded
    independently without a shuffle, so document ids may be null or duplicated, and empty input
    gives empty output. Other columns pass through.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_file)

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = _get_codec(vocabulary).encode(texts)
        return ids if packed else _unpack_token_ids(ids)

    ids = map_texts(encode_slice, "binary" if packed else "array<int>", "text")
    n_tokens = F.octet_length("token_ids") / 4 if packed else F.size("token_ids")
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", n_tokens.cast("long")
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids``, packed or not, into a ``decoded`` column, keeping special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null or empty ``token_ids``
    decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    vocabulary = _broadcast_vocabulary(encoded, tokenizer_file)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary)
        is_list = pa.types.is_list(ids.type)
        chunks = (ids[start : start + 256] for start in range(0, len(ids), 256))
        return concat_arrays(
            codec.decode(chunk if is_list else _unpack_token_ids(chunk))
            for chunk in chunks
        )

    return encoded.withColumn("decoded", decode_batch("token_ids"))


def read_vocabulary(tokenizer_file: str | None = None) -> str:
    """Return the JSON text of ``tokenizer_file``, or of the default vocabulary if none is given."""
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    with open(path, encoding="utf-8") as file:
        return file.read()


class MergeTable:
    """The tokens of a BPE vocabulary, indexed by merge rank."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        ids = model["vocab"]
        alphabet = bytes(range(256)).decode("latin-1").translate(_STAND_INS)
        self._last_letter = {c: chr(ord(c) + _LAST) if suffix else c for c in alphabet}
        symbols = {c: c for c in alphabet} | {
            c + suffix: self._last_letter[c] for c in alphabet
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._numbers = {symbol: rank for rank, symbol in enumerate(symbols.values())}
        self._n_symbols = len(symbols)
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        for left, right in merges:
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"The merge {left!r} + {right!r} is repeated or out of order"
                )
            symbols[left + right] = symbols[left] + symbols[right]
            self._numbers[symbols[left + right]] = len(self._parts)
            self._parts.append(
                (self._numbers[symbols[left]], self._numbers[symbols[right]])
            )
        self._merged = {pair: rank for rank, pair in enumerate(self._parts) if pair}
        self._packed = [ids[token].to_bytes(4, "little") for token in symbols]
        self._lengths = [len(symbol) for symbol in symbols.values()]
        self._neighbours: dict[int, bool] = {}
        self._guesses: dict[int, int] = {}

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return the packed ids of each distinct word, using one depth-first trie traversal."""
        for cache in (self._neighbours, self._guesses):
            if len(cache) > REMEMBERED_PAIRS:
                cache.clear()
        get_candidate = self._guesses.get
        is_valid_pair = self._neighbours.get
        packed, lengths = self._packed, self._lengths
        marked_to_word = {
            word[:-1] + self._last_letter[word[-1]]: word for word in words
        }
        sorted_words, encoded = sorted(marked_to_word), {}
        # The last token of each prefix on the path from the root.
        path = [_NO_TOKEN]
        for word, depth in zip(sorted_words, _common_prefix_lengths(sorted_words)):
            del path[depth + 1 :]
            token = path[-1]
            for char in word[depth:]:
                token = get_candidate(token << 11 | ord(char))
                if (
                    token is None
                    or (n := lengths[token]) > 1
                    and not is_valid_pair(path[-n] << 20 | token)
                ):
                    token = self._search(path, word)
                path.append(token)
            depth, ids = len(word), []
            while depth:
                ids.append(packed[token := path[depth]])
                depth -= lengths[token]
            ids.reverse()
            encoded[marked_to_word[word]] = b"".join(ids)
        return encoded

    def _search(self, path: list[int], word: str) -> int:
        """Find the unique token that ends the next prefix and can follow the preceding token."""
        end = len(path)
        for start in reversed(range(end)):
            if (token := self._numbers.get(word[start:end])) is None:
                continue
            pair_key = path[start] << 20 | token
            if pair_key not in self._neighbours:
                self._neighbours[pair_key] = not start or self._can_follow(
                    path[start], token
                )
            if self._neighbours[pair_key]:
                break
        # The previous token and the new character cover this token, so cache it as their candidate.
        if end - start == 1 or end - start <= self._lengths[path[-1]] + 1:
            self._guesses[path[-1] << 11 | ord(word[end - 1])] = token
        return token

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse and check that no cross-boundary merge came first."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._n_symbols and right < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class Codec:
    """A BPE encoder and decoder that uses the tokenizers library only for text processing rules."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        self._merges = MergeTable(config["model"])
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            text: token_id.to_bytes(4, "little")
            for text, token_id in added_tokens.items()
        }
        longest_first = sorted(map(regex.escape, added_tokens), key=len, reverse=True)
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_token = {
            token_id: text
            for text, token_id in (config["model"]["vocab"] | added_tokens).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(n) for n in range(max(id_to_token) + 2)]
        )

        empty_model = {
            "model": config["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = Tokenizer.from_str(json.dumps(config | empty_model))
        self._is_word_level = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRETOKENIZERS
            and all(len(text.split()) == 1 for text in added_tokens)
        )
        self._find_words = regex.compile(_WORD_PATTERN).findall
        self._known = pa.RecordBatch.from_pylist([], _KNOWN)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if not self._is_word_level:
            return self._encode_all(texts.fill_null("").to_pylist())
        word_lists = split_words(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids_per_word = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            to_list_array(ids_per_word, word_lists.value_lengths()), b""
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        null_index = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, null_index, np.minimum(flat_ids, null_index))
        )
        counts = ids.value_lengths().fill_null(0)
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(ids)), counts)[
                np.asarray(tokens.is_valid())
            ]
            tokens = tokens.drop_null()
            counts = np.bincount(row_indices, minlength=len(ids))
        token_lists = to_list_array(tokens, counts)
        decoder = self._rules.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    def _encode_distinct(self, words: pa.StringArray) -> pa.BinaryArray:
        """Look up words in this worker's cache, encoding and caching any misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known.slice(0, 0)
        # Build the hash table on the few input words and probe it with the much larger cache.
        word_indices = pc.index_in(self._known["word"], words)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices.drop_null()] = np.flatnonzero(word_indices.is_valid())
        misses = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        new_entries = pa.record_batch(
            [misses, self._encode_all(np.asarray(misses))], schema=_KNOWN
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_rows)

    def _encode_all(self, texts: Iterable[str]) -> pa.BinaryArray:
        words, counts = [], []
        for text_words in map(self._words_of, texts):
            words += text_words
            counts.append(len(text_words))
        added_ids = {ids: ids for ids in self._added.values()}
        encoded = self._merges.encode(set(words).difference(added_ids)) | added_ids
        ids_per_word = pa.array(map(encoded.get, words), pa.binary())
        return pc.binary_join(to_list_array(ids_per_word, counts), b"")

    def _words_of(self, text: str) -> list[str | bytes]:
        """Split a text into byte-level words, replacing each added token with its packed id."""
        for added_token in self._added:
            if added_token in text:
                parts = self._added_pattern.split(text)
                word_lists = (
                    [self._added[p]] if p in self._added else self._words_of(p)
                    for p in parts
                )
                return list(chain.from_iterable(word_lists))
        if self._is_word_level and text.isascii() and text.isprintable():
            return [text.lower()] if text.isalpha() else self._find_words(text.lower())
        if self._is_word_level and max(text) <= _LAST_LATIN:
            words = self._find_words(text.lower())
            return [
                word.encode().decode("latin-1").translate(_STAND_INS) for word in words
            ]
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        return [word for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(text)]


def _common_prefix_lengths(sorted_words: list[str]) -> list[int]:
    """Return the length of each word's longest common prefix (LCP) with the previous word."""
    chars = np.frombuffer("".join(sorted_words).encode("utf-16-le"), "<u2")
    lengths = np.fromiter(map(len, sorted_words), np.int64, len(sorted_words))
    starts = lengths.cumsum() - lengths
    lcp = np.zeros_like(lengths)
    active = np.arange(1, len(sorted_words))
    while len(active):
        depth = lcp[active[0]]
        active = active[np.minimum(lengths[active], lengths[active - 1]) > depth]
        active = active[
            chars[starts[active] + depth] == chars[starts[active - 1] + depth]
        ]
        lcp[active] += 1
    return lcp.tolist()


def _check_supported(config: dict) -> None:
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    )
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE vocabularies are supported")
    unsupported = [name for name in options if model.get(name)]
    unsupported += [
        name for name in flags if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"These tokenizer options are not supported: {', '.join(unsupported)}"
        )


def _get_codec(vocabulary: Broadcast) -> Codec:
    """Build the codec once per worker, storing it and its word cache in the broadcast value."""
    if "codec" not in vocabulary.value:
        vocabulary.value["codec"] = Codec(vocabulary.value["definition"])
    return vocabulary.value["codec"]


def _broadcast_vocabulary(docs: DataFrame, tokenizer_file: str | None) -> Broadcast:
    """Validate and broadcast the vocabulary, whose size is independent of the corpus."""
    definition = read_vocabulary(tokenizer_file)
    _check_supported(json.loads(definition))
    return docs.sparkSession.sparkContext.broadcast({"definition": definition})


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    buffers = packed.fill_null(b"").to_pylist()
    return to_list_array(
        np.frombuffer(b"".join(buffers), "<i4"), [len(buf) // 4 for buf in buffers]
    )
