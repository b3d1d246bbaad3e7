"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sunwake.llm.batches import per_text
from sunwake.llm.columns import sanitize_text, with_struct_fields

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 100_000_000
CHUNK_BYTES = 1 << 22
MAX_CACHE_BYTES = 1 << 25
ENCODE_BATCH_SIZE = 64
TRAILING_PUNCTUATION = ".,;:!?*#$%&"
# Latin, Greek and Cyrillic letters that stay letters when normalised and lower-cased, unlike İ.
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+[{TRAILING_PUNCTUATION}]*$"
# Detects tokenizers that are whitespace- or case-sensitive, or merge words with trailing punctuation.
PROBE_TEXT = " The  Sun's WIND,\tcalm!? \n\nÉté 2024... (x.y) a; b: c* d# e$ f% g&\r\x0b\x0cend. "


class Encoder:
    """Encodes texts as token ids, stored as little-endian unsigned 32-bit integers.

    If the tokenizer is case-insensitive and encodes words independently, each distinct word is
    encoded once and cached. This produces the same ids about ten times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self.is_wordwise = self._by_words(pa.array([PROBE_TEXT])) == self._whole(
            pa.array([PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text, without adding special tokens."""
        return self._by_words(texts) if self.is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.BinaryArray:
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        batches = batched(texts.to_numpy(zero_copy_only=False), ENCODE_BATCH_SIZE)
        encodings = chain.from_iterable(map(encode_batch, batches))
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def _by_words(self, texts: pa.Array) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        stripped = pc.utf8_rtrim(dict_encoded.dictionary, TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(dict_encoded.dictionary, PLAIN_WORD_PATTERN)
        base_words = pc.if_else(
            is_plain, pc.ascii_lower(stripped), dict_encoded.dictionary
        )
        has_suffix = pc.and_(is_plain, pc.not_equal(stripped, dict_encoded.dictionary))
        punctuated = pc.if_else(has_suffix, dict_encoded.dictionary, None)
        suffixes = pc.replace_substring_regex(
            punctuated, f"^[^{TRAILING_PUNCTUATION}]+", ""
        ).fill_null("")
        part_ids = self._recall(pa.concat_arrays([base_words, suffixes]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(base_words)], part_ids[len(base_words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def _recall(self, words: pa.Array) -> pa.BinaryArray:
        unique_words = words.unique()
        cache_hits = self._known.filter(pc.is_in(self._known["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        new_entries = pa.table({"word": cache_misses, "ids": self._whole(cache_misses)})
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        while self._known.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = self._known.slice(0, len(self._known) // 2)
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Add ``ids``: the text's token ids followed by ``eos_id``, as four little-endian bytes each.

    Null or empty texts yield only ``eos_id``, and long texts are never truncated. The tokenizer
    file is read on the driver and broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"A tokenizer file may have at most {MAX_TOKENIZER_BYTES} bytes: {path}"
        )
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return [
            pc.binary_join_element_wise(
                broadcast_state.value["encoder"].encode(texts), eos_bytes, b""
            )
        ]

    return with_struct_fields(
        docs, per_text(encode, sanitize_text(), "ids binary", CHUNK_BYTES)
    )
