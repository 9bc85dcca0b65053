"""A byte-level BPE tokenizer built on the ``tokenizers`` library, with a word cache for speed."""

import os
import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rxmill.llm.arrays import bounded_slices, to_list_array, lengths_to_offsets
from rxmill.llm.word_cache import CUT_BEFORE, CUT_BETWEEN, WordCache

_BYTES_PER_CALL = 1 << 18

# Latin and Cyrillic words, which the pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _build_safe_split_table() -> np.ndarray:
    """Map each byte pair to where the byte-level pre-tokenizer splits regardless of context."""
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    is_non_whitespace = ~np.isin(byte_values, _WHITESPACE_LEAD_BYTES)
    split_table = np.zeros((256, 256), np.uint8)
    split_table[np.ix_(is_letter, ~is_letter & (byte_values < 0x80))] = CUT_BETWEEN
    split_table[ord(" "), is_non_whitespace] = CUT_BEFORE
    split_table[ord("\n"), is_non_whitespace] = CUT_BEFORE | CUT_BETWEEN
    return split_table


def _byte_level_char_map() -> dict[int, int]:
    """Map bytes to vocabulary code points: printable bytes to themselves, others to 256 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | dict(zip(non_printable, count(256)))


def _to_id_list_array(ids: list[list[int]]) -> pa.Array:
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_offsets(list(map(len, ids))),
    )


class BytePairEncoder:
    """A BPE encoder that produces the same token ids as the ``tokenizers`` library.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table()
        self._cache = WordCache()

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token id."""
        char_to_byte = {
            code_point: byte for byte, code_point in _byte_level_char_map().items()
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [token.translate(char_to_byte).encode("latin-1") for token in tokens]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text produces no tokens."""
        return self._cache.encode(texts, self._cuts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        encoded_chunks = [
            _to_id_list_array(
                encode(group[chunk].to_numpy(zero_copy_only=False).tolist())
            )
            for group, encode in (
                (other_words, self._split_and_merge),
                (plain_words, self._merge),
            )
            for chunk in bounded_slices(group, _BYTES_PER_CALL)
        ]
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Apply BPE merges directly, which takes a third of the time of the full pipeline."""
        byte_to_char = _byte_level_char_map()
        tokenize = self._tokenizer.model.tokenize
        mapped_words = (
            ",".join(words)
            .encode()
            .decode("latin-1")
            .translate(byte_to_char)
            .split(",")
        )
        return [[token.id for token in tokenize(word)] for word in mapped_words]

    def _split_and_merge(self, words: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
