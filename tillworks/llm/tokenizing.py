"""Encode texts with the ``tokenizers`` library, caching results so that each distinct word is tokenized once."""

import functools
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    MemoizedMapper,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    concat_lists,
    list_offsets,
    lengths_to_offsets,
)

# The dtype of token ids in a binary column. Decode them with ``numpy.frombuffer(tokens, TOKEN_DTYPE)``.
TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
_LATIN_END = 0x250
_PROBE_TEXT = (
    "It's a  test, of\nwords.\n\n Café au lait,12 3.5 x... (y) 你好 мир \t end. "
)


def vocabulary_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. Its bytes are serialized with the tasks, so executors need no local copy."""
    return Path(path).read_bytes()


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the given byte positions, returning the segments and each text's offsets into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the boundaries common to word-based tokenizers.

    These fall between a visible character and a space or line feed, and between an ASCII letter and a period or comma.
    """
    data, offsets = flatten_bytes(texts)
    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
    follows_visible = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | (prev3 == 0xE0)
        | (prev3 >= 0xE4)
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data.take(punctuation - 1, mode="clip") | 0x20
    return split_texts(
        data,
        offsets,
        np.append(
            whitespace[follows_visible],
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ),
    )


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Falls back to encoding whole texts if the tokenizer does not split where ``split_at_word_boundaries`` does. If it
    preprocesses Latin words character by character, as nearly all do, those words are passed directly to its model,
    which is four times as fast.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._memo = (
            MemoizedMapper(self._encode_words) if self._splits_after_words() else None
        )
        self._spelling = self._latin_spelling()

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _splits_after_words(self) -> bool:
        def split_words(text: str) -> list[str]:
            return split_at_word_boundaries(pa.array([text]))[0].to_pylist()

        if any(
            token.rstrip or token.single_word or len(split_words(token.content)) > 1
            for token in self._added
        ):
            return False
        return self._pre_tokens(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._pre_tokens, split_words(_PROBE_TEXT)))
        )

    def _latin_spelling(self) -> dict[int, str]:
        """Map each Latin letter and a leading space to its pre-tokenized form; empty if unsafe for whole words."""
        char_map = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            match self._pre_tokens(f"a{letter}a"):
                case [pre_token]:
                    char_map[ord(letter)] = pre_token[1:-1]
        letters = "".join(map(chr, char_map))
        char_map[ord(" ")] = "".join(self._pre_tokens(" a"))[:-1]
        is_consistent = all(
            self._pre_tokens(word) == [word.translate(char_map)]
            for word in (letters, f" {letters[::-1]}")
        )
        return (
            char_map
            if is_consistent
            and all(token.content.strip(f" {letters}") for token in self._added)
            else {}
        )

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        token_ids, lengths = [], []
        for batch in batched(strings.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(
            np.array(token_ids, TOKEN_DTYPE), lengths_to_offsets(lengths)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._spelling:
            return self._encode_each(words)
        letters = "".join(map(chr, self._spelling)).strip()
        is_latin = pc.match_substring_regex(words, f"^ ?[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        offsets = [0]
        for word in words.filter(is_latin).to_numpy(zero_copy_only=False):
            token_ids += [
                token.id for token in tokenize(word.translate(self._spelling))
            ]
            offsets.append(len(token_ids))
        encoded = pa.concat_arrays(
            [
                to_list_array(np.array(token_ids, TOKEN_DTYPE), offsets),
                self._encode_each(words.filter(~is_latin)),
            ]
        )
        return encoded.take(
            np.where(
                is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
            )
            - 1
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and each text's offsets into them."""
        if self._memo:
            words, word_offsets = split_at_word_boundaries(texts)
            encoded = concat_lists(self._memo(words), word_offsets)
        else:
            encoded = self._encode_each(texts)
        offsets = list_offsets(encoded)
        return np.insert(
            encoded.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


@functools.lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the encoder for a tokenizer file, cached per process so that later tasks reuse its word cache."""
    return TextEncoder(definition)
