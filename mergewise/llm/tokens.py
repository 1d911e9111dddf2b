"""Token ids of whole texts from tokenizer definition files.

Two kinds of definition are supported. Byte-level ones are run by tiktoken,
which gives the same ids several times faster. Those that drop white space
never join characters across a space, so a text's ids are those of its words
put together, and a word that was seen before costs one lookup.

The string of an added token, such as ``<|endoftext|>``, gets that token's id.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from mergewise.llm.arrow import texts

END_ID = 1
_MARKS = ".,;:!?|*$%&#)"
#: How byte-level definitions cut a text before merging.
_BYTE_LEVEL_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: They write each byte as a visible character: itself, or the next one from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: b if b in _VISIBLE else 256 + sum(x not in _VISIBLE for x in range(b)) for b in range(256)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class ByteEncoder:
    """Encode texts with a byte-level definition to little-endian unsigned 32-bit ids.

    tiktoken refuses texts with about a million white-space characters in a
    row; those go through the tokenizers library.
    """

    def __init__(self, definition: str):
        import tiktoken

        self.definition, parsed = definition, json.loads(definition)
        byte_of = {chr(c): b for b, c in _BYTES.items()}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): n for t, n in parsed["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_CUT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return ids.astype("<u4", copy=False).tobytes()


class WordEncoder(dict):
    """Encode texts with a definition that drops white space and case, remembering the ids of words.

    ``remember`` bounds the number of words kept.
    """

    def __init__(self, definition: str, remember: int = 1_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(definition)["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        self.tokenizer = Tokenizer.from_str(definition)
        # Added tokens are cut out first. What looks like one in a lower-cased word was written otherwise.
        self.tokenizer.encode_special_tokens = True
        self.remember = remember

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isalpha() and stem[-1:].islower():
            # A letter and a mark are never in one token.
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha() and word.islower() and (word.isascii() or is_normalized("NFC", word)):
            # One piece for the merges: the tokenizer's earlier steps can be left out.
            piece = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= self.remember:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self.encode_words(part) for part in self.cut.split(text))
        return self.encode_words(text)

    def encode_words(self, text: str) -> bytes:
        # Python lower-cases a sigma by its place in the word, the tokenizer doesn't.
        plain = text if "\u03a3" in text else text.lower()
        # It composes characters first, and some capitals don't compose with a mark where their small letter does.
        if not (plain.isascii() or is_normalized("NFC", plain)):
            plain = text
        return b"".join(map(self.__getitem__, plain.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> ByteEncoder | WordEncoder:
    """The encoder of this process, which keeps what it learned from task to task."""
    return (WordEncoder if json.loads(definition)["model"]["end_of_word_suffix"] else ByteEncoder)(definition)


def encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int | None = END_ID) -> Iterator[tuple[int, bytes]]:
    """(``doc_id``, ids) of each row of ``doc_id`` and ``text``.

    Ids are little-endian unsigned 32-bit, followed by ``end_id`` unless it is
    None. A null text counts as empty.
    """
    encoder = encoder_of(definition)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
            yield doc, encoder.encode(text) + end
