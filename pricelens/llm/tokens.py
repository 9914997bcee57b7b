"""Byte-level BPE vocabularies, and texts as runs that such tokenizers always split apart."""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from array import array

import regex

#: The split pattern that the vocabulary files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space starts a token where no other white space touches it.
CUT = re.compile(r"(?<=\S)(?= \S)")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def bpe(vocabulary: bytes):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=token_ranks(vocabulary), special_tokens={})


def runs_of(text: str) -> list[str]:
    """The text cut where a single space starts a token; the runs after the first lack that space."""
    if text.isascii() and not ("  " in text or " \n" in text or "\n " in text or "\t" in text or "\r" in text
                               or "\v" in text or "\f" in text):
        return text.split(" ")
    first, *rest = CUT.split(text)
    return [first, *(run[1:] for run in rest)]


#: What the vocabulary with word ends takes as words; white space between them is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: How its tokens spell bytes: printable characters stand for themselves, the others for 256 and on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class WordEndEncoder:
    """Token ids by a tokenizer file whose tokens mark the ends of lower-case words.

    The file's merges are in the order of their tokens, so the tokens are ranks once their mark is a
    byte, which is several times faster.  Texts that hold that byte or characters beyond extended Latin, whose kinds and
    lower case libraries disagree on, are left to the tokenizers library.  Names of special tokens are ordinary text.
    """

    END, MARK = "\0", "</w>"
    USUAL = re.compile("[\x01-\u024f]*")

    def __init__(self, tokenizer: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True
        spelled = {chr(b): b for b in PRINTABLE} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
        content = json.loads(tokenizer)
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(spelled.__getitem__, token.removesuffix(self.MARK))) + self.END.encode() * token.endswith(self.MARK): rank
                 for token, rank in content["model"]["vocab"].items() if token not in special}
        self.encode = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def text_ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not self.USUAL.fullmatch(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        words = WORD.findall(unicodedata.normalize("NFC", text).lower())
        return array("I", self.encode("".join([word + self.END for word in words]))).tobytes()
