"""Token ids of a word-level BPE tokenizer, with a memory for words."""

from __future__ import annotations

import os
import re
from array import array

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core

from tokenizers import Tokenizer, pre_tokenizers

#: Words of these characters only are split into runs of letters and of marks,
#: whose ids do not depend on what stands beside them.
SIMPLE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ.,!?;:|*#$%&()-]+")
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")
LETTERS = "".join(map(chr, range(0xDF, 0x100))).replace("÷", "")


class TokenBytes:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The tokenizer drops white space and never joins words, so a text's ids are
    those of its words in order. Words and their parts are encoded once and
    remembered together, as a part is encoded like a word that equals it: the
    first ``most`` of them, among them all frequent ones.
    """

    def __init__(self, path: str, most: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({letter: spelled(letter)[0][0] for letter in LETTERS})
        self.known: dict[str, bytes] = {}
        self.most = most

    def _run(self, run: str) -> bytes:
        ids = self.known.get(run)
        if ids is None:
            spelled = run if run.isascii() else run.translate(self.spelling)
            ids = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
            if len(self.known) < self.most:
                self.known[run] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if SIMPLE.fullmatch(word):
            return b"".join(map(self._run, RUNS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = {word for word in words if word not in self.known}
        for word in new:
            self.known[word] = self._word(word)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.most:
            for word in new:
                del self.known[word]
        return ids
