"""Token ids of whole texts, by a tokenizer that drops white space.

Corpora repeat their words, so the tokenizer sees each distinct word once and a
text's ids are the joined ids of its words.  The result is the tokenizer's own:
it folds case, never looks across white space, and always parts a letter from
the punctuation behind it.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from wardspark.llm.spans import LOWER, WordMemory, text_bytes, words

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123)]] = True
_BEHIND = np.zeros(256, bool)
_BEHIND[[*b".,;:!?*$%&#"]] = True


class WordEncoder:
    """Encodes texts with the tokenizer described by the JSON text ``spec``, which must mark the ends of words."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(spec)["model"]
        suffix = model.get("end_of_word_suffix")
        if not suffix:
            raise ValueError("this tokenizer doesn't mark the ends of words")
        self._last = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._last[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self._memory = WordMemory(self._learn, "<u4")

    def _learn(self, found: list[bytes]) -> list[np.ndarray]:
        """Ids of each word: those of letters only go in groups, cut at the word ends; any other alone."""
        texts = [w.decode() for w in found]
        out: list = [None] * len(texts)
        plain = [k for k, w in enumerate(texts) if w.isalpha()]
        groups = [plain[at : at + 200] for at in range(0, len(plain), 200)]
        joined = [" ".join([texts[k] for k in group]) for group in groups]
        for group, e in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(group):
                for k, a, b in zip(group, [0, *ends.tolist()], ends.tolist()):
                    out[k] = ids[a:b]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, e in zip(rest, self._tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)):
            out[k] = np.array(e.ids, "<u4")
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 positions at which texts begin; null counts as empty."""
        data, at = text_bytes(texts)
        data = LOWER[data]
        begin, end, first = words(data, at)
        parted = _LETTER[data[:-1]] & _BEHIND[data[1:]]
        parted[at[(at > 0) & (at < len(data))] - 1] = False
        cut = np.flatnonzero(parted) + 1
        # A stable sort merges two sorted runs in one pass.
        begin, end = (np.sort(np.concatenate([x, cut]), kind="stable") for x in (begin, end))
        ids, bounds = self._memory.lookup(data, begin, end)
        return ids, bounds[np.searchsorted(begin, at)]
