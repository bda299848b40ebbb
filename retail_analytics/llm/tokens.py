"""Token ids of whole texts from a public tokenizer file.

The word-level BPE tokenizers meant here never let a token span white space,
so the ids of a text are those of its words in turn.  Words repeat a lot; each
distinct one is tokenized once per Python worker.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

from retail_analytics.llm.texts import Texts


class WordTokenizer:
    """Ids by word, remembered for up to ``most_words`` distinct words."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where those of each text begin."""
        start, end, firsts = texts.words()
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(texts.n + 1, np.int64)
        distinct, first, which = np.unique(
            texts.hash_of(texts.prefix_hash(), start, end), return_index=True, return_inverse=True
        )
        if len(self.slots) + len(distinct) > self.most_words:
            self._clear()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.slots]
        if new:
            data = texts.data.tobytes()
            words = [data[start[j] : end[j]].decode("utf-8", "replace") for j in first[new]]
            for i, found in zip(new, self.tokenizer.encode_batch(words, add_special_tokens=False)):
                self.slots[keys[i]] = len(self.starts) - 1
                self.ids.extend(found.ids)
                self.starts.append(len(self.ids))
        slot = np.array([self.slots[k] for k in keys])[which]
        ids, starts = np.array(self.ids, np.uint32), np.array(self.starts, np.int64)
        lengths = starts[slot + 1] - starts[slot]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(before[-1]) + np.repeat(starts[slot] - before[:-1], lengths)
        return ids[at], before[firsts]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept between tasks."""
    return WordTokenizer(path)
