import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelvec.llm.ngram_model import log_probability, train

WORDS = ["a", "B", "c", "dd", "é", "f", "gg", "h"] + [f"w{n}" for n in range(60)]


def some_text():
    return " ".join(random.choice(WORDS[:8] if random.random() < 0.7 else WORDS) for _ in range(random.randrange(30)))


def split(text):
    return (text or "").encode().lower().split() + [b"</s>"]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words, pairs = Counter(), Counter()
        for text in texts:
            words = split(text)
            self.words.update(words)
            pairs.update(zip([b"<s>"] + words, words))
        self.after = defaultdict(Counter)
        for (first, word), count in pairs.items():
            self.after[first][word] = count
        self.before = Counter(word for _, word in pairs)
        self.pairs, self.size = len(pairs), len(self.words)
        self.cut, self.lower_cut = self.discounts(pairs.values()), self.discounts(self.before.values())

    @staticmethod
    def discounts(counts):
        n1, n2, n3, n4 = ([*counts].count(i) for i in range(1, 5))
        if 0 in (n1, n2, n3, n4):
            return [0, 0.5, 1, 1.5]
        y = n1 / (n1 + 2 * n2)
        return [0] + [min(max(i - (i + 1) * y * b / a, 0.05), i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]

    def lower(self, word):
        rest = sum(self.lower_cut[min(n, 3)] for n in self.before.values()) / self.pairs if self.pairs else 1
        own = max(self.before[word] - self.lower_cut[min(self.before[word], 3)], 0) / max(1, self.pairs)
        return own + rest / (self.size + 1)

    def chance(self, first, word):
        after = self.after.get(first)
        if not after:
            return self.lower(word)
        left = sum(self.cut[min(n, 3)] for n in after.values())
        return (max(after[word] - self.cut[min(after[word], 3)], 0) + left * self.lower(word)) / sum(after.values())

    def score(self, text):
        words, total = split(text), sum(self.words.values())
        return (len(words), sum(self.words[w] > 0 for w in words),
                sum(math.log10((self.words[w] + 1) / (total + self.size + 1)) for w in words),
                sum(math.log10(self.chance(*pair)) for pair in zip([b"<s>"] + words, words)))


@pytest.mark.parametrize("size", [200, 3, 0])
def test_scores_equal_a_plain_model(documents, size):
    random.seed(size)
    texts = [some_text() for _ in range(size)] + [None, ""][:size]
    plain, model = Plain(texts), train(documents(list(enumerate(texts))), "text")
    for first in (b"a", b"<s>", b"never seen"):
        assert abs(sum(plain.chance(first, w) for w in [*plain.words, b"another"]) - 1) < 1e-9
    tried = texts[:30] + [some_text() for _ in range(20)] + ["unknown words only", None]
    found = list(zip(*model.score(pa.array(tried, pa.string()))))
    assert np.allclose(found, [plain.score(t) for t in tried], atol=1e-6)


def test_held_out_text_is_likelier_than_by_single_words(documents):
    random.seed(1)

    def sentence():
        return " ".join(random.choice(["the red house stands", "a dog runs home", "we eat old bread"]) for _ in range(9))

    model = train(documents([(n, sentence()) for n in range(100)]), "text")
    rows = documents([(n, sentence()) for n in range(20)]).select(log_probability("text", model).alias("s")).collect()
    assert all(r.s.score > r.s.base_score / 2 for r in rows)
