"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
from collections import Counter

import pytest

from fleetlake.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(60)] + ["same" + end for end in ("ation", "ition", "tion", "ations")]
    for word in list(words):
        for _ in range(3):
            place = rng.randrange(len(word))
            words.append(word[:place] + rng.choice(["", "a", "bé"]) + word[place + rng.randint(0, 1) :])
    out = [" ".join([word.capitalize() if rng.random() < 0.3 else word] * rng.choice([1, 5, 6, 6, 30, 200])) for word in words]
    return out + [None, "", "1234 !?", "aaaaaa,aaaaaa;aaaaaa aaaaaa-aaaaaa"]


@pytest.mark.parametrize("shared_by", [1, 4, 32])
def test_forms_match_all_pairs(spark, monkeypatch, shared_by):
    monkeypatch.setattr(spelling, "SHARED_BY", shared_by)
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = Counter(word for text in texts() for word in re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    others = {word: [other for other in counts if near(word, other)] for word in counts}
    form = {}
    for word, found in others.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts())], SCHEMA).repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(docs).collect()}
    assert found == {w: (form[w], root(w), n, len(others[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values()) and any(root(w) != form[w] for w in form if form[w])


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], SCHEMA)).isEmpty()
