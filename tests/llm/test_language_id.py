"""Language identification against a plain statement of the model, and with many languages. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import pyarrow as pa
import pytest

from threadlens.llm.language_id import ORDER, SIZE, SYMBOLS, identify_languages, train_context_tree


def symbols(text: str) -> list[int]:
    found = [int(SYMBOLS[b]) for b in text.lower().encode()]
    return [s for i, s in enumerate(found) if s or not i or found[i - 1]]


def bits(text: str, samples: list[str]) -> float:
    """Code length of ``text`` after ``samples`` of one language, symbol by symbol from the longest context down."""
    seen = {k: Counter() for k in range(ORDER + 1)}
    for sample in samples:
        row = [0] * ORDER + symbols(sample)
        for i in range(ORDER, len(row)):
            for k in seen:
                seen[k][tuple(row[i - k : i + 1])] += 1
    total, row = 0.0, [0] * ORDER + symbols(text)
    for i in range(ORDER, len(row)):
        for k in range(ORDER, -1, -1):
            after = [n for gram, n in seen[k].items() if gram[:-1] == tuple(row[i - k : i])]
            own = seen[k][tuple(row[i - k : i + 1])]
            if own:
                total -= log2(own / (sum(after) + len(after)))
                break
            if after:
                total -= log2(len(after) / (sum(after) + len(after)))
        else:
            total += log2(SIZE)
    return total


def test_code_lengths_equal_a_plain_model(spark):
    samples = {"aa": ["Banana band, banal bandana!", "a cab"], "bb": ["Über öde Öfen 12 34", "ofen"]}
    table = spark.createDataFrame([(lang, t) for lang, texts in samples.items() for t in texts], "lang string, text string")
    tree = train_context_tree(table)
    texts = ["banana", "Öfen und bandana...  cab", "xyz 漢字", "", "b"]
    got = tree.score(pa.array(texts))
    assert tree.languages == ["aa", "bb"]
    for row, text in zip(got, texts):
        assert row.tolist() == pytest.approx([bits(text, samples[lang]) for lang in tree.languages], abs=1e-3)


def test_thirty_languages_keep_the_context_length(spark):
    # Languages with the same letters and the same pairs of them: only longer contexts tell them apart.
    def words(seed: int) -> list[str]:
        numbers = random.Random(seed)
        return ["".join(numbers.choices("abcdefghijklmnopqrstuvwxyzéöñßçø", k=6)) for _ in range(60)]

    languages = {f"l{i:02}": words(i) for i in range(30)}
    numbers = random.Random(1)
    rows = [(i, " ".join(numbers.choices(languages[lang], k=30)), lang) for i, lang in enumerate(sorted(languages) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(train_context_tree(docs).found) == ORDER + 1
    got = identify_languages(docs).filter("held_out").collect()
    truth = {i: lang for i, _, lang in rows}
    assert len(got) > 100 and sum(r.lang_pred == truth[r.doc_id] for r in got) > 0.95 * len(got)
