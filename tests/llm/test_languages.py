"""Which words of odd texts have a language."""

from __future__ import annotations

from civicflow.llm.language_model import LanguageModel


def test_only_words_with_letters_count():
    model = LanguageModel(["aa", "bb"]).fit([("la le li", "aa"), ("zo zu za", "bb")] * 5)
    texts = ["½ ²", "12 ③ _", None, "", "x½ ²", "Ünï 日本"]
    assert [len(odds) for odds in model.label(texts)] == [0, 0, 0, 0, 1, 2]
