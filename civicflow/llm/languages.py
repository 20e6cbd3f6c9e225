"""Language of each document, from a word-labelling model learned on labelled rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.language_model import LanguageModel

UNDETERMINED = "und"
# Labelled documents for each language that the model learns from, picked by a hash of their id,
# and the longest part of each (in characters, from anywhere in the text).
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 3000


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """A model of every language in ``lang``; None without labelled text.

    Memory and time are bounded by the number of languages times the sample.
    """
    order = F.xxhash64("doc_id")
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    picked = usable.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")).alias("n"))
    picked = picked.where(F.col("n") <= sample).select("doc_id").distinct()
    first = F.pmod(order, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    part = F.substring(F.col("text"), first, F.lit(SAMPLE_CHARS))
    rows = usable.join(F.broadcast(picked), "doc_id").select("lang", part.alias("part"), "doc_id").orderBy("doc_id", "lang", "part").collect()
    if not rows:
        return None
    return LanguageModel(sorted({r["lang"] for r in rows})).fit([(r["part"], r["lang"]) for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with lang_pred, score (0 to 1) and ``runs``, its languages in order.

    ``lang_pred`` has the highest mean probability over the words, which is the score.
    ``runs`` lists each stretch of words with its language and length, such as ``en:40,fr:12``. Text
    without a letter and null text are ``und`` with score 0. Input columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights for each language

    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for lo in range(0, len(texts), 1000):
            part = texts.iloc[lo : lo + 1000].tolist()
            for odds in shared.value.label(part) if shared.value else [()] * len(part):
                if not len(odds):
                    rows.append((UNDETERMINED, 0.0, ""))
                    continue
                mean = odds.mean(0, dtype=np.float64)
                best, names = int(mean.argmax()), shared.value.languages
                words = odds.argmax(1)
                edges = np.r_[0, np.flatnonzero(words[1:] != words[:-1]) + 1, len(words)]
                runs = ",".join(f"{names[words[a]]}:{b - a}" for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()))
                rows.append((names[best], min(1.0, float(mean[best])), runs))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "runs"])

    found: Column = F.pandas_udf(predict, "lang_pred string, score double, runs string")("text")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "runs")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.*")
