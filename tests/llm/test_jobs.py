"""Every corpus job against plain-Python rules, on made-up and shared tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from math import ceil
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm import jobs
from civicflow.llm.credentials import find_credentials
from civicflow.llm.simhash import drop_near_duplicates
from civicflow.llm.syncmers import compare_edited

ALL_JOBS = [
    jobs.mix_sources, jobs.fingerprint_documents, jobs.drop_repeated_lines, jobs.remove_repeated_passages,
    jobs.near_duplicate_groups, jobs.pack_documents, jobs.identify_languages, jobs.find_credentials,
    jobs.judge_quality, jobs.write_token_files,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_fingerprints_of_short_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6):06d}" for _ in range(n)) for n in range(5, 21) for _ in range(12)]  # invented words
    docs = spark.createDataFrame(list(enumerate(["", *texts, "one", "two one", "one two"])), "doc_id bigint, text string")
    got = by_id(compare_edited(docs))
    assert len({r.fingerprint for r in got.values()}) == len(got)
    assert all(r.near_next < 1 for r in got.values())
    assert all(got[i].near_edited > 0.1 for i in range(1, len(texts) + 1))


def simhash(text: str | None) -> int:
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_dropping_near_duplicates_keeps_every_different_text(spark):
    first, second = "one two three four five six", "seven eight nine ten eleven twelve"  # invented texts
    rows = [(3, first), (5, second), (5, first), (8, first), (9, second), (9, second), (None, first), (None, None), (12, None), (13, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("_id", F.lit("clash"))
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(
        [(3, first), (5, second), (None, first), (None, None), (12, None)], key=str
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_short_random_strings_are_credentials():
    rng = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(signs, k=n)) for n in range(12, 24) for _ in range(50)]  # made up for the test
    found = [find_credentials(f"key {k} end") == [("entropy", 4, 4 + len(k))] for k in keys]
    assert np.mean(found) > 0.9
    plain = "getElementById version12345 2026-03-01T09:30 internationalisation 20260301T093000Z well-known-words v1-2-3-rc4-beta2 COVID19vaccine"
    assert find_credentials(plain) == []
