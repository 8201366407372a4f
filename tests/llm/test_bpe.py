import os
import random

import numpy as np
import tokenizers

from meteolake.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    """Made-up texts with unusual words, scripts, white space and special strings."""
    rng = random.Random(5)
    odd = ["", None, " ", "\n\n  x", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "é" * 300, "aaaa" * 400, "I'll 've it's", "日本語 текст 🙂🙂", "\x1c\u0085 x\t\t", "1234567 ½³", "�\x00"]
    parts = ["tion", "th", "un", "ß", "é", "ing", "X", "ñ", "'s", "9", "the", "ab", "_", ".", "zz"]
    return odd + [" ".join("".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(rng.randint(1, 60))) for _ in range(400)]


def test_same_ids_and_texts_as_the_tokenizers_library(spark, monkeypatch):
    own = tokenizers.Tokenizer.from_file(VOCABULARY)
    own.no_truncation()
    own.no_padding()
    encode, decode = bpe.codec(spark, VOCABULARY)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string").withColumn("ids", encode("text"))
    got = docs.withColumn("decoded", decode("ids")).collect()
    assert len(got) == len(rows) + 5
    for r in got:
        want = own.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want, r.text
        assert r.decoded == own.decode(want, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(spark, monkeypatch):
    import json
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = bpe.ByteBpe(json.load(file))
    whole = [codec.encode([t])[0].tolist() for t in texts()]
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    assert [codec.encode([t])[0].tolist() for t in texts()] == whole


def test_no_rows(spark):
    encode, decode = bpe.codec(spark, VOCABULARY)
    assert spark.createDataFrame([], "text string").select(decode(encode("text"))).count() == 0
