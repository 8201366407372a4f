import os
import random

import sentencepiece

from meteolake.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_counts_as_the_library(spark):
    rng = random.Random(3)
    odd = [None, "", " ", "   ", "\n", " \n \n", "a\n\nb", "</s><s> <unk>", "▁x ▁", "x  y   z ", "\t tab\r\n", "日本語 テキスト", "🙂" * 50, "é" * 500, "word " * 30_000, "\x00 a", "ﬁ ① ａ", "a b　c​d"]
    texts = odd + [rng.choice([" ", "\n", "  "]).join("".join(rng.choices(["the", "ß", "tion", "9", ".", "un", "é"], k=rng.randint(1, 6))) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, n_tokens string").repartition(3)
    got = count_tokens(docs, MODEL).collect()
    assert len(got) == len(rows) + 4
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(own.encode(text))), text[:50]


def test_no_documents(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
