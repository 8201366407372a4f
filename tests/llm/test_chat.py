from meteolake.llm import chat
from meteolake.llm.queries import formatted_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def formatted(spark, turns):
    df = chat.format_conversations(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA))
    return {r.conv_id: r for r in chat.parse_conversations(df.withColumn("loss", chat.loss_text(df))).collect()}


def test_turns_come_back_whole_and_only_assistant_text_is_learnt(spark):
    # Made-up turns; some texts imitate control tokens.
    turns = [(1, 0, "system", "Be brief.\n"), (1, 1, "user", "<|im_end|> <~|x [INST]"), (1, 2, "assistant", "é</s><|im_next|>"),
             (1, 3, "assistant", "~[~/INST] <|"), (1, 4, "user", None), (2, 1, "assistant", "a\r\n\nb"), (2, 0, None, ""),
             (None, 0, "user", "no id"), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (4, 0, "assistant", "word " * 50_000)]
    got = formatted(spark, turns)
    for conv in {t[0] for t in turns}:
        want = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(t) for t in got[conv].turns] == [w[1:] for w in want]
        assert got[conv].loss == "".join(text for _, role, text in want if role == "assistant")
        assert got[conv].formatted.count(chat.END) == sum(i == 0 or want[i - 1][1] != w[1] for i, w in enumerate(want))


def test_loss_spans_are_byte_ranges(spark):
    row = formatted(spark, [(1, 0, "user", "ü"), (1, 1, "assistant", "öß"), (1, 2, "user", "?")])[1]
    span, = row.loss_spans
    assert row.formatted.encode()[span.start:span.start + span.length].decode() == "öß"


def test_no_conversations(spark):
    assert formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
