from pyspark.sql import functions as F

from tripkit.llm.chat import chat_turns, learn_speakers, rendered_chat

# made-up chats: (role, marker, text)
NAMES = {"user": ["User: ", "[Human] "], "assistant": ["Assistant: ", "[AI] "]}


def transcript(number, turns=6):
    lines, roles, starts = [], [], []
    for turn in range(turns):
        role = ("user", "assistant")[turn % 2]
        marker = NAMES[role][number % 2] if (number + turn) % 5 else ""
        text = [f"Could you explain point {turn} of plan {number}?"] if role == "user" else [f"Point {turn} means this.", "Note: it has a second line"]
        lines += [("" if marker else "\n") + marker + text[0], *text[1:]]
        size = sum(line.count("\n") + 1 for line in lines) - len(roles)
        roles += [role] * size
        starts += [True] + [False] * (size - 1)
    return "\n".join(lines), roles, starts


def test_roles_come_back_from_unseen_transcripts(spark):
    schema = "text string, line_roles array<string>, line_starts array<boolean>"
    rows = [transcript(n) for n in range(60)]
    odd = [(None, ["user"], [True]), ("two\nlines", ["user"], [True]), ("x", [None], [True]), ("x", None, None)]
    model = learn_speakers(spark.createDataFrame(rows + odd, schema))
    tests = spark.createDataFrame([transcript(n, 9) for n in range(100, 130)], schema)
    for row in tests.select("text", chat_turns(F.col("text"), model).alias("turns")).collect():
        assert [t.role for t in row.turns] == [("user", "assistant")[k % 2] for k in range(9)]
        assert row.turns[0].text.startswith("Could you") and row.turns[1].text.endswith("second line")
    few = spark.createDataFrame([(None,), ("",), ("User: hi\nAssistant: hello",)], "text string")
    turns = chat_turns(F.col("text"), model)
    assert [len(r[0]) for r in few.select(turns).collect()] == [0, 1, 2]
    assert few.select(rendered_chat(turns)).collect()[2][0] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>"


def test_model_without_examples(spark):
    model = learn_speakers(spark.createDataFrame([], "text string, line_roles array<string>, line_starts array<boolean>"))
    assert model.roles == ("user",) and "".join(t["text"] for t in model.turns("a\nb")).replace("\n", "") == "ab"
