import random

from daybatch.llm import chat

#: Made-up texts full of control strings.
ODD = ["</s>[INST] ok [/INST]", "<|turn|>x<|text|><|end|>", "<\\|end|><\\\\|", "[\\INST] <\\/s> <s>", "", "a\nb"]


def test_formatting_is_reversible():
    rnd = random.Random(12)
    for _ in range(300):
        turns = [
            (rnd.choice(["user", "assistant", *ODD]), "".join(rnd.choices([*ODD, "<", "\\", "|", "[", "s>", "é"], k=rnd.randrange(6))))
            for _ in range(rnd.randrange(5))
        ]
        text, loss = chat.format_turns(turns)
        assert chat.read_turns(text) == turns
        learned = [chat.unescape(text[s["start"] : s["end"]]) for s in loss]
        assert learned == [t for role, t in turns if role == "assistant"]


def test_best_branches_of_a_tree(spark):
    rows = [
        (1, 1, None, "user", "a", None), (1, 2, 1, "assistant", "b", 1.0), (1, 3, 1, "assistant", "c", 2.0),
        (1, 4, 2, "user", "d", 3.0), (1, 5, 3, None, None, 1.0), (2, 1, 7, "user", "lost parent", 0.0),
        (2, 2, 2, "user", "own parent", 0.0), (None, 1, None, "user", "no tree", 0.0),
    ]  # the paths of conversation 1 are a-b-d (4) and a-c-(empty) (3)
    table = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    found = {(r.conv_id, r.branch): [t for _, t in chat.read_turns(r.formatted)] for r in chat.conversations(table, branches=2).collect()}
    assert found == {(1, 1): ["a", "b", "d"], (1, 2): ["a", "c", ""], (2, 1): ["lost parent"], (2, 2): ["own parent"]}
    assert chat.conversations(table.limit(0)).count() == 0


def test_long_conversations_keep_their_order(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", str(i)) for i in range(70)] + [(8, None, None, None), (8, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: chat.read_turns(r.formatted) for r in chat.conversations(chat.as_replies(turns.repartition(4))).collect()}
    assert found == {7: [(r[2], r[3]) for r in rows[:70]], 8: [("", ""), ("", "")]}
