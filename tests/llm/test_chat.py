import os
import random

from feedwise.llm import chat

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_conversations_round_trip(spark):
    # Made-up turns with the template's own control strings inside the texts.
    rnd = random.Random(4)
    parts = ["<|endoftext|>", "<|", "\\", "<", "|", "é", "😀", "\n", " ", "  ", "word", "assistant", "\\|"]
    talks = {k: [(rnd.choice(["user", "assistant", "system"]), "".join(rnd.choice(parts) for _ in range(rnd.randrange(12))))
                 for _ in range(rnd.randrange(1, 7))] for k in range(300)}
    talks[300] = [("assistant", "long text " * 20_000)]
    rows = [(k, n, role, text or None) for k, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    read = chat.read_conversations(chat.format_conversations(turns, PATH), PATH).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == talks
    for r in read:
        assert r.loss_text == "".join(t for role, t in talks[r.conv_id] if role == "assistant")


def test_null_roles_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(None, 1, None, None), (1, 1, "user", "a"), (1, 1, "user", "a")], schema)
    read = chat.read_conversations(chat.format_conversations(turns, PATH), PATH).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == {None: [("", "")], 1: [("user", "a")] * 2}
    assert chat.format_conversations(turns.limit(0), PATH).count() == 0
