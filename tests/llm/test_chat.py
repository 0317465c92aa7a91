"""Chat logs against a plain replay of their events. All events are made up."""

import random

from pyspark.sql import functions as F

from fleetlake.llm import chat

SCHEMA = "conv_id long, seq long, kind string, message long, role string, text string, segments string"
PIECES = ["<|end|>", "</s>", "[INST]", "<\\|", "[/INST]", "<", "|", "\\", " ok", "\n", "é", "<|start|>", ""]


def random_log(rng, conv_id):
    seq, opened, events = 0, [], []
    for _ in range(rng.randint(1, 25)):
        seq += rng.randint(1, 3)
        text = rng.choice([None, "".join(rng.choices(PIECES, k=4))])
        if not opened or rng.random() < 0.3:
            opened.append(len(opened))
            events.append((conv_id, seq, "open", opened[-1], rng.choice(["user", "assistant", "system", None]), text, "clash"))
        else:
            kind = rng.choice(["delta", "delta", "edit", "regenerate", "unknown", None])
            events.append((conv_id, seq, kind, rng.choice(opened), None, text, "clash"))
    return events


def replay(events):
    opened, live = [], {}
    for _, _, kind, message, role, text, _ in events:
        if kind == "open":
            opened.append(message)
            live[message] = [role or "", text or ""]
        if kind == "regenerate":
            for later in opened[opened.index(message) + 1 :]:
                live.pop(later, None)
        if message in live and kind in ("delta", "edit", "regenerate"):
            said = live[message]
            said[1] = {"delta": said[1] + (text or ""), "edit": text or "", "regenerate": ""}[kind]
    return [tuple(live[m]) for m in opened if m in live]


def test_chats_match_a_replay_and_read_back(spark):
    rng = random.Random(5)
    logs = {i: random_log(rng, i) for i in range(60)}
    events = [event for log in logs.values() for event in log]
    # Some events arrive twice, some belong nowhere.
    events += rng.sample(events, 40) + [(None, 1, "open", 1, "user", "x", ""), (1, None, "open", 90, "user", "x", ""), (1, 9, "delta", 99, None, "x", "")]
    rng.shuffle(events)
    chats = chat.render_chats(chat.rebuild_messages(spark.createDataFrame(events, SCHEMA).repartition(4)))
    read = chats.select(
        "conv_id",
        chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
        chat.trained_text(F.col("segments")).alias("trained"),
        chat.formatted_text(F.col("segments")).alias("formatted"),
    ).collect()
    expected = {i: replay(log) for i, log in logs.items()}
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == expected
    for r in read:
        assert r.trained == "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert r.formatted.count("<|") == 3 * len(r.turns) and "[INST]" not in r.formatted and "</s>" not in r.formatted


def test_no_events(spark):
    assert chat.render_chats(chat.rebuild_messages(spark.createDataFrame([], SCHEMA))).isEmpty()
