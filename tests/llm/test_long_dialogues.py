"""Dialogues in several parts; all chats are made up for the tests."""

from quill.llm import perspectives

CHATS = "conv_id long, turn long, role string, text string"


def test_every_part_starts_with_the_scene(spark):
    rows = [(1, 0, "system", "Be kind"), (1, None, "system", "Always"), (1, 12, "system", "Be brief"), (1, 13, "system", "Be kind"), (1, None, "ann", "when?")]
    rows += [(1, t, "ann" if t % 2 else "bob", f"t{t}") for t in range(1, 30)]
    out = perspectives.rotate_perspectives(spark.createDataFrame(rows, CHATS), turns=10).where("participant = 'ann'").collect()
    said = {r["part"]: [m.split("\n")[1].removesuffix("<|im_end|>") for m in r["text"].split("<|im_start|>")[1:]] for r in out}
    assert set(said) == {0, 1, 2, None} and len(out) == 4
    assert said[0][:3] == ["Always", "Be kind", "t1"]
    assert said[1] == ["Always", "Be kind", "t10", "t11", "t12", "Be brief", "t13", "Be kind", *(f"t{t}" for t in range(14, 20))]
    assert said[2][:4] == ["Always", "Be kind", "Be brief", "t20"] and said[None] == ["Always", "Be kind", "Be brief", "when?"]
    for r in out:
        assert all(r["text"][s["start"]:s["end"]].endswith("<|im_end|>\n") for s in r["spans"])
        assert r["text"].count("<|im_start|>assistant") == len(r["spans"])


def test_rows_without_turn_or_dialogue_come_in_bounded_parts(spark):
    rows = [(1, None, "ann", f"a{i}.") for i in range(2000)] + [(None, i % 3, "bob", f"b{i}.") for i in range(2000)] + [(None, None, "bob", "c0.")] * 500
    out = perspectives.rotate_perspectives(spark.createDataFrame(rows, CHATS), turns=50).collect()
    assert max(len(r["spans"]) for r in out) < 100
    found = sorted(r["text"][s["start"]:s["end"]].split("<")[0] for r in out for s in r["spans"])
    assert found == sorted({text for *_, text in rows})
