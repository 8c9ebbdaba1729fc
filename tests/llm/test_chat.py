from collections import defaultdict

from fretekit.llm.chat import render_perspectives


def plain_render(rows, part_turns=64):
    """Rendered text and learned parts by dialogue, part and speaker."""
    whole, out = defaultdict(set), {}
    for conv, turn, role, text in rows:
        whole[conv].add((turn, role or "unknown", text))
    for conv, turns in whole.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2] is not None, t[2] or ""))
        for start in range(0, len(turns), part_turns):
            before = [t for t in turns[:start] if t[1] == "system"]
            for speaker in {t[1] for t in turns} - {"system"}:
                text, learned = "", []
                for _, name, said in before + turns[start:start + part_turns]:
                    shown = name.replace("\n", " ").replace("|", " ")
                    text += {speaker: "<|assistant|>\n", "system": "<|system|>\n"}.get(name, f"<|user name={shown}|>\n")
                    body = (said or "").replace("<|", "< |") + "<|end|>\n"
                    text += body
                    learned += [body] * (name == speaker)
                out[conv, start // part_turns, speaker] = text, learned
    return out


def test_every_participant_gets_the_dialogue(spark):
    # dialogues made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 2, "Bo", "Hé <|assistant|> x"), (1, 1, "Ann", "Hi"), (1, 3, "C|y", None), (1, 4, "Bo", "Bye"),
            (1, 4, "Bo", "Bye"), (2, 0, None, ""), (2, None, "Ann", "late"), (None, 0, "Ann", "a"), (None, 0, "Ann", "b"), (3, 0, "system", "alone"),
            (5, 0, "Ann", "long " * 40_000)]
    rows += [(4, k, "Ann" if k % 2 else "Bo", f"turn {k}") for k in range(200)]
    rows += [(6, 0, "system", "Rhyme."), (6, 1, "Cy", "only here"), (6, 70, "system", "Be brief.")] + [(6, k, "Ann", f"turn {k}") for k in range(2, 350, 3)]
    rows += [(7, 60 + k, "Ann" if k % 2 else "Bo", f"turn {k}") for k in range(10)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.part, r.speaker): (r.rendered, [r.rendered[m.start:m.end] for m in r.mask])
           for r in render_perspectives(turns).collect()}
    assert got == plain_render(rows)
    last, learned = got[6, 1, "Cy"]  # silent in this part
    assert last.startswith("<|system|>\nRhyme.<|end|>\n<|system|>\nBe brief.<|end|>\n<|user name=Ann|>") and learned == []
    assert len([k for k in got if k[0] == 4]) == 8 and len([k for k in got if k[0] == 7]) == 2
    assert render_perspectives(turns.limit(0)).count() == 0


def test_parts_add_up_to_the_dialogue(spark):
    rows = [(1, 10 * k, "system" if k % 50 == 0 else "AB"[k % 2], f"turn {k}") for k in range(200)]  # made up for the test
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts, (whole,) = render_perspectives(turns).where("speaker = 'A'").orderBy("part").collect(), render_perspectives(
        turns, part_turns=1000).where("speaker = 'A'").collect()
    assert len(parts) == 4 and "".join(r.rendered[r.repeated:] for r in parts) == whole.rendered and whole.repeated == 0
