import random

from riskframe.llm.preferences import preference_pairs


def test_pairs_equal_a_plain_rendering(spark):
    draw = random.Random(5)
    # Made-up turns.
    sides = [[], []]
    for conv in range(40):
        start = [(draw.choice(["user", "assistant", "system", None]), draw.choice(["a", "b <|end|>", None, "é😀"])) for _ in range(draw.randrange(4))]
        for side in sides:
            turns = start + [(draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randrange(1, 4))]
            side += [(conv, i, r, t, "extra") for i, (r, t) in enumerate(turns)]
    schema = "conv_id long, turn long, role string, text string, prompt string"
    table = lambda rows: spark.createDataFrame(rows, schema)
    found = {r.conv_id: r for r in preference_pairs(table(sides[0] + sides[0][:3] + [(99, 0, "user", "x", "")]), table(sides[1] + [(None, 0, "user", "x", "")])).collect()}
    assert len(found) == 40
    for conv, row in found.items():
        a, b = ([(r or "", t or "") for c, _, r, t, _ in side if c == conv] for side in sides)
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        shown = lambda turns: "".join(f"<|{r}|>\n{t.replace('<|', '< |')}<|end|>\n" for r, t in turns)
        assert (row.n_common, row.prompt, row.chosen, row.rejected) == (n, shown(a[:n]), shown(a[n:]), shown(b[n:]))
        for turns, text, train in ((a[n:], row.chosen, row.chosen_train), (b[n:], row.rejected, row.rejected_train)):
            assert [text[s.start : s.end] for s in train] == [t.replace("<|", "< |") + "<|end|>\n" for r, t in turns if r == "assistant"]
    assert preference_pairs(table([]), table([])).count() == 0
