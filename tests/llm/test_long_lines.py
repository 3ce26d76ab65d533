"""Long lines within one edit of each other, made up for the test."""

import random
import tracemalloc

from sedimento.llm.near_lines import near_earlier, within_one


def edited(draw, text):
    i = draw.randrange(len(text))
    return text[:i] + draw.choice(["", "x", "xy", text[i] + "z"]) + text[i + 1 :]


def test_near_earlier_equals_all_pairs():
    draw = random.Random(8)
    for size in (3, 100, 127, 128, 129, 130, 300, 1000):
        texts = ["".join(draw.choices("ab ", k=size)) for _ in range(4)]
        texts = list(dict.fromkeys(edited(draw, draw.choice(texts)) for _ in range(40)))
        assert near_earlier(texts) == [any(within_one(t, e) for e in texts[:k]) for k, t in enumerate(texts)]


def test_lines_of_a_million_characters_take_little_memory():
    draw = random.Random(9)
    line = "".join(draw.choices("abcdefgh ", k=1_000_000))
    tracemalloc.start()
    assert near_earlier([line, edited(draw, line), line[::-1]]) == [False, True, False]
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
