"""Small documents made up for the tests: copies, shared passages, odd rows."""

from __future__ import annotations

import random

WORDS = "amber birch cedar delta ember flint grove heron inlet jetty knoll larch maple north ocean pearl quartz river stone thorn umber valley willow".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed", "ing", str(pick.randrange(99))]) for _ in range(n))


PASSAGE = prose(1000, 70)

#: Ids repeat and are null, texts are null, empty, blank, short, accented, copied and nested in one another.
ROWS = [
    (1, prose(1, 120)), (2, prose(1, 120)), (3, prose(3, 40) + " " + PASSAGE + " " + prose(4, 40)), (4, PASSAGE), (5, prose(5, 30) + "\n" + PASSAGE),
    (6, None), (7, ""), (8, " \n\t "), (9, "one"), (9, "one"), (10, prose(1, 119) + " changed"), (None, prose(11, 60)), (None, None),
    (12, "é" * 150 + PASSAGE[:260] + "ñ" * 150), (13, "é" * 150 + PASSAGE[:260]), (14, (prose(14, 25) + "\n") * 4), (15, prose(15, 3000)), (16, "x" * 700),
]
SCHEMA = "doc_id long, text string"
