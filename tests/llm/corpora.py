"""Small made-up corpora with odd rows, and plain versions of the rules."""

import random
import re

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int) -> str:
    """Invented words; no real text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
                    for _ in range(words))


def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, short and very long texts, exact and near copies, ties."""
    base, shared = prose(1, 200), prose(2, 60)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (20, 90, 150)]
    rows = [None, "", "  \t\n", "one", "One", "two words", "É é", base, base.upper(), *near, prose(3, 20_000),
            prose(4, 50) + "\n" + shared, shared + " " + prose(5, 70), prose(6, 12), prose(6, 12), "x" * 5000,
            "same " * 40, "same " * 41]
    return list(enumerate(rows + [f"{shared} {prose(10 + i, 15)}" for i in range(30)]))


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(WORD, (text or "").translate(LOWER) if lower else text or "")
