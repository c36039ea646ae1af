"""Synthetic pages with lines labelled as content or boilerplate, for training the line labeller.

Boilerplate vocabulary also appears in content lines, so that no single word determines a label.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

LabelledPage = tuple[str, list[bool]]

MENU_ITEMS = "Home News About Contact Login Search Products Blog Help Privacy Terms Share".split()
# Templates for legal notices and other site boilerplate, with name and year placeholders.
NOTICES = (
    "Copyright {year} {name}.",
    "Copyright (c) {year} {name}. All rights reserved.",
    "© {year} {name}",
    "All rights reserved.",
    "This site uses cookies.",
    "We use cookies to improve your experience. Accept all cookies",
    "Please enable JavaScript to view this page.",
    "Subscribe to our newsletter!",
    "Licensed under the {name} License.",
    "Powered by {name}",
    "Skip to main content",
    "Posted by {name} in {year}",
)
BOILERPLATE_WORDS = sorted(
    {word.lower() for line in NOTICES for word in line.strip(".!").split()}
)
COMMON_WORDS = "the of and to in is a for with that was it on de la der und el".split()
SYMBOL_RUNS = ("###", "***", "$$$", "%%", "&&", " |", " >>", "<br>")


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[LabelledPage]:
    """Yield ``(text, labels)`` pairs with one label per line, where ``True`` means boilerplate."""
    rng = random.Random(seed)
    for _ in range(count):
        lines = [
            (_generate_boilerplate(rng), True) for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.8:
                lines += [
                    (_generate_content(rng), False) for _ in range(rng.randint(1, 6))
                ]
            else:
                lines += [(line, True) for line in _generate_noisy_lines(rng)]
        if rng.random() < 0.2:
            lines += [(rng.choice(lines)[0], True)] * rng.randint(1, 4)
        lines += [
            (_generate_boilerplate(rng), True) for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        yield "\n".join(line for line, _ in lines), [label for _, label in lines]


def _words(rng: random.Random, min_words: int, max_words: int) -> list[str]:
    def sample_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        alternatives = (
            rng.choice(COMMON_WORDS),
            rng.choice(BOILERPLATE_WORDS),
            str(rng.randrange(2030)),
        )
        return rng.choices([random_word, *alternatives], [60, 30, 8, 2])[0]

    return [sample_word() for _ in range(rng.randint(min_words, max_words))]


def _generate_content(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return " ".join(_words(rng, 2, 6)).capitalize()
    sentences = (" ".join(_words(rng, 3, 20)) for _ in range(rng.randint(1, 4)))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def _generate_boilerplate(rng: random.Random) -> str:
    if rng.random() < 0.4:
        return rng.choice([" | ", " > ", " "]).join(
            rng.sample(MENU_ITEMS, rng.randint(1, 6))
        )
    name = " ".join(_words(rng, 1, 2)).title()
    return rng.choice(NOTICES).format(name=name, year=rng.randint(1995, 2030))


def _generate_noisy_lines(rng: random.Random) -> list[str]:
    """Generate one to four lines corrupted with the same randomly chosen type of noise."""
    symbols = rng.choice(SYMBOL_RUNS)
    add_noise = rng.choice(
        [
            lambda words: f"{symbols} ".join(words),
            lambda words: rng.choice(["!! ", " "]).join(words).upper(),
            lambda words: " ".join(str(rng.randrange(10**5)) for _ in words),
            lambda words: " ".join(words[:3] * len(words)),
        ]
    )
    return [
        add_noise(_words(rng, 4, 50)) + rng.choice(["", "."])
        for _ in range(rng.randint(1, 4))
    ]
