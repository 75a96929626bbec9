import random

import pytest


@pytest.fixture()
def prose():
    """Makes up texts of random words for a test."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    return text
