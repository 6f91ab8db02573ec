"""Packing plans against exhaustive search and against pieces cut from full sequences."""

import random
from collections import Counter

import pytest

from textframe.llm.packing import fewest_sequences, plan_sequences


def sequences(counts, capacity):
    """The plan's number of sequences, after checking that it holds every piece once and overfills none."""
    used, number = Counter(), 0
    for filling, times in plan_sequences(counts, capacity):
        assert times > 0 and sum(length * n for length, n in filling.items()) <= capacity
        used.update({length: n * times for length, n in filling.items()})
        number += times
    assert used == Counter(counts)
    return number


def fewest(pieces, capacity, rooms=()):
    """Exhaustive search: every piece goes into every sequence with room, or into a new one."""
    if not pieces:
        return len(rooms)
    first, rest = pieces[0], pieces[1:]
    options = [fewest(rest, capacity, (*rooms, capacity - first))]
    for i, room in enumerate(rooms):
        if room >= first and room not in rooms[:i]:
            options.append(fewest(rest, capacity, (*rooms[:i], room - first, *rooms[i + 1 :])))
    return min(options)


def test_plans_equal_exhaustive_search():
    random.seed(3)
    for _ in range(150):
        capacity = random.choice([7, 10, 16])
        pieces = [random.randint(1, capacity) for _ in range(random.randint(1, 8))]
        least = fewest(pieces, capacity)
        assert sequences(Counter(pieces), capacity) == least >= fewest_sequences(Counter(pieces), capacity)


@pytest.mark.parametrize("full", [20, 100, 1000])
def test_pieces_cut_from_full_sequences_fill_them_again(full):
    random.seed(full)
    counts = Counter()
    for _ in range(full):
        cuts = sorted(random.sample(range(1, 4096), random.randint(1, 5)))
        counts.update(b - a for a, b in zip([0, *cuts], [*cuts, 4096]))
    assert sequences(counts, 4096) == full


def test_long_pieces_stay_near_the_lower_bound():
    random.seed(1)
    counts = Counter(random.randint(1500, 4096) for _ in range(5000))
    assert sequences(counts, 4096) <= fewest_sequences(counts, 4096) * 1.001


def test_no_pieces():
    assert plan_sequences({}, 4096) == []
