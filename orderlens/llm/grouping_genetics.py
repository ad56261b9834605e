"""Bin packing by a grouping genetic algorithm: the genes are whole bins, not single items."""

from __future__ import annotations

import numpy as np


def best_fit(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Place the items whose bin is -1, longest first, each where it leaves the least space.

    Bins are numbered anew from 0. A bit per amount of free space tells which amounts occur, so
    the tightest bin for an item is found without a search.
    """
    _, placed = np.unique(bins, return_inverse=True)
    placed = placed - 1 if len(bins) and bins.min() < 0 else placed
    free = capacity - np.bincount(placed[placed >= 0], lengths[placed >= 0]).astype(int)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs = 0
    for number, space in enumerate(free.tolist()):
        with_free[space].append(number)
        occurs |= 1 << space
    n_bins = len(free)
    loose = np.flatnonzero(placed < 0)
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    chosen = []
    for length in lengths[loose].tolist():
        fitting = occurs >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = with_free[space].pop()
            if not with_free[space]:
                occurs ^= 1 << space
        else:
            space, number, n_bins = capacity, n_bins, n_bins + 1
        with_free[space - length].append(number)
        occurs |= 1 << (space - length)
        chosen.append(number)
    placed[loose] = chosen
    return placed


def cross(
    mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """A child with well-filled bins of both parents; best fit places what they do not hold.

    The mother's bins that are fuller than her average go in whole, but for a few left to chance.
    Of the father's, those that share no item with them follow; the others dissolve.
    """
    fill = np.bincount(mother, lengths)
    inject = (fill >= fill.mean()) & (rng.random(len(fill)) < 0.9)
    child = np.where(inject[mother], mother, -1)
    fill = np.bincount(father, lengths)
    repeats = np.bincount(father, child >= 0) > 0
    follow = ~repeats & (fill >= fill.mean())
    child = np.where((child < 0) & follow[father], father + len(inject), child)
    return best_fit(lengths, child, capacity)


def fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then fuller ones beside emptier ones; smaller is fitter."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float((fill**2).sum())


def evolve(
    lengths: np.ndarray,
    capacity: int,
    elites: list[np.ndarray],
    generations: int,
    seed: list[int],
    population_size: int = 6,
) -> np.ndarray:
    """The best packing (a bin number per item) after some generations, from ``elites`` if given.

    Ends early once no packing can have fewer bins.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    population = [np.asarray(e) for e in elites]
    if not population:
        population.append(best_fit(lengths, np.full(len(lengths), -1), capacity))
    best = min(population, key=lambda x: fitness(x, lengths))
    if fitness(best, lengths)[0] <= least:
        return best
    while len(population) < population_size:
        scattered = np.where(rng.random(len(lengths)) < 0.3, -1, best)
        population.append(best_fit(lengths, scattered, capacity))
    for _ in range(generations):
        mother, father = (population[i] for i in rng.choice(len(population), 2, replace=False))
        population.append(cross(mother, father, lengths, capacity, rng))
        population.sort(key=lambda x: fitness(x, lengths))
        population.pop()
        if fitness(population[0], lengths)[0] <= least:
            break
    return population[0]
