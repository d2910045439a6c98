"""Non-recursive, linear-time suffix array construction (Baier, "Linear-time Suffix Sorting", 2016)."""

from collections import Counter, defaultdict

import numpy as np

from tillhouse.llm.arrays import find_runs


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    A suffix sorts before any longer suffix that it is a prefix of.
    """
    if not len(symbols):
        return np.empty(0, np.int64)
    group_ids, previous_smaller = _build_lyndon_groups(symbols)

    # Suffixes in a group share their Lyndon prefix, so the suffix that follows it determines their order. The prefixes
    # that end just before a sorted suffix lie on one pointer chain, and each takes the next free slot of its group.
    num_symbols = len(symbols)
    suffix_array = [0] * num_symbols
    next_free_slot = list(range(num_symbols))
    current_suffix = num_symbols
    for slot in range(num_symbols):
        start = current_suffix - 1
        while start >= 0 and (group := group_ids[start]) >= 0:
            suffix_array[next_free_slot[group]] = start
            next_free_slot[group] += 1
            group_ids[start] = -1
            start = previous_smaller[start]
        current_suffix = suffix_array[slot]
    return np.array(suffix_array)


def compute_prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return an equivalence class ID for each suffix.

    Two suffixes share an ID if and only if both have at least `length` symbols and their first `length` are equal.
    """
    suffix_array = build_suffix_array(symbols)
    is_long_enough = suffix_array <= len(symbols) - length
    matches = np.flatnonzero(is_long_enough[1:] & is_long_enough[:-1]) + 1
    for offset in range(length):
        matches = matches[
            symbols[suffix_array[matches] + offset]
            == symbols[suffix_array[matches - 1] + offset]
        ]
    is_class_start = np.ones(len(symbols), bool)
    is_class_start[matches] = False
    classes = np.empty(len(symbols), np.int64)
    classes[suffix_array] = np.cumsum(is_class_start) - 1
    return classes


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by longest Lyndon prefix and find each one's previous smaller suffix (-1 if there is none).

    A group's ID is its first slot in the suffix array. Suffixes are initially grouped by first symbol, and groups
    are processed in descending order. Each group appends its prefix to the prefixes of its members' parents (their
    previous smaller suffixes), which moves those parents to a new group at the upper end of their old one.
    """
    num_symbols = len(symbols)
    sorted_indices = np.argsort(symbols, kind="stable")
    run_starts, run_lengths = find_runs(symbols[sorted_indices])
    initial_groups = np.empty(num_symbols, np.int64)
    initial_sizes = np.zeros(num_symbols, np.int64)
    initial_groups[sorted_indices], initial_sizes[run_starts] = (
        np.repeat(run_starts, run_lengths),
        run_lengths,
    )
    # The trailing sentinel makes position -1 compare smaller than every group.
    group_ids = [*initial_groups.tolist(), -1]
    group_sizes = initial_sizes.tolist()
    starts = sorted_indices.tolist()
    group_members: list[list[int] | None] = [None] * num_symbols
    for run_start in run_starts.tolist():
        group_members[run_start] = starts[
            run_start : run_start + group_sizes[run_start]
        ]
    previous_smaller = [-1] * num_symbols

    def split_group(group: int, suffixes: list[int]) -> None:
        group_sizes[group] -= len(suffixes)
        new_group = group + group_sizes[group]
        group_sizes[new_group], group_members[new_group] = len(suffixes), suffixes
        for start in suffixes:
            group_ids[start] = new_group

    for group in range(num_symbols - 1, -1, -1):
        if group_members[group] is None:
            continue
        parents = []
        for start in group_members[group]:
            if group_ids[start] == group:
                parent = start - 1
                while group_ids[parent] >= group:
                    parent = previous_smaller[parent]
                previous_smaller[start] = parent
                if parent >= 0:
                    parents.append(parent)
        group_members[group] = None
        if len(parents) == 1:
            split_group(group_ids[parents[0]], parents)
        elif parents:
            # A parent with more children gets a greater new prefix, so it is split off first and sorts higher.
            parent_buckets = defaultdict(list)
            for parent, child_count in Counter(parents).items():
                parent_buckets[-child_count, group_ids[parent]].append(parent)
            for (_, old_group), suffixes in sorted(parent_buckets.items()):
                split_group(old_group, suffixes)
    return group_ids, previous_smaller
