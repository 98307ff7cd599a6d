"""Linear-time, non-recursive suffix array construction for a single shard (Baier, 2016).

The first phase groups the suffixes by their longest Lyndon prefix, and the second sorts each
group. Both follow the pointer from a suffix to the nearest smaller suffix on its left.
"""

from __future__ import annotations

N_BYTES = 256
NO_INDEX = -1


def suffix_array(text: bytes) -> list[int]:
    """Return the start positions of the suffixes of ``text`` in lexicographic order."""
    group_ids, next_slot, previous_smaller = _group_by_lyndon_prefix(text)
    # Suffixes with equal Lyndon prefixes are ordered by the suffixes that follow those prefixes.
    # Scan in sorted order from the empty suffix, inserting the suffixes whose Lyndon prefix ends
    # where the current suffix starts. These are always written ahead of the scan position.
    order = [len(text)] * (len(text) + 1)
    for suffix in order:
        position = suffix - 1
        while (group := group_ids[position]) != NO_INDEX:
            order[next_slot[group]] = position
            next_slot[group] += 1
            group_ids[position] = NO_INDEX
            position = previous_smaller[position]
    return order[1:]


def _group_by_lyndon_prefix(text: bytes) -> tuple[list[int], dict[int, int], list[int]]:
    """Return each suffix's group, each group's first slot and the previous-smaller pointers.

    Groups start as one per byte value and form a linked list, which is traversed in descending
    order. A group's prefix is complete when it is visited. It is appended to the prefixes of the
    previous smaller suffixes, which move to new groups immediately after their old ones.
    """
    # The last element is a sentinel for the position before the text. Its group is never visited.
    group_ids = [*text, N_BYTES]
    is_processed = [False] * len(group_ids)
    previous_smaller = [NO_INDEX] * len(text)
    members: list[list[int]] = [[] for _ in range(N_BYTES + 2)]
    for position, byte in enumerate(text):
        members[byte].append(position)
    n_groups = len(members)
    prev_group = list(range(NO_INDEX, n_groups - 1))
    next_group = list(range(1, n_groups + 1))
    first_slot: dict[int, int] = {}

    group, slot = N_BYTES - 1, len(text) + 1
    while group != NO_INDEX:
        first_new_group = n_groups
        for position in members[group]:
            if group_ids[position] != group:
                continue
            parent = position - 1
            while is_processed[parent]:
                parent = previous_smaller[parent]
            previous_smaller[position] = parent
            is_processed[position] = True
            slot -= 1

            old_group = group_ids[parent]
            successor = next_group[old_group]
            if successor >= first_new_group:
                members[successor].append(parent)
                group_ids[parent] = successor
            else:
                members.append([parent])
                prev_group.append(old_group)
                next_group.append(successor)
                group_ids[parent] = next_group[old_group] = prev_group[successor] = (
                    n_groups
                )
                n_groups += 1
        first_slot[group] = slot
        group = prev_group[group]
    group_ids[NO_INDEX] = NO_INDEX
    return group_ids, first_slot, previous_smaller
