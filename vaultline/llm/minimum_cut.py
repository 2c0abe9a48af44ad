"""Two-way labelling of a small graph by minimum cut."""

from __future__ import annotations

from collections import deque


def minimum_cut(bias: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labels with the least total cost.

    ``bias`` is what a node loses by the label False (if positive) or True (if negative); an edge (i, j), i < j, costs its
    capacity if its ends differ. Ties go to True.
    """
    n = len(bias)
    bias = list(bias)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (i, j), capacity in edges.items():
        near[i][j] = near[j][i] = capacity
    label: list[bool | None] = [None] * n
    # A node whose own preference outweighs all its edges keeps it in every best labelling; its edges then add to
    # the preferences of its neighbours. This alone settles most graphs.
    tied = [sum(x.values()) for x in near]
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if label[i] is not None or abs(bias[i]) < tied[i]:
            continue
        label[i] = bias[i] >= 0
        for j, capacity in near[i].items():
            if label[j] is None:
                bias[j] += capacity if label[i] else -capacity
                tied[j] -= capacity
                queue.append(j)
    rest = [i for i in range(n) if label[i] is None]
    if rest:
        for i, kept in zip(rest, _max_flow_labels(rest, bias, near, label)):
            label[i] = kept
    return label


def _max_flow_labels(rest: list[int], bias: list[float], near: list[dict[int, float]],
                     label: list[bool | None]) -> list[bool]:
    """Push flow from the nodes that prefer True to those that prefer False along shortest open paths."""
    room = {i: {j: c for j, c in near[i].items() if label[j] is None} for i in rest}
    left = {i: bias[i] for i in rest}

    def levels() -> dict[int, int]:
        """Steps from each node to the nearest one that still takes flow."""
        found = {i: 0 for i in rest if left[i] < 0}
        queue = deque(found)
        while queue:
            j = queue.popleft()
            for i in room[j]:
                if i not in found and room[i][j] > 1e-12:
                    found[i] = found[j] + 1
                    queue.append(i)
        return found

    while True:
        level = levels()
        sources = [i for i in rest if left[i] > 1e-12 and i in level]
        if not sources:
            # What can't reach an open False node is on the True side.
            return [i not in level for i in rest]
        untried = {i: list(room[i]) for i in level}
        for source in sources:
            path = [source]
            while path and left[source] > 1e-12:
                i = path[-1]
                if left[i] < 0:
                    amount = min(left[source], -left[i], *[room[a][b] for a, b in zip(path, path[1:])])
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= amount
                        room[b][a] += amount
                    left[source] -= amount
                    left[i] += amount
                    if left[i] > -1e-12:
                        left[i] = 0.0
                    path = [source]
                    continue
                while untried[i] and not (room[i][untried[i][-1]] > 1e-12
                                          and level.get(untried[i][-1], level[i]) == level[i] - 1):
                    untried[i].pop()
                if untried[i]:
                    path.append(untried[i][-1])
                else:
                    path.pop()
                    if path:
                        untried[path[-1]].pop()
