"""Two-way labelling of connected items at least cost."""

from collections import deque
from typing import Iterable


def minimum_cut(scores: list[float], ties: Iterable[tuple[int, int, float]]) -> list[bool]:
    """Which items to choose: the choice with the least sum of losses and of broken ties.

    Leaving out an item with a positive score costs that score, choosing one with a negative score its opposite, and a tie
    ``(a, b, cost)`` its cost if only one of both items is chosen. Of equally good choices, the one with the fewest items.

    Scores are capacities to the source or the sink, ties edges between. Flow is sent along growing numbers of edges until
    the sink is cut off; what the source still reaches is chosen.
    """
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    edges: list[list[list]] = [[] for _ in scores]
    for a, b, cost in ties:
        there, back = [b, cost, None], [a, cost, None]
        there[2], back[2] = back, there
        edges[a].append(there)
        edges[b].append(back)
    while True:
        level = [0 if s > 0 else -1 for s in supply]
        waiting, open_sink = deque(k for k, s in enumerate(supply) if s > 0), False
        while waiting:
            item = waiting.popleft()
            open_sink |= demand[item] > 0
            for other, room, _ in edges[item]:
                if room > 0 and level[other] < 0:
                    level[other] = level[item] + 1
                    waiting.append(other)
        if not open_sink:
            return [depth >= 0 for depth in level]
        following = [0] * len(scores)
        for start in range(len(scores)):
            path, item = [], start
            while supply[start] > 0:
                if demand[item] > 0:
                    sent = min([supply[start], demand[item], *(edge[1] for edge in path)])
                    supply[start] -= sent
                    demand[item] -= sent
                    for edge in path:
                        edge[1] -= sent
                        edge[2][1] += sent
                    while any(edge[1] <= 0 for edge in path):
                        path.pop()
                    item = path[-1][0] if path else start
                elif following[item] < len(edges[item]):
                    edge = edges[item][following[item]]
                    if edge[1] > 0 and level[edge[0]] == level[item] + 1:
                        path.append(edge)
                        item = edge[0]
                    else:
                        following[item] += 1
                elif path:
                    path.pop()
                    item = path[-1][0] if path else start
                    following[item] += 1
                else:
                    break
