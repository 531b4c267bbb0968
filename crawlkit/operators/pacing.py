"""Calls of many tokens in one task: each token keeps its pace, none waits for another.

A heap holds the next free slot of every token with work left. The task sleeps until the
first slot, starts that call on a thread and goes on; answers are collected as they come.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Callable, Generator, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from itertools import count

#: One piece of work: it yields requests one by one and is sent the record of each answer, which it may add to.
Walk = Generator[dict, dict, None]


def run_walks(walks: Iterator[tuple[object, int | None, Walk]], call: Callable[[dict, int], dict], clock,
              spacing_us: int, in_flight: int = 32, ahead: int = 10_000) -> Iterator[dict]:
    """Records of all calls, in the order in which they end.

    ``walks`` gives (token, planned start in epoch microseconds or None, walk). A token's calls
    start ``spacing_us`` apart or more, whether or not earlier ones have ended; a walk's next
    request starts after the answer to its last. A walk may put ``pause_us`` into a record: the
    token then waits that much longer. Up to ``in_flight`` calls run at once, and up
    to ``ahead`` walks wait in memory. On a clock that is not live, calls run one after another
    in their own time.
    """
    ready, free, order = defaultdict(deque), {}, count()
    if not clock.live:
        for token, slot, walk in walks:
            request = next(walk, None)
            while request is not None:
                begin = max(clock.now_us() if slot is None else slot, free.get(token, 0))
                free[token] = begin + spacing_us
                record = call(request, begin)
                request = _following(walk, record)
                free[token] += record.get("pause_us", 0)
                yield record
        return

    slots, running, held, more = [], {}, 0, True

    def offer(token) -> None:
        """Puts the token's next free slot on the heap."""
        slot = ready[token][0][0]
        heapq.heappush(slots, (max(slot or 0, free.get(token, 0)), next(order), token))

    def add(token, slot, walk, request, first: bool) -> None:
        idle = not ready[token]
        (ready[token].appendleft if first else ready[token].append)((slot, walk, request))
        if idle:
            offer(token)

    with ThreadPoolExecutor(in_flight) as threads:
        while more or slots or running:
            while more and held < ahead:
                found = next(walks, None)
                more = found is not None
                if more and (request := next(found[2], None)) is not None:
                    add(found[0], found[1], found[2], request, first=False)
                    held += 1
            delay = (slots[0][0] - clock.now_us()) / 1e6 if slots else None
            if slots and delay <= 0 and len(running) < in_flight:
                token = heapq.heappop(slots)[2]
                _, walk, request = ready[token].popleft()
                begin = clock.now_us()
                free[token] = begin + spacing_us
                running[threads.submit(call, request, begin)] = token, walk
                if ready[token]:
                    offer(token)
            elif running:
                ended = wait(running, None if delay is None or len(running) >= in_flight else delay, FIRST_COMPLETED).done
                for future in ended:
                    token, walk = running.pop(future)
                    record = future.result()
                    request = _following(walk, record)
                    free[token] += record.get("pause_us", 0)
                    if request is None:
                        held -= 1
                    else:
                        add(token, None, walk, request, first=True)
                    yield record
            elif slots:
                clock.wait_until(slots[0][0])


def _following(walk: Walk, record: dict) -> dict | None:
    """The walk's next request after ``record``, or None at its end."""
    try:
        return walk.send(record)
    except StopIteration:
        return None
