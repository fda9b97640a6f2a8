"""The cheapest edits that turn a row of chat turns into a well-formed conversation.

A conversation is well formed if it is empty, or an optional system turn and then pairs
of a user and an assistant turn. Turns come as a string of symbols, one for each: the
first letter of the role, in upper case if the text breaks off, or GONE if the turn must
be deleted.

Edits are written by their initials: Delete, Insert, Keep, Rerole. After every turn the
conversation is in one of four states, named by the role of the last turn that stays. A
cost vector holds, for each state, what the rest costs at least. It is worked out from
the end. Vectors soon depend on the next few turns alone, but for a constant. So a long
conversation is cut into chunks that start from guessed vectors, and a chunk is done again
only if the true vector differs by more than a constant, and only as far as it matters.
"""

from __future__ import annotations

from functools import lru_cache

INSERT, REROLE, DELETE, BROKEN = 3, 3, 4, 3
GONE = "-"

# States: nothing yet, after a system, a user and an assistant turn.
STATES = ("", "s", "u", "a")
_FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_NEEDED = {"": "u", "s": "u", "u": "a", "a": "u"}
_AT = {state: i for i, state in enumerate(STATES)}

Vector = tuple[int, ...]


def _with_inserts(costs: list[float]) -> Vector:
    """``costs`` when turns may be inserted first, less their minimum."""
    for _ in STATES:
        costs = [min(cost, INSERT + costs[_AT[_NEEDED[state]]]) for state, cost in zip(STATES, costs)]
    least = min(costs)
    return tuple(int(cost - least) for cost in costs)


def _edits(state: str, symbol: str) -> list[tuple[str, int, str]]:
    """(initial, cost, next state) of each edit of a turn, by initial."""
    edits = [("D", DELETE, state)]
    if symbol != GONE:
        role, broken = symbol.lower(), BROKEN if symbol.isupper() else 0
        if (state, role) in _FOLLOWS:
            edits.append(("K", broken, role))
        edits.append(("R", REROLE + broken, _NEEDED[state]))
    return edits


END = _with_inserts([0, float("inf"), float("inf"), 0])


@lru_cache(maxsize=None)
def _before(symbol: str, after: Vector) -> Vector:
    return _with_inserts([min(cost + after[_AT[then]] for _, cost, then in _edits(state, symbol)) for state in STATES])


def cost_vector(symbols: str, after: Vector) -> Vector:
    """The vector before a chunk, less its minimum, from the one after it."""
    for symbol in reversed(symbols):
        after = _before(symbol, after)
    return after


def corrected_vector(symbols: str, guessed: Vector, after: Vector, before: Vector) -> Vector:
    """The vector before a chunk whose vector ``before`` came from a ``guessed`` one:
    work stops where the guess no longer makes a difference."""
    for symbol in reversed(symbols):
        if guessed == after:
            return before
        guessed, after = _before(symbol, guessed), _before(symbol, after)
    return after


@lru_cache(maxsize=None)
def _choice(state: str, symbol: str, after: Vector) -> tuple[str, str, int]:
    """(initials, next state, cost) of the cheapest edits up to and with a turn; of
    equally cheap ones the first by initial."""
    inserted = spent = 0
    costs = [min(cost + after[_AT[then]] for _, cost, then in _edits(s, symbol)) for s in STATES]
    for _ in STATES:
        costs = [min(cost, INSERT + costs[_AT[_NEEDED[s]]]) for s, cost in zip(STATES, costs)]
    while True:
        left = costs[_AT[state]]
        fitting = [(initial, then, cost) for initial, cost, then in _edits(state, symbol) if cost + after[_AT[then]] == left]
        needed = _NEEDED[state]
        if INSERT + costs[_AT[needed]] == left:
            fitting.append(("I", needed, INSERT))
        initial, then, cost = min(fitting)
        spent += cost
        state = then
        if initial != "I":
            return "I" * inserted + initial, state, spent
        inserted += 1


def trace(symbols: str, state: str, after: Vector) -> tuple[list[str], str, int]:
    """The edits of a chunk that is entered in ``state``: initials for each turn, those
    of turns inserted before it included; the state after it; and the cost."""
    vectors = [after]
    for symbol in reversed(symbols[1:]):
        vectors.append(_before(symbol, vectors[-1]))
    edits, total = [], 0
    for symbol, vector in zip(symbols, reversed(vectors)):
        initials, state, cost = _choice(state, symbol, vector)
        edits.append(initials)
        total += cost
    return edits, state, total


def closing(state: str) -> str:
    """The turns to insert at the end of a conversation, by the role's initial."""
    added = ""
    while state in ("s", "u"):
        state = _NEEDED[state]
        added += state
    return added


def roles(edits: list[str], symbols: str, state: str) -> list[str]:
    """For each turn the initials of the roles that come of it: those of inserted turns
    in lower case, and that of the turn itself, if it stays, in upper case."""
    out = []
    for initials, symbol in zip(edits, symbols):
        here = ""
        for initial in initials:
            if initial != "D":
                state = symbol.lower() if initial == "K" else _NEEDED[state]
                here += state if initial == "I" else state.upper()
        out.append(here)
    return out
