"""What the page streams remember, kept in Spark's own streaming state.

A page states facts about titles: a title page its record or rating, a listing the
genre it links titles under, a person page the titles the person is credited on. Two
stateful steps follow each other in one query:

1. per page, :class:`ChosenFacts` holds the facts of its earliest fetch. When an earlier
   fetch arrives late, only what it changes is passed on;
2. per title, :class:`RatedTitle` or :class:`ListedTitle` holds everything known about it,
   so a rating finds the people it counts for without a look at any filmography.

Facts may arrive in any order. Spark restores the state with the checkpoint, so a
replayed batch gives the same output again.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor

FACTS = "array<struct<movie_id:string,part:string,value:string>>"
CHANGES = "movie_id string, part string, value string, change int"
# The part of a fact that a title page states about its own title.
OWN = ""


class ChosenFacts(StatefulProcessor):
    """Per page: the facts of its earliest fetch (ties: smaller page_id); emits what changes."""

    def init(self, handle):
        self.chosen = handle.getValueState("chosen", "fetched long, page_id long, facts string")

    def handleInputRows(self, key, rows, timerValues):
        first = min(rows, key=lambda row: (row.fetched, row.page_id))
        before = self.chosen.get() if self.chosen.exists() else None
        if before is not None and (before[0], before[1]) <= (first.fetched, first.page_id):
            return
        known = {(m, p): v for m, p, v in json.loads(before[2])} if before is not None else {}
        stated = {(f["movie_id"], f["part"]): f["value"] for f in first.facts}
        facts = json.dumps([[m, p, v] for (m, p), v in stated.items()])
        self.chosen.update((first.fetched, first.page_id, facts))
        for (movie_id, part), value in stated.items():
            if (movie_id, part) not in known:
                yield Row(movie_id=movie_id, part=part, value=value, change=1)
            elif value != known[movie_id, part]:
                yield Row(movie_id=movie_id, part=part, value=value, change=0)
        for movie_id, part in known.keys() - stated.keys():
            yield Row(movie_id=movie_id, part=part, value=None, change=-1)

    def close(self):
        pass


class TitleState(StatefulProcessor):
    """Per title: what its own page states, and on how many pages every other part stands."""

    def init(self, handle):
        self.own = handle.getValueState("own", "value string")
        self.parts = handle.getMapState("parts", "part string", "pages long")

    def read(self, rows) -> tuple[str | None, str | None, dict[str, tuple[int, int]]]:
        """The page's own value before and now, and the count before and now of each part that changed."""
        before = now = self.own.get()[0] if self.own.exists() else None
        changes = defaultdict(int)
        for row in rows:
            if row.part == OWN:
                now = row.value
            else:
                changes[row.part] += row.change
        if now != before:
            self.own.update((now,))
        counts = {}
        for part, change in changes.items():
            old = self.parts.getValue((part,))[0] if self.parts.containsKey((part,)) else 0
            counts[part] = old, old + change
            if old + change > 0:
                self.parts.updateValue((part,), (old + change,))
            elif old > 0:
                self.parts.removeKey((part,))
        return before, now, counts

    def close(self):
        pass


class RatedTitle(TitleState):
    """Emits, per person the title counts for, how its rating changes their titles and sum.

    A stored rating, given as initial state, wins over the title page's.
    """

    OUTPUT = "person string, listed long, rated long, tenths long"

    def init(self, handle):
        super().init(handle)
        self.stored = handle.getValueState("stored", "score string")

    def handleInitialState(self, key, initialState, timerValues):
        self.stored.update((initialState.score,))

    def handleInputRows(self, key, rows, timerValues):
        before, now, counts = self.read(rows)
        if self.stored.exists():
            before = now = self.stored.get()[0]
        people = {part: (old > 0, new > 0) for part, (old, new) in counts.items()}
        if now != before:
            for (part,) in self.parts.keys():
                people.setdefault(part, (True, True))
        for person, (was, is_) in people.items():
            old, new = _counted(was, before), _counted(is_, now)
            if old != new:
                listed, rated, tenths = (b - a for a, b in zip(old, new))
                yield Row(person=person, listed=listed, rated=rated, tenths=tenths)


def _counted(listed: bool, score: str | None) -> tuple[int, int, int]:
    """What a title adds to a person: one title listed, one rated, and its rating in tenths."""
    if not listed:
        return 0, 0, 0
    return (1, 0, 0) if score is None else (1, 1, int(Decimal(score) * 10))


class ListedTitle(TitleState):
    """Emits a title's record and genres whenever they change, once a listing has linked it."""

    OUTPUT = "movie_id string, record string, genres array<string>, listed boolean"

    def handleInputRows(self, key, rows, timerValues):
        before, now, counts = self.read(rows)
        parts = [part for (part,) in self.parts.keys()]
        left = any(old > 0 and new <= 0 for old, new in counts.values())
        if now is not None and (parts or left) and (now != before or counts):
            # A listing that names no genre counts as a listing only.
            genres = sorted(genre for part in parts for genre in json.loads(part) if genre is not None)
            yield Row(movie_id=key[0], record=now, genres=genres, listed=bool(parts))


def title_changes(stated: DataFrame) -> DataFrame:
    """Changes to what chosen pages state about titles.

    ``stated``: a stream of ``page_key, fetched`` (a number that orders fetches)``, page_id, facts``.
    """
    return stated.groupBy("page_key").transformWithState(ChosenFacts(), CHANGES, "append", "none")


def follow_titles(changes: DataFrame, processor: TitleState, initial: DataFrame | None = None) -> DataFrame:
    """The output of a per-title step over ``changes``; ``initial`` has one row per ``movie_id``."""
    first = None if initial is None else initial.groupBy("movie_id")
    return changes.groupBy("movie_id").transformWithState(processor, processor.OUTPUT, "append", "none", first)
