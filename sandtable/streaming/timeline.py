"""Per-key history in Spark's state store, paginated so that a batch only accesses recent pages."""

import json
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pandas as pd
from pyspark.sql.streaming import StatefulProcessorHandle

ENTRIES_PER_PAGE = 16

Entry = TypeVar("Entry", bound=tuple)


class Timeline(Generic[Entry]):
    """A paginated, time-ordered sequence of named tuples.

    An on-time event needs only the last page, while a late event needs the pages back to its
    timestamp. This supports arbitrarily late events without the cost of a batch growing with the
    length of the history.
    """

    def __init__(
        self,
        handle: StatefulProcessorHandle,
        name: str,
        entry_factory: Callable[..., Entry],
    ):
        self._last = handle.getValueState(
            f"last_{name}", "number bigint, entries string"
        )
        self._earlier = handle.getMapState(name, "number bigint", "entries string")
        self._entry = entry_factory
        self._first_taken = 0

    def take(
        self, is_early: Callable[[Entry], bool], is_new: bool = False
    ) -> list[Entry]:
        """Return the latest entries, reading pages back to one whose first entry ``is_early``.

        Reads the full history if no page matches. Set ``is_new`` to skip the state store lookup
        for a new key.
        """
        page_no, page_json = (None if is_new else self._last.get()) or (0, "[]")
        pages = [self._parsed(page_json)]
        while page_no and not is_early(pages[-1][0]):
            page_no -= 1
            pages.append(self._parsed(self._earlier.getValue((page_no,))[0]))
        self._first_taken = page_no
        return [entry for page in reversed(pages) for entry in page]

    def put(self, entries: list[Entry]) -> None:
        """Overwrite the entries returned by the last ``take`` call with ``entries``."""
        offsets = range(0, len(entries), ENTRIES_PER_PAGE)
        for page_no, offset in enumerate(offsets, self._first_taken):
            page_json = json.dumps(
                entries[offset : offset + ENTRIES_PER_PAGE], separators=(",", ":")
            )
            if offset == offsets[-1]:
                self._last.update((page_no, page_json))
            else:
                self._earlier.updateValue((page_no,), (page_json,))

    def _parsed(self, page_json: str) -> list[Entry]:
        return [
            self._entry(
                *(
                    tuple(value) if isinstance(value, list) else value
                    for value in values
                )
            )
            for values in json.loads(page_json)
        ]


def rows_of(pdfs: Iterator[pd.DataFrame], entry_type: type[Entry]) -> Iterator[Entry]:
    """Yield a key's input rows as named tuples of native Python values."""
    for pdf in pdfs:
        yield from map(entry_type, *(pdf[name].tolist() for name in entry_type._fields))
