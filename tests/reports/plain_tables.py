"""Pure-Python reference model of the raw tables, independent of Spark and SQL."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from fractions import Fraction
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import build_adjacency

LATEST_SNAPSHOT = "20171008"


def as_typed(phone: str | None) -> str | None:
    """Return the raw phone string unchanged."""
    return phone


def number(phone: str | None) -> int | None:
    """Parse a phone's digits as an integer, or return None if there are none or they overflow int64."""
    digits = re.sub("[^0-9]", "", phone or "")
    return int(digits) if digits and int(digits) < 2**63 else None


@cache
def time_of(value: str | int | None) -> datetime | None:
    """Parse a timestamp string or an integer call time, returning None if it is invalid."""
    pattern = (
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)"
        if isinstance(value, str)
        else r"(\d{4})" + r"(\d\d)" * 5
    )
    match = re.fullmatch(pattern, str(value), re.ASCII)
    try:
        return (
            datetime(*map(int, match.groups()))
            if match and match[1] >= "1000"
            else None
        )
    except ValueError:
        return None


def get_earliest_times(events: Iterable[tuple], key: Callable = as_typed) -> dict:
    """Return the earliest valid timestamp for each phone key."""
    valid_events = [
        (time_of(time), key(phone))
        for phone, time in events
        if time_of(time) and key(phone) is not None
    ]
    return {phone_key: time for time, phone_key in sorted(valid_events, reverse=True)}


class ReferenceTables:
    """Loads relation rows, ``registrations`` and ``listings`` from a folder and derives reference values for reports."""

    def __init__(self, folder: str) -> None:
        def read_rows(name: str) -> list[SimpleNamespace]:
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        self.relation = read_rows("phone_relations")
        self.registrations = [
            (row.phone_no, row.created_at) for row in read_rows("accounts")
        ]
        self.listings = [
            (row.phone, row.createdate) for row in read_rows("flagged_phones")
        ]
        self.registered = {phone for phone, _ in self.registrations} - {None}
        self.flagged = {phone for phone, _ in self.listings} - {None}

    def pairs(self, dt: str, key: Callable = as_typed) -> list[tuple]:
        """Return ``(src, dst, row)`` for each row of a snapshot, excluding self-loops and null keys."""
        keyed_rows = (
            (key(row.phone), key(row.receiverphone), row)
            for row in self.relation
            if row.dt == dt
        )
        return [
            (src, dst, row)
            for src, dst, row in keyed_rows
            if src != dst and None not in (src, dst)
        ]

    def contacts(self, dt: str = LATEST_SNAPSHOT, key: Callable = as_typed) -> dict:
        """Return each phone's contacts in a snapshot, regardless of call time."""
        return defaultdict(
            set, build_adjacency(pair[:2] for pair in self.pairs(dt, key))
        )

    def graph(
        self, dt: str, vertex_ids: Iterable[int] | None = None, min_duration: int = 10
    ) -> dict[int, set[int]]:
        """Return the adjacency sets of the call graph, or of the subgraph induced by ``vertex_ids``."""
        edges = [
            (a, b)
            for a, b, row in self.pairs(dt, number)
            if (row.durations_time or 0) > min_duration
        ]
        return build_adjacency(
            edges if vertex_ids is None else filter(set(vertex_ids).issuperset, edges)
        )

    def labels(self, before: datetime = datetime(2017, 6, 7)) -> dict[int, int]:
        """Label each member 1 if flagged and 2 otherwise, using only events earlier than ``before``."""
        flag_times = get_earliest_times(self.listings, number)
        members = get_earliest_times(self.registrations, number)
        return {
            member: 1 if flag_times.get(member, before) < before else 2
            for member, time in members.items()
            if time < before
        }

    def contacts_in_time(
        self, time_column: str, pairs: Iterable[tuple]
    ) -> Callable[[object, datetime], set]:
        """Return a point-in-time lookup function for a phone's contacts before a cutoff."""
        calls = defaultdict(list)
        for src, dst, row in pairs:
            if time := time_of(getattr(row, time_column)):
                calls[src].append((dst, time))
                calls[dst].append((src, time))
        return lambda phone, cutoff: {
            contact for contact, time in calls[phone] if time < cutoff
        }

    def scores(
        self, cutoffs: dict, dt: str = LATEST_SNAPSHOT, key: Callable = as_typed
    ) -> dict[str, tuple[int, Fraction]]:
        """Compute each subject's contact count and overlap score as of its own cutoff."""
        members = set(map(key, self.registered))
        scores = {}
        get_contacts = self.contacts_in_time(
            "last_call_time",
            (pair for pair in self.pairs(dt, key) if members & {*pair[:2]}),
        )
        for phone, cutoff in cutoffs.items():
            contacts = get_contacts(phone, cutoff)
            overlaps = (
                Fraction(
                    len(contacts & {contact, *get_contacts(contact, cutoff)}),
                    len(contacts),
                )
                for contact in contacts
            )
            scores[phone] = len(contacts), max(overlaps, default=Fraction(0))
        return scores

    def cohort(
        self, month: str, key: Callable = as_typed
    ) -> dict[str, tuple[bool, datetime]]:
        """Return the flag status and cutoff of each subject registered in ``month``."""
        flagged = set(map(key, self.flagged))
        trim_chars = "".join(map(chr, range(33)))
        accounts = [
            (key(phone), time)
            for phone, time in self.registrations
            if time_of(time) and time[:7] == month
        ]
        ranked = sorted(
            (phone_key in flagged, time_of(time), str(phone_key))
            for phone_key, time in accounts
            if phone_key is not None
        )
        return {
            phone.strip(trim_chars): (is_flagged, time)
            for is_flagged, time, phone in ranked
        }

    @cached_property
    def registration_scores(self) -> list[tuple[datetime, bool, Fraction]]:
        """Each registered phone's first registration time, flag status and score at registration."""
        registration_times = get_earliest_times(self.registrations)
        return [
            (registration_times[phone], phone in self.flagged, score)
            for phone, (_, score) in self.scores(registration_times).items()
        ]
